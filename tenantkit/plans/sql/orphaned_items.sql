WITH existing AS (SELECT id FROM workspaces WHERE id NOT IN (SELECT id FROM deleted_workspaces)),
rated AS (
    SELECT DISTINCT a.id, a.displayName, a.type, a.workspaceId, a.folderId,
        CASE WHEN a.workspaceId NOT IN (SELECT id FROM existing) THEN 'no_workspace'
             WHEN a.folderId <> '' AND NOT EXISTS (SELECT 1 FROM folders f WHERE f.id = a.folderId AND f.workspaceId = a.workspaceId)
             THEN 'no_folder' END AS reason
    FROM artifacts a
)
SELECT * FROM rated WHERE reason IS NOT NULL
