-- Configuration entry of every item except SQL endpoints.
SELECT id, workspaceId, type, displayName, description, coalesce(folderId, '') AS folder_id
FROM (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY id) = 1)
WHERE type <> 'SQLEndpoint'
