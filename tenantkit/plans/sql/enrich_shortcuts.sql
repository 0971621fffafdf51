-- One-lake shortcuts with the target item's type and the own workspace as the zero id.
WITH a AS (SELECT DISTINCT id, workspaceId, type FROM artifacts)
SELECT s.ord, s.lakehouseId, s.path, s.name, s.target.type AS target_type,
       CASE WHEN s.target.type = 'OneLake' THEN
            CASE WHEN s.target.oneLake.workspaceId = s.workspaceId THEN '00000000-0000-0000-0000-000000000000'
                 ELSE s.target.oneLake.workspaceId END END AS target_workspace_id,
       CASE WHEN s.target.type = 'OneLake' THEN s.target.oneLake.itemId END AS target_item_id,
       CASE WHEN s.target.type = 'OneLake' THEN a.type END AS artifactType
FROM shortcuts s
LEFT JOIN a ON a.id = s.target.oneLake.itemId AND a.workspaceId = s.target.oneLake.workspaceId
