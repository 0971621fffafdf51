WITH lake AS (
    SELECT ord, workspaceId, lakehouseId, path, name, target.oneLake.workspaceId AS target_workspace_id,
           target.oneLake.itemId AS target_item_id
    FROM shortcuts WHERE target.type = 'OneLake'
), stale AS (
    SELECT * FROM lake l WHERE NOT EXISTS (
        SELECT 1 FROM artifacts a WHERE a.id = l.target_item_id AND a.workspaceId =
            CASE WHEN l.target_workspace_id = '00000000-0000-0000-0000-000000000000' THEN l.workspaceId ELSE l.target_workspace_id END)
)
SELECT s.ord, s.workspaceId, s.lakehouseId, n.displayName AS lakehouse_name, s.path, s.name, s.target_workspace_id, s.target_item_id,
       count(*) OVER (PARTITION BY s.lakehouseId) AS stale_in_lakehouse
FROM stale s LEFT JOIN (SELECT DISTINCT id, displayName FROM artifacts) n ON n.id = s.lakehouseId
