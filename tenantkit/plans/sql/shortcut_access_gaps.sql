-- Principals that can open a workspace but not a workspace that its one-lake shortcuts lead to.
WITH links AS (
  SELECT DISTINCT workspaceId, lakehouseId, path, name, target.oneLake.workspaceId AS target_workspace_id, target.oneLake.itemId AS item_id
  FROM shortcuts WHERE target.type = 'OneLake'
), ways AS (
  SELECT workspaceId, target_workspace_id, count(DISTINCT {'l': lakehouseId, 'p': path, 'n': name}) AS shortcuts, count(DISTINCT lakehouseId) AS lakehouses
  FROM links l
  WHERE target_workspace_id NOT IN ('00000000-0000-0000-0000-000000000000', workspaceId)
    AND EXISTS (SELECT 1 FROM artifacts a WHERE a.id = l.item_id AND a.workspaceId = l.target_workspace_id)
  GROUP BY ALL
), access AS (
  SELECT DISTINCT id AS principal_id, scopeId AS workspaceId FROM role_assignments
  WHERE scope = 'Workspace' AND id IS NOT NULL AND role IN ('Admin', 'Contributor', 'Member', 'Viewer')
    AND principal.type IN ('User', 'Group', 'ServicePrincipal', 'ServicePrincipalProfile')
)
SELECT principal_id, workspaceId, target_workspace_id, shortcuts, lakehouses
FROM access JOIN ways USING (workspaceId)
WHERE NOT EXISTS (SELECT 1 FROM access t WHERE t.principal_id = access.principal_id AND t.workspaceId = ways.target_workspace_id)
