-- Target stage contents after promoting every item of the paired source stage.
WITH items AS (SELECT DISTINCT id, workspaceId, displayName, type, ord FROM artifacts WHERE type <> 'SQLEndpoint'),
src AS (SELECT id AS source_workspace_id, displayName[1:length(displayName) - 4] AS project
        FROM workspaces WHERE suffix(displayName, '-DEV')),
tgt AS (SELECT id AS target_workspace_id, displayName[1:length(displayName) - 4] AS project
        FROM workspaces WHERE suffix(displayName, '-STG')),
pairs AS (SELECT source_workspace_id, target_workspace_id FROM src JOIN tgt USING (project)),
first AS (SELECT workspaceId, displayName, type, arg_min(id, ord) AS id FROM items GROUP BY ALL),
promoted AS (
  SELECT p.target_workspace_id, p.source_workspace_id, s.displayName, s.type, s.id AS source_item_id,
         t.id AS target_item_id, CASE WHEN t.id IS NOT NULL THEN 'updated' ELSE 'created' END AS label
  FROM first s JOIN pairs p ON p.source_workspace_id = s.workspaceId
  LEFT JOIN first t ON t.workspaceId = p.target_workspace_id AND t.displayName = s.displayName AND t.type = s.type)
SELECT * FROM promoted
UNION ALL
SELECT p.target_workspace_id, p.source_workspace_id, i.displayName, i.type, NULL, i.id, 'kept'
FROM items i JOIN pairs p ON p.target_workspace_id = i.workspaceId
WHERE i.id NOT IN (SELECT target_item_id FROM promoted WHERE label = 'updated')
