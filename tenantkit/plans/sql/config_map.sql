-- Per workspace, type and name: the configuration of the item listed last.
WITH w AS (
  SELECT workspaceId, type, displayName,
         arg_max({'id': id, 'description': description, 'folder_id': coalesce(folderId, '')}, ord) AS c
  FROM (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY id) = 1)
  WHERE type <> 'SQLEndpoint'
  GROUP BY workspaceId, type, displayName)
SELECT workspaceId, type, displayName, c.id AS id, c.description AS description, c.folder_id AS folder_id FROM w
