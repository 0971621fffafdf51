-- Every distinct catalog item (no narrowing lists given).
SELECT id, displayName, type, description, folderId, workspaceId, ord
FROM (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY id) = 1)
