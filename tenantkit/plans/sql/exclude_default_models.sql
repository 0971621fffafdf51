-- Semantic models minus staging models and models whose name contains a storage item's name.
WITH a AS (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY id) = 1),
storage AS (
  SELECT workspaceId, lower(displayName) AS name FROM a
  WHERE type IN ('Lakehouse', 'Warehouse') AND displayName IS NOT NULL
    AND NOT contains(lower(displayName), 'staging'))
SELECT m.id, m.workspaceId, m.displayName
FROM a m
WHERE m.type = 'SemanticModel'
  AND (m.displayName IS NULL OR (
       NOT contains(lower(m.displayName), 'staging')
       AND NOT EXISTS (SELECT 1 FROM storage s
                       WHERE s.workspaceId = m.workspaceId AND contains(lower(m.displayName), s.name))))
