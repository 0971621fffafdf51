-- Updates, moves and deletes of items and folders that do not exist when they apply.
WITH start AS (
  SELECT DISTINCT 'item' AS entity, id FROM artifacts UNION SELECT 'folder', id FROM folders),
ch AS (SELECT DISTINCT ord, op, entity, id, scopeId FROM catalog_changes
       WHERE entity IN ('item', 'folder') AND op IN ('create', 'update', 'move', 'delete')),
prev AS (
  SELECT ch.*,
         (SELECT c2.op FROM ch c2 WHERE c2.entity = ch.entity AND c2.id = ch.id AND c2.ord < ch.ord
            AND c2.op IN ('create', 'delete') ORDER BY c2.ord DESC LIMIT 1) AS prev_life,
         EXISTS (SELECT 1 FROM start s WHERE s.entity = ch.entity AND s.id = ch.id) AS present
  FROM ch)
SELECT ord, op, entity, id, scopeId FROM prev
WHERE op IN ('update', 'move', 'delete')
  AND NOT (CASE WHEN prev_life IS NOT NULL THEN prev_life = 'create' ELSE present END)
