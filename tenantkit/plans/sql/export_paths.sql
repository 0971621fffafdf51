-- Export location of every exportable item: folder path, name and type.
WITH RECURSIVE f AS (
  SELECT workspaceId AS ws, id, displayName AS name, nullif(parentFolderId, '') AS parent FROM folders),
cnt AS (SELECT ws, count(*) AS n FROM f GROUP BY ws),
walk(ws, id, cur, path, hops) AS (
  SELECT ws, id, parent, name, 0 FROM f
  UNION ALL
  SELECT w.ws, w.id, p.parent, p.name || '/' || w.path, w.hops + 1
  FROM walk w JOIN f p ON p.ws = w.ws AND p.id = w.cur JOIN cnt c ON c.ws = w.ws
  WHERE w.hops < c.n),
term AS (
  SELECT w.ws, w.id, CASE WHEN w.cur IS NULL THEN w.path ELSE '/' || w.path END AS path
  FROM walk w
  WHERE w.cur IS NULL OR NOT EXISTS (SELECT 1 FROM f p WHERE p.ws = w.ws AND p.id = w.cur)),
a AS (SELECT * FROM artifacts QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT a.id, a.workspaceId, a.type, a.displayName,
       CASE WHEN t.path IS NULL THEN a.displayName || '.' || a.type
            ELSE regexp_replace(t.path, '^/', '') || '/' || a.displayName || '.' || a.type END AS path
FROM a LEFT JOIN term t ON t.ws = a.workspaceId AND t.id = a.folderId
WHERE a.type <> 'SQLEndpoint'
