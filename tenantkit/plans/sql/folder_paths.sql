-- Full path of every folder, by walking each folder's parent chain.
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
  SELECT w.ws, w.id,
         CASE WHEN w.cur IS NULL THEN w.path ELSE '/' || w.path END AS path,
         CASE WHEN w.cur IS NULL THEN w.hops ELSE w.hops + 1 END AS hops
  FROM walk w
  WHERE w.cur IS NULL OR NOT EXISTS (SELECT 1 FROM f p WHERE p.ws = w.ws AND p.id = w.cur))
SELECT f.ws AS workspaceId, f.id AS folder_id, t.path AS folder_path, CAST(t.hops AS INTEGER) AS depth,
       t.id IS NULL AS cycle
FROM f LEFT JOIN term t ON t.ws = f.ws AND t.id = f.id
