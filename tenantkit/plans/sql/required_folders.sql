-- Every folder prefix above a deployable item directory of every branch and project.
WITH dirs AS (
  SELECT DISTINCT branch, item_path, string_split(item_path, '/') AS segs FROM repo_files),
items AS (
  SELECT branch, segs[1] AS project, segs[2:len(segs) - 1] AS mid
  FROM dirs
  WHERE contains(segs[len(segs)], '.')
    AND split_part(segs[len(segs)], '.', -1) IN ('Notebook', 'DataPipeline', 'Dataflow', 'SemanticModel', 'Report',
                                                 'Lakehouse', 'Warehouse')),
prefixes AS (
  SELECT DISTINCT branch, project, mid[1:d] AS pre, d
  FROM items, generate_series(1, len(mid)) AS g(d)
  WHERE len(mid) > 0)
SELECT branch, project, array_to_string(pre, '/') AS folder_path, pre[d] AS name,
       CASE WHEN d > 1 THEN array_to_string(pre[1:d - 1], '/') END AS parent_path, CAST(d AS INTEGER) AS depth
FROM prefixes
