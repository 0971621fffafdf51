-- Per model table: partition count, first and last modification, last refresh and never-refreshed count.
WITH m AS (SELECT DISTINCT * FROM model_metadata),
p AS (SELECT * FROM m WHERE rowset = 'PARTITIONS'),
t AS (SELECT model_id, ID AS table_id, Name AS table_name FROM m WHERE rowset = 'TABLES'),
pj AS (SELECT p.*, t.table_name FROM p LEFT JOIN t ON t.model_id = p.model_id AND t.table_id = p.TableID),
stats AS (
  SELECT model_id, TableID AS table_id, table_name, CAST(count(*) AS INTEGER) AS partitions,
         min(ModifiedTime) AS first_modified, max(ModifiedTime) AS last_modified, max(RefreshedTime) AS last_refreshed,
         CAST(count(*) FILTER (WHERE RefreshedTime IS NULL) AS INTEGER) AS never_refreshed
  FROM pj GROUP BY ALL)
SELECT coalesce(t.model_id, s.model_id) AS model_id, coalesce(t.table_id, s.table_id) AS table_id,
       coalesce(t.table_name, s.table_name) AS table_name, coalesce(s.partitions, 0) AS partitions,
       s.first_modified, s.last_modified, s.last_refreshed, coalesce(s.never_refreshed, 0) AS never_refreshed
FROM t FULL OUTER JOIN stats s ON s.model_id = t.model_id AND s.table_id = t.table_id AND s.table_name = t.table_name
