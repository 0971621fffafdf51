-- Every partition with its table name, numbered per model in metadata order.
WITH m AS (SELECT DISTINCT * FROM model_metadata),
p AS (SELECT * FROM m WHERE rowset = 'PARTITIONS'),
t AS (SELECT * FROM m WHERE rowset = 'TABLES')
SELECT p.model_id,
       CAST(row_number() OVER (PARTITION BY p.model_id ORDER BY t.Name ASC NULLS LAST, p.Name ASC NULLS LAST,
            p.RefreshedTime DESC NULLS LAST, p.ModifiedTime DESC NULLS LAST, p.ID ASC) AS INTEGER) AS position,
       p.ID, p.TableID, t.Name AS TableName, p.Name, p.RefreshedTime, p.ModifiedTime
FROM p LEFT JOIN t ON t.model_id = p.model_id AND t.ID = p.TableID
