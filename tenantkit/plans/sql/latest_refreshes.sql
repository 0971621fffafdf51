-- Every item's runs ranked newest first, without a limit.
SELECT itemId,
       CAST(row_number() OVER (PARTITION BY itemId ORDER BY startTime DESC NULLS LAST, id ASC) AS INTEGER) AS rank,
       id, kind, refreshType, startTime, endTime, status
FROM (SELECT * FROM run_history QUALIFY row_number() OVER (PARTITION BY id) = 1)
