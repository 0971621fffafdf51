-- Outcome of every operation from its first eleven distinct checks.
WITH e AS (SELECT DISTINCT operation_id, seq, ts, status FROM status_events),
c AS (SELECT *, dense_rank() OVER (PARTITION BY operation_id ORDER BY seq) AS chk FROM e),
f AS (SELECT *,
         coalesce(status IN ('Succeeded', 'Failed', 'Undefined'), false) AS decisive,
         coalesce(status IN ('Running', 'NotStarted'), false) AS progressing
      FROM c WHERE chk <= 11),
d AS (SELECT operation_id, min(CASE WHEN decisive OR (chk = 1 AND NOT progressing) THEN chk END) AS dchk,
             max(chk) AS seen
      FROM f GROUP BY operation_id)
SELECT d.operation_id,
       CASE WHEN d.dchk IS NULL THEN CASE WHEN d.seen >= 11 THEN 'timeout' ELSE 'pending' END
            WHEN f.status = 'Succeeded' THEN 'succeeded' ELSE 'failed' END AS outcome,
       CASE WHEN d.dchk IS NULL THEN NULL WHEN f.decisive THEN 'status' ELSE 'unknown_status' END AS reason,
       f.seq AS decided_seq, f.ts AS decided_ts, CAST(coalesce(d.dchk, d.seen) AS INTEGER) AS checks
FROM d LEFT JOIN f ON f.operation_id = d.operation_id AND f.chk = d.dchk
