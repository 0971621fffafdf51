WITH runs AS (
    SELECT DISTINCT r.id, w.capacityId, r.startTime AS s, r.endTime AS e
    FROM run_history r JOIN workspaces w ON w.id = r.workspaceId
    WHERE w.capacityId IS NOT NULL AND r.startTime < r.endTime
), days AS (
    SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS d
    FROM runs
), moments AS (
    SELECT DISTINCT capacityId, d, greatest(s, d) AS moment FROM days
), counts AS (
    SELECT m.capacityId, m.d, m.moment, count(*) AS n
    FROM moments m JOIN days r ON r.capacityId = m.capacityId AND r.d = m.d AND r.s <= m.moment AND r.e > m.moment
    GROUP BY ALL
), totals AS (
    SELECT capacityId, d, count(*) AS runs FROM days GROUP BY ALL
)
SELECT capacityId, CAST(d AS DATE) AS day, runs, n AS peak, moment AS peak_at
FROM counts JOIN totals USING (capacityId, d)
QUALIFY row_number() OVER (PARTITION BY capacityId, d ORDER BY n DESC, moment) = 1
