WITH spans AS (
    SELECT started_at AS s, completed_at AS e FROM runs WHERE completed_at > started_at
),
events AS (
    SELECT t, sum(d) AS d FROM (SELECT s AS t, 1 AS d FROM spans UNION ALL SELECT e, -1 FROM spans) GROUP BY t
),
counts AS (
    SELECT t, sum(d) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS active FROM events
),
days AS (
    SELECT unnest(generate_series(min(t)::DATE, max(t)::DATE, INTERVAL 1 DAY))::DATE AS day FROM events
),
midnights AS (
    SELECT day, day::TIMESTAMPTZ AS t,
           coalesce((SELECT c.active FROM counts c WHERE c.t <= day::TIMESTAMPTZ ORDER BY c.t DESC LIMIT 1), 0) AS active
    FROM days
),
points AS (
    SELECT t::DATE AS day, t, active FROM counts
    UNION ALL
    SELECT day, t, active FROM midnights
),
peaks AS (
    SELECT day, max(active) AS peak FROM points GROUP BY day
),
locks AS (
    SELECT started_at::DATE AS day, count(*) AS n FROM runs
    WHERE status = 'FAILED' AND error_code = 'TARGET_LOCK' GROUP BY 1
)
SELECT p.day, p.peak::BIGINT AS peak_runs, min(x.t) AS peak_at, coalesce(any_value(l.n), 0)::BIGINT AS lock_failures
FROM peaks p
JOIN points x ON x.day = p.day AND x.active = p.peak
LEFT JOIN locks l ON l.day = p.day
WHERE p.peak > 0
GROUP BY p.day, p.peak
