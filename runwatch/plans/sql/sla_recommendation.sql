WITH stats AS (
    SELECT job_id, count(*) AS successful_runs, quantile_disc(duration_seconds, 0.95) AS p95_seconds
    FROM runs WHERE status = 'SUCCESS' GROUP BY job_id HAVING count(*) >= 20
)
SELECT s.job_id, j.sla_minutes, s.successful_runs, s.p95_seconds,
       (s.p95_seconds * 120 + 5999) // 6000 AS suggested_sla_minutes,
       CASE WHEN (s.p95_seconds * 120 + 5999) // 6000 > j.sla_minutes THEN 'raise'
            WHEN 2 * ((s.p95_seconds * 120 + 5999) // 6000) < j.sla_minutes THEN 'lower'
            ELSE 'keep' END AS change
FROM stats s JOIN jobs j USING (job_id)
