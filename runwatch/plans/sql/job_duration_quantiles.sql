SELECT job_id, count(*) AS runs,
       quantile_disc(duration_seconds, 0.5) AS p50_seconds,
       quantile_disc(duration_seconds, 0.95) AS p95_seconds
FROM runs GROUP BY job_id
