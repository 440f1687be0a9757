WITH ok AS (
    SELECT job_id, business_date, duration_seconds FROM runs WHERE status = 'SUCCESS'
),
tagged AS (
    SELECT job_id, duration_seconds,
           CASE WHEN (SELECT max(business_date) FROM ok) - business_date < 7 THEN 'recent'
                WHEN (SELECT max(business_date) FROM ok) - business_date < 35 THEN 'baseline' END AS period
    FROM ok
),
stats AS (
    SELECT job_id,
           count(*) FILTER (WHERE period = 'baseline') AS baseline_runs,
           quantile_disc(duration_seconds, 0.5) FILTER (WHERE period = 'baseline') AS baseline_median_seconds,
           count(*) FILTER (WHERE period = 'recent') AS recent_runs,
           quantile_disc(duration_seconds, 0.5) FILTER (WHERE period = 'recent') AS recent_median_seconds
    FROM tagged WHERE period IS NOT NULL GROUP BY job_id
)
SELECT job_id, baseline_runs, baseline_median_seconds, recent_runs, recent_median_seconds,
       recent_median_seconds > baseline_median_seconds * 1.5 AS regressed
FROM stats WHERE recent_runs > 0 AND baseline_runs > 0
