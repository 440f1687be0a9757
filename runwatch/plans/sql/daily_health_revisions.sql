WITH days AS (
    SELECT logged_at::DATE AS known_on FROM run_log UNION SELECT updated_at::DATE FROM job_catalog
),
known_runs AS (
    SELECT known_on, run_id, job_id, business_date, duration_seconds, rows_read, rows_written,
           coalesce(completed_at, started_at + to_seconds(duration_seconds)) AS completed_at,
           coalesce(status, CASE WHEN failed THEN 'FAILED' WHEN NOT failed THEN 'SUCCESS' END) AS status
    FROM days JOIN keyed ON logged_at::DATE <= known_on
    WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY known_on, run_id
        ORDER BY logged_at DESC NULLS LAST, started_at DESC NULLS LAST, job_id DESC NULLS LAST,
                 business_date DESC NULLS LAST, completed_at DESC NULLS LAST, status DESC NULLS LAST,
                 failed DESC NULLS LAST, duration_seconds DESC NULLS LAST, rows_read DESC NULLS LAST,
                 rows_written DESC NULLS LAST
    ) = 1
),
known_jobs AS (
    SELECT known_on, c.* FROM days JOIN cleaned_catalog c ON updated_at::DATE <= known_on
    QUALIFY row_number() OVER (
        PARTITION BY known_on, job_id
        ORDER BY updated_at DESC NULLS LAST, job_name DESC NULLS LAST, domain DESC NULLS LAST, owner_team DESC NULLS LAST,
                 sla_minutes DESC NULLS LAST, schedule_cron DESC NULLS LAST, criticality DESC NULLS LAST
    ) = 1
),
marts AS (
    SELECT business_date, known_on, count(*) AS total_runs,
           count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
           count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
           count(*) FILTER (WHERE duration_seconds > sla_minutes * 60) AS sla_breaches,
           sum(duration_seconds)::BIGINT AS seconds, sum(rows_written)::BIGINT AS total_rows_written
    FROM known_runs JOIN known_jobs USING (known_on, job_id)
    WHERE status <> 'RUNNING' AND completed_at IS NOT NULL AND duration_seconds IS NOT NULL
      AND rows_read IS NOT NULL AND rows_written IS NOT NULL
      AND job_name IS NOT NULL AND domain IS NOT NULL AND owner_team IS NOT NULL
      AND sla_minutes IS NOT NULL AND schedule_cron IS NOT NULL AND criticality IS NOT NULL
    GROUP BY ALL
),
stated AS (
    SELECT business_date, known_on, coalesce(total_runs, 0) AS total_runs, coalesce(successful_runs, 0) AS successful_runs,
           coalesce(failed_runs, 0) AS failed_runs, coalesce(sla_breaches, 0) AS sla_breaches,
           ((20000 * successful_runs + total_runs) // (2 * total_runs))::DOUBLE / 100 AS success_rate,
           ((200 * seconds + total_runs) // (2 * total_runs))::DOUBLE / 100 AS avg_duration_seconds,
           coalesce(total_rows_written, 0) AS total_rows_written
    FROM days CROSS JOIN (SELECT DISTINCT business_date FROM marts) LEFT JOIN marts USING (business_date, known_on)
),
compared AS (
    SELECT *, row(total_runs, successful_runs, failed_runs, sla_breaches, success_rate, avg_duration_seconds, total_rows_written) AS now
    FROM stated
)
SELECT * EXCLUDE (now) FROM compared
QUALIFY now IS DISTINCT FROM coalesce(
    lag(now) OVER (PARTITION BY business_date ORDER BY known_on), row(0, 0, 0, 0, NULL, NULL, 0)
)
