SELECT business_date, error_code, failed_runs, affected_jobs,
       ((20000 * failed_runs + day_total) // (2 * day_total))::DOUBLE / 10000 AS share
FROM (
    SELECT business_date, error_code, count(*) AS failed_runs, count(DISTINCT job_id) AS affected_jobs,
           sum(count(*)) OVER (PARTITION BY business_date) AS day_total
    FROM runs WHERE status = 'FAILED'
    GROUP BY business_date, error_code
)
