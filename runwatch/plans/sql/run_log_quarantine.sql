SELECT NULL::VARCHAR AS run_id, job_id, business_date, started_at, logged_at, 'missing_key' AS reason
FROM (SELECT DISTINCT * FROM run_log) WHERE coalesce(run_id, strftime(business_date, '%Y%m%d') || '_' || job_id) IS NULL
UNION ALL
SELECT run_id, job_id, business_date, started_at, logged_at,
       CASE WHEN status = 'RUNNING' THEN 'unfinished' ELSE 'missing_value' END
FROM conformed
WHERE status = 'RUNNING'
   OR job_id IS NULL OR status IS NULL OR completed_at IS NULL
   OR duration_seconds IS NULL OR rows_read IS NULL OR rows_written IS NULL
