WITH batch_jobs_audit AS (
    SELECT count(*) FILTER (WHERE job_id IS NULL) AS job_id_not_null,
           count(*) FILTER (WHERE job_name IS NULL) AS job_name_not_null,
           count(*) FILTER (WHERE domain IS NULL) AS domain_not_null,
           count(*) FILTER (WHERE owner_team IS NULL) AS owner_team_not_null,
           count(*) FILTER (WHERE sla_minutes IS NULL) AS sla_minutes_not_null,
           count(*) FILTER (WHERE schedule_cron IS NULL) AS schedule_cron_not_null,
           count(*) FILTER (WHERE criticality IS NULL) AS criticality_not_null,
           count(job_id) - count(DISTINCT job_id) AS job_id_unique
    FROM jobs
),
batch_runs_audit AS (
    SELECT count(*) FILTER (WHERE run_id IS NULL) AS run_id_not_null,
           count(*) FILTER (WHERE job_id IS NULL) AS job_id_not_null,
           count(*) FILTER (WHERE business_date IS NULL) AS business_date_not_null,
           count(*) FILTER (WHERE started_at IS NULL) AS started_at_not_null,
           count(*) FILTER (WHERE completed_at IS NULL) AS completed_at_not_null,
           count(*) FILTER (WHERE status IS NULL) AS status_not_null,
           count(*) FILTER (WHERE duration_seconds IS NULL) AS duration_seconds_not_null,
           count(*) FILTER (WHERE rows_read IS NULL) AS rows_read_not_null,
           count(*) FILTER (WHERE rows_written IS NULL) AS rows_written_not_null,
           count(run_id) - count(DISTINCT run_id) AS run_id_unique
    FROM runs
),
data_quality_checks_audit AS (
    SELECT count(*) FILTER (WHERE check_id IS NULL) AS check_id_not_null,
           count(*) FILTER (WHERE run_id IS NULL) AS run_id_not_null,
           count(*) FILTER (WHERE check_name IS NULL) AS check_name_not_null,
           count(*) FILTER (WHERE status IS NULL) AS status_not_null,
           count(*) FILTER (WHERE failed_records IS NULL) AS failed_records_not_null,
           count(*) FILTER (WHERE threshold_failed_records IS NULL) AS threshold_failed_records_not_null,
           count(*) FILTER (WHERE checked_at IS NULL) AS checked_at_not_null,
           count(check_id) - count(DISTINCT check_id) AS check_id_unique
    FROM checks
),
incident_patterns_audit AS (
    SELECT count(*) FILTER (WHERE error_code IS NULL) AS error_code_not_null,
           count(*) FILTER (WHERE occurrences IS NULL) AS occurrences_not_null,
           count(*) FILTER (WHERE affected_jobs IS NULL) AS affected_jobs_not_null,
           count(*) FILTER (WHERE first_seen IS NULL) AS first_seen_not_null,
           count(*) FILTER (WHERE last_seen IS NULL) AS last_seen_not_null,
           count(*) FILTER (WHERE recommendation IS NULL) AS recommendation_not_null,
           count(error_code) - count(DISTINCT error_code) AS error_code_unique
    FROM patterns
),
mart_daily_job_health_audit AS (
    SELECT count(*) FILTER (WHERE business_date IS NULL) AS business_date_not_null,
           count(*) FILTER (WHERE total_runs IS NULL) AS total_runs_not_null,
           count(*) FILTER (WHERE successful_runs IS NULL) AS successful_runs_not_null,
           count(*) FILTER (WHERE failed_runs IS NULL) AS failed_runs_not_null,
           count(*) FILTER (WHERE sla_breaches IS NULL) AS sla_breaches_not_null,
           count(*) FILTER (WHERE success_rate IS NULL) AS success_rate_not_null,
           count(*) FILTER (WHERE avg_duration_seconds IS NULL) AS avg_duration_seconds_not_null,
           count(*) FILTER (WHERE total_rows_written IS NULL) AS total_rows_written_not_null,
           count(business_date) - count(DISTINCT business_date) AS business_date_unique
    FROM mart
)
SELECT 'batch_jobs' AS table_name, constraint_name, failed_records::BIGINT AS failed_records
FROM (UNPIVOT batch_jobs_audit ON COLUMNS(*) INTO NAME constraint_name VALUE failed_records)
UNION ALL
SELECT 'batch_runs' AS table_name, constraint_name, failed_records::BIGINT AS failed_records
FROM (UNPIVOT batch_runs_audit ON COLUMNS(*) INTO NAME constraint_name VALUE failed_records)
UNION ALL
SELECT 'data_quality_checks' AS table_name, constraint_name, failed_records::BIGINT AS failed_records
FROM (UNPIVOT data_quality_checks_audit ON COLUMNS(*) INTO NAME constraint_name VALUE failed_records)
UNION ALL
SELECT 'incident_patterns' AS table_name, constraint_name, failed_records::BIGINT AS failed_records
FROM (UNPIVOT incident_patterns_audit ON COLUMNS(*) INTO NAME constraint_name VALUE failed_records)
UNION ALL
SELECT 'mart_daily_job_health' AS table_name, constraint_name, failed_records::BIGINT AS failed_records
FROM (UNPIVOT mart_daily_job_health_audit ON COLUMNS(*) INTO NAME constraint_name VALUE failed_records)
UNION ALL
SELECT 'batch_runs', 'job_id_references_batch_jobs', count(*) FILTER (WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs))::BIGINT FROM runs
UNION ALL
SELECT 'data_quality_checks', 'run_id_references_batch_runs', count(*) FILTER (WHERE run_id IS NOT NULL AND run_id NOT IN (SELECT run_id FROM runs))::BIGINT FROM checks
