-- Conformed monitoring tables over the raw inputs, as common table expressions.
-- Reference SQL (DuckDB dialect) used to check the Spark jobs; each query file
-- is appended to this prelude.
WITH keyed AS (
    SELECT coalesce(run_id, strftime(business_date, '%Y%m%d') || '_' || job_id) AS run_id,
           run_id IS NULL AS key_derived,
           job_id, business_date, started_at, completed_at, status, failed,
           duration_seconds, rows_read, rows_written, error_code, error_message, logged_at
    FROM run_log
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id
            ORDER BY logged_at DESC NULLS LAST, started_at DESC NULLS LAST, job_id DESC NULLS LAST,
                     business_date DESC NULLS LAST, completed_at DESC NULLS LAST, status DESC NULLS LAST,
                     failed DESC NULLS LAST, duration_seconds DESC NULLS LAST, rows_read DESC NULLS LAST,
                     rows_written DESC NULLS LAST, error_code DESC NULLS LAST, error_message DESC NULLS LAST
        ) AS rn
        FROM keyed WHERE run_id IS NOT NULL
    ) WHERE rn = 1
),
conformed AS (
    SELECT run_id, job_id, business_date, started_at,
           coalesce(completed_at, started_at + to_seconds(duration_seconds)) AS completed_at,
           coalesce(status, CASE WHEN failed THEN 'FAILED' WHEN NOT failed THEN 'SUCCESS' END) AS status,
           duration_seconds, rows_read, rows_written, error_code, error_message, logged_at
    FROM latest
),
runs AS (
    SELECT run_id, job_id, business_date, started_at, completed_at, status,
           duration_seconds, rows_read, rows_written, error_code, error_message
    FROM conformed
    WHERE status IS DISTINCT FROM 'RUNNING'
      AND run_id IS NOT NULL AND job_id IS NOT NULL AND status IS NOT NULL AND completed_at IS NOT NULL
      AND duration_seconds IS NOT NULL AND rows_read IS NOT NULL AND rows_written IS NOT NULL
),
cleaned_catalog AS (
    SELECT job_id, job_name, lower(regexp_replace(domain, '^\s+|\s+$', '', 'g')) AS domain, owner_team,
           sla_minutes, schedule_cron, lower(regexp_replace(criticality, '^\s+|\s+$', '', 'g')) AS criticality,
           updated_at
    FROM job_catalog
),
current_jobs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY job_id
            ORDER BY updated_at DESC NULLS LAST, job_name DESC NULLS LAST, domain DESC NULLS LAST,
                     owner_team DESC NULLS LAST, sla_minutes DESC NULLS LAST, schedule_cron DESC NULLS LAST,
                     criticality DESC NULLS LAST
        ) AS rn
        FROM cleaned_catalog
    ) WHERE rn = 1
),
jobs AS (
    SELECT job_id, job_name, domain, owner_team, sla_minutes, schedule_cron, criticality
    FROM current_jobs
    WHERE job_id IS NOT NULL AND job_name IS NOT NULL AND domain IS NOT NULL AND owner_team IS NOT NULL
      AND sla_minutes IS NOT NULL AND schedule_cron IS NOT NULL AND criticality IS NOT NULL
),
unknown_providers AS (
    SELECT DISTINCT provider_id FROM booking_loads
    WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM provider_registry)
),
load_stats AS (
    SELECT run_id,
           count(*) AS loaded_rows,
           count(*) FILTER (WHERE booking_id IS NULL) AS null_keys,
           count(*) FILTER (WHERE booking_status IS NULL
                            OR booking_status NOT IN ('CONFIRMED', 'CANCELLED', 'PENDING', 'COMPLETED')) AS bad_status,
           count(*) FILTER (WHERE provider_id IN (SELECT provider_id FROM unknown_providers)) AS unknown_fk
    FROM booking_loads GROUP BY run_id
),
key_surplus AS (
    SELECT run_id, sum(n - 1)::BIGINT AS surplus
    FROM (SELECT run_id, booking_id, count(*) AS n FROM booking_loads WHERE booking_id IS NOT NULL GROUP BY ALL)
    GROUP BY run_id
),
extract_stats AS (
    SELECT run_id, count(*) AS extract_rows FROM booking_extract GROUP BY run_id
),
measures AS (
    SELECT r.run_id, r.completed_at, m.check_name,
           CASE m.check_name
               WHEN 'primary_key_not_null' THEN coalesce(l.null_keys, 0)
               WHEN 'primary_key_unique' THEN coalesce(k.surplus, 0)
               WHEN 'accepted_status_values' THEN coalesce(l.bad_status, 0)
               WHEN 'source_to_target_row_count' THEN abs(coalesce(e.extract_rows, 0) - coalesce(l.loaded_rows, 0))
               WHEN 'foreign_key_relationships' THEN coalesce(l.unknown_fk, 0)
           END::BIGINT AS failed_records
    FROM runs r
    CROSS JOIN (SELECT DISTINCT check_name FROM check_rules
                WHERE check_name IN ('primary_key_not_null', 'primary_key_unique', 'accepted_status_values',
                                     'source_to_target_row_count', 'foreign_key_relationships')) m
    LEFT JOIN load_stats l ON l.run_id = r.run_id
    LEFT JOIN key_surplus k ON k.run_id = r.run_id
    LEFT JOIN extract_stats e ON e.run_id = r.run_id
    WHERE r.status IS DISTINCT FROM 'FAILED'
),
verdicts AS (
    SELECT m.run_id, m.check_name, m.failed_records, coalesce(c.threshold_failed_records, 0) AS threshold_failed_records,
           CASE WHEN m.failed_records <= coalesce(c.threshold_failed_records, 0) THEN 'PASS' ELSE 'FAIL' END AS status,
           m.completed_at
    FROM measures m LEFT JOIN check_rules c USING (check_name)
),
checks AS (
    SELECT run_id || '_' || check_name AS check_id, run_id, check_name, status, failed_records,
           threshold_failed_records, completed_at AS checked_at
    FROM verdicts
    UNION ALL
    SELECT run_id || '_pipeline_completed', run_id, 'pipeline_completed', 'FAIL', 1::BIGINT, 0::BIGINT, completed_at
    FROM runs WHERE status = 'FAILED'
),
patterns AS (
    SELECT p.error_code, p.occurrences, p.affected_jobs, p.first_seen, p.last_seen,
           coalesce(b.recommendation, 'Review job logs and upstream dependencies.') AS recommendation
    FROM (
        SELECT error_code, count(*) AS occurrences, count(DISTINCT job_id) AS affected_jobs,
               min(started_at) AS first_seen, max(started_at) AS last_seen
        FROM runs WHERE status = 'FAILED' AND error_code IS NOT NULL
        GROUP BY error_code HAVING count(*) >= 2
    ) p LEFT JOIN error_playbook b USING (error_code)
),
flagged AS (
    SELECT r.*, j.sla_minutes, r.duration_seconds > j.sla_minutes * 60 AS sla_breached
    FROM runs r JOIN jobs j USING (job_id)
),
mart AS (
    SELECT business_date,
           count(*) AS total_runs,
           count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
           count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
           count(*) FILTER (WHERE sla_breached) AS sla_breaches,
           ((20000 * count(*) FILTER (WHERE status = 'SUCCESS') + count(*)) // (2 * count(*)))::DOUBLE / 100 AS success_rate,
           ((200 * sum(duration_seconds) + count(duration_seconds)) // (2 * count(duration_seconds)))::DOUBLE / 100 AS avg_duration_seconds,
           sum(rows_written)::BIGINT AS total_rows_written
    FROM flagged GROUP BY business_date
)
