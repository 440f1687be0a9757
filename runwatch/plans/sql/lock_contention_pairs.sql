WITH spans AS (
    SELECT run_id, job_id, started_at, completed_at, coalesce(status = 'FAILED' AND error_code = 'TARGET_LOCK', false) AS locked
    FROM runs WHERE completed_at > started_at
),
met AS (
    SELECT DISTINCT a.run_id, a.job_id, a.locked, b.job_id AS other_job_id
    FROM spans a JOIN spans b ON a.started_at < b.completed_at AND b.started_at < a.completed_at AND a.run_id <> b.run_id
),
totals AS (
    SELECT job_id, count(*) FILTER (WHERE locked) AS failures, count(*) FILTER (WHERE NOT locked) AS others
    FROM spans GROUP BY job_id
)
SELECT job_id, other_job_id, count(*) FILTER (WHERE locked) AS overlapped_failures,
       count(*) FILTER (WHERE locked) / any_value(failures) AS failure_share,
       count(*) FILTER (WHERE NOT locked) / nullif(any_value(others), 0) AS usual_share
FROM met JOIN totals USING (job_id)
GROUP BY job_id, other_job_id HAVING count(*) FILTER (WHERE locked) >= 2
