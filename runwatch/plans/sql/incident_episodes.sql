WITH failures AS (
    SELECT *, lag(started_at) OVER (PARTITION BY error_code ORDER BY started_at, run_id) AS before
    FROM runs WHERE status = 'FAILED' AND error_code IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE before IS NULL OR started_at - before > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY error_code ORDER BY started_at, run_id) AS episode
    FROM failures
)
SELECT n.error_code, min(started_at) AS opened_at, max(started_at) AS last_failure_at,
       first(run_id ORDER BY started_at, run_id) AS first_run_id,
       count(*) AS failed_runs, count(DISTINCT job_id) AS affected_jobs,
       coalesce(any_value(b.recommendation), 'Review job logs and upstream dependencies.') AS recommendation
FROM numbered n LEFT JOIN error_playbook b ON b.error_code = n.error_code
GROUP BY n.error_code, episode
