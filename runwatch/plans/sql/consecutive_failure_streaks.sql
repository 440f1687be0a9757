WITH ordered AS (
    SELECT job_id, run_id, started_at, error_code, status = 'FAILED' AS flag,
           row_number() OVER (PARTITION BY job_id ORDER BY started_at, run_id)
         - row_number() OVER (PARTITION BY job_id, status = 'FAILED' ORDER BY started_at, run_id) AS grp
    FROM runs
)
SELECT job_id, arg_min(run_id, (started_at, run_id)) AS first_run_id, min(started_at) AS streak_start,
       max(started_at) AS streak_end, count(*) AS runs, count(DISTINCT error_code) AS distinct_codes
FROM ordered WHERE flag
GROUP BY job_id, grp HAVING count(*) >= 3
