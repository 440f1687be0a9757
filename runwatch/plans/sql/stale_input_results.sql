WITH known AS (SELECT * FROM runs WHERE job_id IN (SELECT job_id FROM jobs)),
results AS (
    SELECT job_id, business_date, run_id, started_at FROM known WHERE status = 'SUCCESS'
    QUALIFY row_number() OVER (PARTITION BY job_id, business_date ORDER BY started_at DESC, run_id DESC) = 1
),
deliveries AS (
    SELECT job_id, business_date, min(completed_at) FILTER (WHERE status = 'SUCCESS') AS delivered_at
    FROM known WHERE status IN ('SUCCESS', 'FAILED') GROUP BY job_id, business_date
)
SELECT r.job_id, r.business_date, r.run_id, r.started_at,
       count(*) FILTER (WHERE u.delivered_at > r.started_at) AS late_inputs,
       count(*) FILTER (WHERE u.delivered_at IS NULL) AS missing_inputs,
       CASE WHEN missing_inputs = 0 THEN max(u.delivered_at) FILTER (WHERE u.delivered_at > r.started_at) END AS rerun_from
FROM results r
JOIN (SELECT DISTINCT upstream_job_id, downstream_job_id FROM job_dependencies) e ON e.downstream_job_id = r.job_id
JOIN deliveries u ON u.job_id = e.upstream_job_id AND u.business_date = r.business_date
WHERE e.upstream_job_id <> e.downstream_job_id
GROUP BY r.job_id, r.business_date, r.run_id, r.started_at
HAVING late_inputs + missing_inputs > 0
