SELECT r.job_id, j.job_name, j.criticality, r.run_id, r.business_date, r.started_at, r.status, r.duration_seconds, r.error_code
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY started_at DESC, run_id DESC) AS rn FROM runs) r
JOIN jobs j USING (job_id)
WHERE r.rn = 1
