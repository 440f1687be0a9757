SELECT r.run_id, r.business_date, j.job_name, j.domain, j.criticality, r.error_code, r.error_message, r.duration_seconds
FROM runs r JOIN jobs j USING (job_id)
WHERE r.status = 'FAILED' AND j.criticality IN ('high', 'critical')
ORDER BY r.business_date DESC, j.criticality, r.run_id
