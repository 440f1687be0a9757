SELECT r.run_id, r.job_id, r.error_code,
       coalesce(b.recommendation, 'Review job logs and upstream dependencies.') AS recommendation
FROM runs r LEFT JOIN error_playbook b ON b.error_code = r.error_code
WHERE r.status = 'FAILED'
