SELECT f.run_id, f.job_id, f.business_date, s.run_id AS recovered_by,
       (epoch_us(s.completed_at) - epoch_us(f.started_at)) // 1000000 AS recovery_seconds
FROM runs f
LEFT JOIN LATERAL (
    SELECT run_id, completed_at FROM runs s
    WHERE s.job_id = f.job_id AND s.business_date = f.business_date AND s.status = 'SUCCESS'
      AND s.started_at > f.started_at
    ORDER BY s.started_at, s.run_id LIMIT 1
) s ON TRUE
WHERE f.status = 'FAILED'
