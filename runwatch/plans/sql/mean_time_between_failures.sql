SELECT job_id, count(*) AS failures, min(started_at) AS first_failure, max(started_at) AS last_failure,
       CASE WHEN count(*) > 1 THEN
           (epoch_us(max(started_at)) - epoch_us(min(started_at))) / 3600000000.0 / (count(*) - 1) END AS mtbf_hours
FROM runs WHERE status = 'FAILED'
GROUP BY job_id
