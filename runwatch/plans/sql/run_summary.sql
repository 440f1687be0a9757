SELECT count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       CASE WHEN count(*) > 0 THEN
           ((20000 * count(*) FILTER (WHERE status = 'SUCCESS') + count(*)) // (2 * count(*)))::DOUBLE / 100 END AS success_rate
FROM runs
