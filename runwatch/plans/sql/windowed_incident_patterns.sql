WITH coded AS (
    SELECT error_code, business_date, job_id FROM runs WHERE status = 'FAILED' AND error_code IS NOT NULL
),
ends AS (SELECT DISTINCT business_date FROM coded)
SELECT e.business_date, c.error_code, count(*) AS occurrences, count(DISTINCT c.job_id) AS affected_jobs,
       coalesce(any_value(b.recommendation), 'Review job logs and upstream dependencies.') AS recommendation
FROM ends e
JOIN coded c ON c.business_date BETWEEN e.business_date - 6 AND e.business_date
LEFT JOIN error_playbook b ON b.error_code = c.error_code
GROUP BY e.business_date, c.error_code
HAVING count(*) >= 2
