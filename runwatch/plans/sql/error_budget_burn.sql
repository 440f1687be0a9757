WITH ends AS (
    SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS window_end FROM flagged
)
SELECT f.job_id, e.window_end, count(*) AS runs,
       count(*) FILTER (WHERE f.status = 'FAILED') AS failed_runs,
       count(*) FILTER (WHERE f.sla_breached) AS sla_breaches,
       count(*) FILTER (WHERE f.status = 'FAILED' OR f.sla_breached) AS spent_runs,
       count(*) FILTER (WHERE f.status = 'FAILED' OR f.sla_breached) / (0.1 * count(*))::DOUBLE AS burn_rate
FROM ends e JOIN flagged f ON f.business_date BETWEEN e.window_end - 29 AND e.window_end
GROUP BY f.job_id, e.window_end
