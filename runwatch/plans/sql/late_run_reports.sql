SELECT business_date, count(*) AS final_reports,
       count(*) FILTER (WHERE lag_us > 24 * 3600000000) AS late_reports,
       floor(max(lag_us) / 3600000000)::BIGINT AS max_lag_hours
FROM (
    SELECT business_date,
           epoch_us(logged_at) - epoch_us(coalesce(completed_at, started_at + to_seconds(duration_seconds))) AS lag_us
    FROM (SELECT DISTINCT * FROM run_log)
    WHERE status IS DISTINCT FROM 'RUNNING'
)
WHERE lag_us IS NOT NULL
GROUP BY business_date
