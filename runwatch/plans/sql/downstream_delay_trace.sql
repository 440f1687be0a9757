WITH edges AS (
    SELECT upstream_job_id AS up, downstream_job_id AS down, 60 * greatest(coalesce(expected_lag_minutes, 0), 0) AS absorbed
    FROM job_dependencies
    WHERE upstream_job_id IN (SELECT job_id FROM jobs) AND downstream_job_id IN (SELECT job_id FROM jobs)
),
daily AS (
    SELECT job_id, business_date,
           trunc(epoch(min(completed_at) FILTER (WHERE status = 'SUCCESS'))
                 - epoch(min(started_at)) - 60 * any_value(sla_minutes))::BIGINT AS late,
           count(*) FILTER (WHERE status = 'SUCCESS') = 0 AND count(*) FILTER (WHERE status = 'FAILED') > 0 AS undelivered
    FROM flagged GROUP BY job_id, business_date
),
-- Every lateness that arrives anywhere, with its origin; an undelivered job sends NULL.
arrivals AS (
    WITH RECURSIVE travelled AS (
        SELECT e.down AS job_id, d.business_date, d.job_id AS origin, d.late - e.absorbed AS late
        FROM daily d JOIN edges e ON e.up = d.job_id WHERE d.late > e.absorbed
        UNION
        SELECT e.down, d.business_date, NULL, NULL
        FROM daily d JOIN edges e ON e.up = d.job_id WHERE d.undelivered
        UNION
        SELECT e.down, t.business_date, t.origin, t.late - e.absorbed
        FROM travelled t JOIN edges e ON e.up = t.job_id WHERE t.late IS NULL OR t.late > e.absorbed
    )
    SELECT * FROM travelled
)
SELECT job_id, business_date, count(*) > count(late) AS blocked, coalesce(max(late), 0) AS delay_seconds,
       first(origin ORDER BY late DESC NULLS LAST, origin) AS delayed_by
FROM arrivals GROUP BY job_id, business_date
