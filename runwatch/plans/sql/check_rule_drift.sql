WITH daily AS (
    SELECT c.check_name, r.business_date, count(*) AS checks, count(*) FILTER (WHERE c.status = 'FAIL') AS failed
    FROM checks c JOIN runs r USING (run_id) GROUP BY ALL
),
with_trailing AS (
    SELECT *,
           sum(checks) OVER w AS trailing_checks,
           sum(failed) OVER w AS trailing_failed
    FROM daily
    WINDOW w AS (PARTITION BY check_name ORDER BY business_date RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
rated AS (
    SELECT check_name, business_date, checks, failed,
           ((20000 * failed + checks) // (2 * checks))::DOUBLE / 100 AS fail_rate,
           CASE WHEN trailing_checks > 0 THEN
               ((20000 * trailing_failed + trailing_checks) // (2 * trailing_checks))::DOUBLE / 100 END AS trailing_fail_rate
    FROM with_trailing
)
SELECT *, coalesce(fail_rate > trailing_fail_rate * 2.0, false) AS drifting FROM rated
