WITH weekly AS (
    SELECT job_id, date_trunc('week', business_date)::DATE AS week_start, count(*) AS runs,
           count(*) FILTER (WHERE NOT sla_breached) AS within_sla
    FROM flagged GROUP BY ALL
),
rated AS (
    SELECT *, ((20000 * within_sla + runs) // (2 * runs))::DOUBLE / 100 AS compliance_pct FROM weekly
)
SELECT r.*, round(r.compliance_pct - p.compliance_pct, 2) AS change_pct
FROM rated r LEFT JOIN rated p ON p.job_id = r.job_id AND p.week_start = r.week_start - 7
