WITH versions AS (
    SELECT job_id, updated_at AS valid_from, arg_max(sla_minutes, (sla_minutes, criticality, job_name, owner_team, domain)) AS sla_minutes
    FROM cleaned_catalog GROUP BY job_id, updated_at
),
picked AS (
    SELECT r.run_id, r.job_id, r.started_at, r.duration_seconds,
           (SELECT v.sla_minutes FROM versions v WHERE v.job_id = r.job_id AND v.valid_from <= r.started_at
            ORDER BY v.valid_from DESC LIMIT 1) AS sla_minutes_then
    FROM runs r
)
SELECT run_id, job_id, started_at, duration_seconds, sla_minutes_then, duration_seconds > sla_minutes_then * 60 AS sla_breached
FROM picked WHERE sla_minutes_then IS NOT NULL
