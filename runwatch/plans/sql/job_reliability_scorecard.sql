SELECT f.job_id, j.job_name, j.owner_team, j.criticality,
       count(*) AS total_runs,
       count(*) FILTER (WHERE f.status = 'FAILED') AS failed_runs,
       count(*) FILTER (WHERE f.sla_breached) AS sla_breaches,
       ((20000 * count(*) FILTER (WHERE f.status = 'SUCCESS') + count(*)) // (2 * count(*)))::DOUBLE / 100 AS success_rate,
       ((200 * sum(f.duration_seconds) + count(f.duration_seconds)) // (2 * count(f.duration_seconds)))::DOUBLE / 100 AS avg_duration_seconds,
       max(f.started_at) AS last_started_at
FROM flagged f JOIN jobs j USING (job_id)
GROUP BY f.job_id, j.job_name, j.owner_team, j.criticality
