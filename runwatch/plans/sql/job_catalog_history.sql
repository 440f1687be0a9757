WITH versions AS (
    SELECT job_id, updated_at,
           arg_max(sla_minutes, (sla_minutes, criticality, job_name, owner_team, domain)) AS sla_minutes,
           arg_max(criticality, (sla_minutes, criticality, job_name, owner_team, domain)) AS criticality,
           arg_max(job_name, (sla_minutes, criticality, job_name, owner_team, domain)) AS job_name,
           arg_max(owner_team, (sla_minutes, criticality, job_name, owner_team, domain)) AS owner_team,
           arg_max(domain, (sla_minutes, criticality, job_name, owner_team, domain)) AS domain
    FROM cleaned_catalog GROUP BY job_id, updated_at
)
SELECT job_id, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(updated_at) OVER w IS NULL AS is_current,
       sla_minutes, criticality, job_name, owner_team, domain
FROM versions WINDOW w AS (PARTITION BY job_id ORDER BY updated_at)
