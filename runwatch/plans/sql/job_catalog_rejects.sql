SELECT job_id, job_name, domain, owner_team, sla_minutes, schedule_cron, criticality, updated_at,
       'missing_value' AS reason,
       concat_ws(',', CASE WHEN job_id IS NULL THEN 'job_id' END, CASE WHEN job_name IS NULL THEN 'job_name' END,
                 CASE WHEN domain IS NULL THEN 'domain' END, CASE WHEN owner_team IS NULL THEN 'owner_team' END,
                 CASE WHEN sla_minutes IS NULL THEN 'sla_minutes' END, CASE WHEN schedule_cron IS NULL THEN 'schedule_cron' END,
                 CASE WHEN criticality IS NULL THEN 'criticality' END) AS missing_columns
FROM current_jobs
WHERE job_id IS NULL OR job_name IS NULL OR domain IS NULL OR owner_team IS NULL
   OR sla_minutes IS NULL OR schedule_cron IS NULL OR criticality IS NULL
