SELECT job_id, job_name, owner_team, schedule_cron, criticality
FROM jobs WHERE job_id NOT IN (SELECT job_id FROM runs)
