SELECT run_id, job_id, business_date, status, duration_seconds, sla_minutes, sla_breached FROM flagged
