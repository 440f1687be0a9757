SELECT c.check_id, c.checked_at, r.business_date, j.job_name, c.check_name, c.failed_records, c.threshold_failed_records
FROM checks c JOIN runs r USING (run_id) JOIN jobs j ON j.job_id = r.job_id
WHERE c.status = 'FAIL'
ORDER BY c.checked_at DESC, c.check_id
