SELECT r.run_id, r.job_id, r.business_date, r.status, r.rows_read, e.extract_rows, r.rows_written,
       coalesce(l.loaded_rows, 0) AS loaded_rows
FROM runs r
JOIN extract_stats e USING (run_id)
LEFT JOIN load_stats l USING (run_id)
WHERE r.rows_read <> e.extract_rows OR r.rows_written <> coalesce(l.loaded_rows, 0)
