SELECT run_id, 'primary_key_not_null' AS check_name, count(*) FILTER (WHERE booking_id IS NULL) AS failed_records
FROM booking_loads GROUP BY run_id
