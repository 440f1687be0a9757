SELECT run_id, 'primary_key_unique' AS check_name,
       coalesce(sum(CASE WHEN booking_id IS NOT NULL THEN n - 1 ELSE 0 END), 0)::BIGINT AS failed_records
FROM (SELECT run_id, booking_id, count(*) AS n FROM booking_loads GROUP BY ALL)
GROUP BY run_id
