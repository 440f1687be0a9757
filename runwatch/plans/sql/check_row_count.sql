SELECT coalesce(s.run_id, t.run_id) AS run_id, 'source_to_target_row_count' AS check_name,
       abs(coalesce(s.n, 0) - coalesce(t.n, 0))::BIGINT AS failed_records
FROM (SELECT run_id, count(*) AS n FROM booking_extract GROUP BY run_id) s
FULL OUTER JOIN (SELECT run_id, count(*) AS n FROM booking_loads GROUP BY run_id) t ON s.run_id IS NOT DISTINCT FROM t.run_id
