SELECT run_id, 'accepted_status_values' AS check_name,
       count(*) FILTER (WHERE booking_status IS NULL
                        OR booking_status NOT IN ('CONFIRMED', 'CANCELLED', 'PENDING', 'COMPLETED')) AS failed_records
FROM booking_loads GROUP BY run_id
