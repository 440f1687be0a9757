SELECT provider_id, loaded_at::DATE AS load_date, count(*) AS loaded_rows, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE booking_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE booking_status IS NULL
                        OR booking_status NOT IN ('CONFIRMED', 'CANCELLED', 'PENDING', 'COMPLETED')) AS status_not_accepted,
       count(*) FILTER (WHERE provider_id IN (SELECT provider_id FROM unknown_providers)) AS unknown_provider_rows,
       count(*) FILTER (WHERE amount < 0) AS negative_amounts
FROM booking_loads GROUP BY ALL
