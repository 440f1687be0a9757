SELECT run_id, 'foreign_key_relationships' AS check_name,
       count(*) FILTER (WHERE provider_id IS NOT NULL
                        AND provider_id NOT IN (SELECT provider_id FROM provider_registry)) AS failed_records
FROM booking_loads GROUP BY run_id
