WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, booking_id) AS key_rows FROM booking_loads
)
SELECT run_id, booking_id, provider_id, booking_status, loaded_at, 'null_key' AS reason
FROM numbered WHERE booking_id IS NULL
UNION ALL
SELECT run_id, booking_id, provider_id, booking_status, loaded_at, 'duplicate_key'
FROM numbered WHERE booking_id IS NOT NULL AND key_rows > 1
UNION ALL
SELECT run_id, booking_id, provider_id, booking_status, loaded_at, 'status_not_accepted'
FROM numbered WHERE booking_status IS NULL OR booking_status NOT IN ('CONFIRMED', 'CANCELLED', 'PENDING', 'COMPLETED')
UNION ALL
SELECT run_id, booking_id, provider_id, booking_status, loaded_at, 'unknown_provider'
FROM numbered WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM provider_registry)
