WITH cleaned AS (
    SELECT booking_id, run_id, provider_id, booked_at, amount, loaded_at,
           translate(trim(booking_status, chr(32) || chr(9) || chr(10) || chr(13)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS booking_status,
           translate(trim(currency, chr(32) || chr(9) || chr(10) || chr(13)),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency
    FROM booking_loads
)
SELECT booking_id, run_id, provider_id, booking_status, amount, currency, booked_at, loaded_at
FROM cleaned
WHERE booking_id IS NOT NULL AND booking_status IN ('CONFIRMED', 'CANCELLED', 'PENDING', 'COMPLETED')
  AND (provider_id IS NULL OR provider_id IN (SELECT provider_id FROM provider_registry))
QUALIFY row_number() OVER (
    PARTITION BY booking_id
    ORDER BY loaded_at DESC NULLS LAST, run_id DESC NULLS LAST, booked_at DESC NULLS LAST, amount DESC NULLS LAST,
             booking_status DESC NULLS LAST, provider_id DESC NULLS LAST, currency DESC NULLS LAST
) = 1
