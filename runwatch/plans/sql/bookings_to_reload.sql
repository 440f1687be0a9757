WITH versions AS (
    SELECT e.*, EXISTS (FROM booking_loads l WHERE l.run_id = e.run_id AND l.booking_id = e.booking_id) AS arrived
    FROM booking_extract e
),
judged AS (
    SELECT *, max(extracted_at) FILTER (WHERE arrived) OVER (PARTITION BY booking_id) AS last_loaded FROM versions
),
unhealed AS (
    SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY extracted_at DESC, run_id DESC) AS newest
    FROM judged WHERE NOT arrived AND (last_loaded IS NULL OR extracted_at > last_loaded)
)
SELECT booking_id,
       max(run_id) FILTER (WHERE newest = 1) AS run_id,
       max(provider_id) FILTER (WHERE newest = 1) AS provider_id,
       max(source_system) FILTER (WHERE newest = 1) AS source_system,
       count(*) AS lost_versions, min(extracted_at) AS lost_since, max(last_loaded) AS last_loaded_version
FROM unhealed GROUP BY booking_id
