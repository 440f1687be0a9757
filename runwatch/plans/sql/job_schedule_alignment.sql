WITH firsts AS (
    SELECT * FROM runs WHERE status = 'SUCCESS' AND job_id IN (SELECT job_id FROM jobs)
    QUALIFY row_number() OVER (PARTITION BY job_id, business_date ORDER BY completed_at, started_at, run_id) = 1
),
typical AS (
    SELECT job_id,
           quantile_disc(floor(epoch_us(started_at) / 1e6 - epoch(business_date))::BIGINT, 0.5) AS typical_start,
           quantile_disc(duration_seconds, 0.5) AS typical_seconds
    FROM firsts GROUP BY job_id
),
edges AS (
    SELECT DISTINCT upstream_job_id AS up, downstream_job_id AS down FROM job_dependencies
    WHERE upstream_job_id IN (SELECT job_id FROM typical) AND downstream_job_id IN (SELECT job_id FROM typical)
),
looped AS (
    WITH RECURSIVE reached AS (
        SELECT up, down FROM edges
        UNION
        SELECT r.up, e.down FROM reached r JOIN edges e ON e.up = r.down
    )
    SELECT up AS job_id FROM reached WHERE up = down
),
timed AS (SELECT * FROM typical WHERE job_id NOT IN (SELECT job_id FROM looped)),
steps AS (
    SELECT up, down, typical_seconds FROM edges JOIN timed ON job_id = up WHERE down IN (SELECT job_id FROM timed)
),
earliest AS (
    WITH RECURSIVE ready AS (
        SELECT job_id, typical_start AS start FROM timed WHERE job_id NOT IN (SELECT down FROM steps)
        UNION
        SELECT s.down, r.start + s.typical_seconds FROM ready r JOIN steps s ON s.up = r.job_id
    )
    SELECT job_id, max(start) AS earliest_start FROM ready GROUP BY job_id
),
inputs AS (
    SELECT down AS job_id, first(up ORDER BY earliest_start + typical_seconds DESC, up) AS waits_for
    FROM steps JOIN earliest ON job_id = up GROUP BY down
)
SELECT job_id, typical_start, typical_seconds, earliest_start, waits_for, typical_start - earliest_start AS slack_seconds
FROM timed JOIN earliest USING (job_id) LEFT JOIN inputs USING (job_id)
