WITH edges AS (
    SELECT DISTINCT upstream_job_id AS up, downstream_job_id AS down FROM job_dependencies
    WHERE upstream_job_id IN (SELECT job_id FROM jobs) AND downstream_job_id IN (SELECT job_id FROM jobs)
),
leads AS (
    WITH RECURSIVE reached AS (
        SELECT up, down FROM edges
        UNION
        SELECT r.up, e.down FROM reached r JOIN edges e ON e.up = r.down
    )
    SELECT * FROM reached
),
grouped AS (
    SELECT j.job_id, least(j.job_id, min(there.down)) AS grp, count(there.down) > 0 AS in_loop
    FROM jobs j
    LEFT JOIN (SELECT a.up, a.down FROM leads a JOIN leads b ON a.up = b.down AND a.down = b.up) there ON there.up = j.job_id
    GROUP BY j.job_id
),
steps AS (
    SELECT DISTINCT u.grp AS up, d.grp AS down
    FROM edges e JOIN grouped u ON u.job_id = e.up JOIN grouped d ON d.job_id = e.down WHERE u.grp != d.grp
),
undelivered AS (
    SELECT business_date, job_id FROM flagged GROUP BY ALL
    HAVING bool_or(status = 'FAILED') AND NOT bool_or(status = 'SUCCESS')
),
waves AS (
    WITH RECURSIVE turn AS (
        SELECT DISTINCT u.business_date, g.grp, 1::BIGINT AS wave FROM undelivered u JOIN grouped g USING (job_id)
        UNION
        SELECT t.business_date, s.down, t.wave + 1 FROM turn t JOIN steps s ON s.up = t.grp
    )
    SELECT business_date, grp, max(wave) AS wave FROM turn GROUP BY ALL
)
SELECT w.business_date, g.job_id, u.job_id IS NOT NULL AS undelivered, g.in_loop, w.wave
FROM waves w JOIN grouped g USING (grp)
LEFT JOIN undelivered u ON u.business_date = w.business_date AND u.job_id = g.job_id
