WITH limits AS (SELECT job_id, sla_minutes * 60 AS cap FROM jobs WHERE sla_minutes > 0),
lasted AS (
    SELECT job_id, duration_seconds AS seconds, status = 'SUCCESS' AS completed FROM runs
    UNION ALL
    SELECT job_id, floor(epoch_us(logged_at - started_at) / 1000000)::BIGINT, false
    FROM conformed WHERE status = 'RUNNING' AND job_id IS NOT NULL AND started_at IS NOT NULL
),
steps AS (
    SELECT d.job_id, d.seconds,
           1 - (SELECT count(*) FROM lasted l WHERE l.job_id = d.job_id AND l.completed AND l.seconds = d.seconds)
             / (SELECT count(*) FROM lasted l WHERE l.job_id = d.job_id AND l.seconds >= d.seconds) AS factor
    FROM (SELECT DISTINCT job_id, seconds FROM lasted WHERE completed) d
),
asked AS (
    SELECT job_id, cap, p AS elapsed_percent, cap * p / 100 AS passed
    FROM limits CROSS JOIN (VALUES (0), (25), (50), (75)) v(p)
    WHERE job_id IN (SELECT job_id FROM lasted WHERE completed)
),
judged AS (
    SELECT a.job_id, a.elapsed_percent,
           (SELECT count(*) FROM lasted l WHERE l.job_id = a.job_id AND l.seconds > a.passed) AS runs_beyond,
           (SELECT product(factor) FROM steps s WHERE s.job_id = a.job_id AND s.seconds > a.passed AND s.seconds <= a.cap) AS chance
    FROM asked a
)
SELECT job_id, elapsed_percent::BIGINT AS elapsed_percent, runs_beyond,
       CASE WHEN runs_beyond > 0 THEN coalesce(chance, 1.0) END AS breach_chance
FROM judged
