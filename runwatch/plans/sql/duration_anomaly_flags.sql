WITH stats AS (
    SELECT job_id, count(*) AS n, quantile_disc(duration_seconds, 0.5) AS med FROM runs GROUP BY job_id
),
mads AS (
    SELECT r.job_id, quantile_disc(abs(r.duration_seconds - s.med), 0.5) AS mad
    FROM runs r JOIN stats s USING (job_id) GROUP BY r.job_id
)
SELECT r.run_id, r.job_id, r.duration_seconds, s.med AS median_seconds, m.mad AS mad_seconds,
       (r.duration_seconds - s.med)::DOUBLE / m.mad AS score
FROM runs r JOIN stats s USING (job_id) JOIN mads m USING (job_id)
WHERE s.n >= 10 AND m.mad > 0 AND abs(r.duration_seconds - s.med) > 5 * m.mad
