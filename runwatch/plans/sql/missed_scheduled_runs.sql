WITH fields AS (
    SELECT job_id, regexp_split_to_array(trim(schedule_cron), '\s+') AS f FROM jobs
),
bounds(i, low, high) AS (VALUES (1, 0, 59), (2, 0, 23), (3, 1, 31), (4, 1, 12), (5, 0, 7)),
terms AS (
    SELECT job_id, i, low, high, unnest(string_split(f[i], ',')) AS term FROM fields, bounds WHERE len(f) = 5
),
parts AS (
    SELECT *, CASE WHEN term LIKE '*%' THEN low ELSE try_cast(regexp_extract(term, '^\d+') AS INT) END AS a,
           CASE WHEN term LIKE '*%' THEN high
                WHEN term LIKE '%-%' THEN try_cast(regexp_extract(term, '-(\d+)', 1) AS INT)
                ELSE try_cast(term AS INT) END AS b,
           CASE WHEN term LIKE '%/%' THEN try_cast(regexp_extract(term, '/(\d+)$', 1) AS INT) ELSE 1 END AS n,
           regexp_full_match(term, '(\*|\d+-\d+)(/\d+)?|\d+') AS well_formed
    FROM terms
),
readable AS (
    SELECT job_id FROM parts GROUP BY job_id
    HAVING bool_and(coalesce(well_formed AND a BETWEEN low AND b AND b <= high AND n >= 1, false))
),
named AS (
    SELECT DISTINCT job_id, i, v % CASE WHEN i = 5 THEN 7 ELSE 1000 END AS v
    FROM (SELECT job_id, i, unnest(generate_series(a, b, n)) AS v FROM parts JOIN readable USING (job_id))
),
period AS (SELECT min(business_date) AS first_day, max(business_date) AS last_day FROM runs),
days AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS business_date FROM period
),
demanded AS (
    SELECT j.job_id, d.business_date,
           (SELECT count(*) FROM named n WHERE n.job_id = j.job_id AND i = 1)
           * (SELECT count(*) FROM named n WHERE n.job_id = j.job_id AND i = 2) AS scheduled_runs
    FROM readable JOIN fields j USING (job_id)
    JOIN (SELECT job_id, min(updated_at)::DATE AS since FROM job_catalog GROUP BY job_id) s ON s.job_id = j.job_id
    JOIN days d ON d.business_date >= s.since
    WHERE EXISTS (FROM named n WHERE n.job_id = j.job_id AND i = 4 AND v = month(d.business_date))
      AND (EXISTS (FROM named n WHERE n.job_id = j.job_id AND i = 3 AND v = day(d.business_date))::INT
           + EXISTS (FROM named n WHERE n.job_id = j.job_id AND i = 5 AND v = dayofweek(d.business_date))::INT)
          >= CASE WHEN f[3] <> '*' AND f[5] <> '*' THEN 1 ELSE 2 END
),
compared AS (
    SELECT m.job_id, m.business_date, m.scheduled_runs, count(r.run_id) AS actual_runs
    FROM demanded m LEFT JOIN runs r ON r.job_id = m.job_id AND r.business_date = m.business_date
    GROUP BY ALL
)
SELECT *, scheduled_runs - actual_runs AS missed_runs FROM compared WHERE actual_runs < scheduled_runs
