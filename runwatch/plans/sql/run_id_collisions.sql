SELECT run_id, bool_and(key_derived) AS derived, count(DISTINCT started_at) AS distinct_starts, count(*) AS reports
FROM keyed WHERE run_id IS NOT NULL
GROUP BY run_id HAVING count(DISTINCT started_at) > 1
