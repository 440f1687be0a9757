SELECT CASE grouping(j.domain, j.criticality) WHEN 0 THEN 'detail' WHEN 1 THEN 'domain' ELSE 'total' END AS level,
       j.domain, j.criticality,
       count(*) AS total_runs,
       count(*) FILTER (WHERE f.status = 'FAILED') AS failed_runs,
       count(*) FILTER (WHERE f.sla_breached) AS sla_breaches
FROM flagged f JOIN jobs j USING (job_id)
GROUP BY ROLLUP (j.domain, j.criticality)
