SELECT count(*) FILTER (WHERE sla_breached) AS sla_breaches FROM flagged
