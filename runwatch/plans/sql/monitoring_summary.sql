SELECT (SELECT count(*) FROM runs) AS total_runs,
       (SELECT CASE WHEN count(*) > 0 THEN
            ((20000 * count(*) FILTER (WHERE status = 'SUCCESS') + count(*)) // (2 * count(*)))::DOUBLE / 100 END
        FROM runs) AS success_rate,
       (SELECT count(*) FILTER (WHERE status = 'FAILED') FROM runs) AS failed_runs,
       (SELECT count(*) FILTER (WHERE sla_breached) FROM flagged) AS sla_breaches,
       (SELECT count(*) FILTER (WHERE status = 'FAIL') FROM checks) AS quality_failures
