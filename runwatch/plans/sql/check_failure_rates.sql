SELECT r.business_date, c.check_name, count(*) AS checks,
       count(*) FILTER (WHERE c.status = 'FAIL') AS failed,
       ((20000 * count(*) FILTER (WHERE c.status = 'FAIL') + count(*)) // (2 * count(*)))::DOUBLE / 100 AS fail_rate,
       sum(c.failed_records)::BIGINT AS failed_records_total
FROM checks c JOIN runs r USING (run_id)
GROUP BY r.business_date, c.check_name
