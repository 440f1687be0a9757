SELECT (row_number() OVER (ORDER BY occurrences DESC, error_code))::INTEGER AS rank,
       error_code, occurrences, affected_jobs, recommendation
FROM patterns ORDER BY occurrences DESC, error_code LIMIT 3
