SELECT * FROM patterns ORDER BY occurrences DESC, error_code
