SELECT run_id, check_name, failed_records, threshold_failed_records, status FROM verdicts
