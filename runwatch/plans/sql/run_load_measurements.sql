SELECT run_id, check_name, failed_records FROM measures
