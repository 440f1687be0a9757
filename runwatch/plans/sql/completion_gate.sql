SELECT * FROM checks WHERE check_name = 'pipeline_completed'
