SELECT * FROM jobs
