"""runwatch: batch-job monitoring and data-quality analytics on Apache Spark.

The library turns three raw feeds of a batch data platform -- the job catalog,
the orchestrator's run log and the rows that loader jobs extract and load --
into five monitoring tables (``batch_jobs``, ``batch_runs``,
``data_quality_checks``, ``incident_patterns``, ``mart_daily_job_health``) and
the reports built on them.  Every operator is a plain function from
DataFrames to a DataFrame, so Catalyst plans, prunes and pushes down the whole
computation; nothing is collected to the driver.

Subpackages:

* ``runwatch.sources``   -- reading raw inputs and stored tables, table writes, CSV export
* ``runwatch.functions`` -- column expressions shared by the operators (rounding, cleaning, keys)
* ``runwatch.operators`` -- the monitoring, quality, incident and sequence operators
* ``runwatch.plans``     -- end-to-end jobs that read an input folder and return a result
* ``runwatch.streaming`` -- Structured Streaming versions of the alerting and mart jobs
"""

__version__ = "0.1.0"
