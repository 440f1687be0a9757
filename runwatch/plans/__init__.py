"""End-to-end jobs: each reads the raw inputs from a folder and returns one result.

A folder holds one Parquet dataset per raw input (``job_catalog.parquet``,
``run_log.parquet``, ``booking_extract.parquet``, ``booking_loads.parquet``,
``provider_registry.parquet``, ``check_rules.parquet``,
``error_playbook.parquet``).  Every job function takes ``(spark, folder)``.
"""
