"""End-to-end jobs, one module per domain.  Every job takes
``(spark, data_dir)``, reads the raw tables from ``data_dir`` and returns a
DataFrame.  Reference SQL for DuckDB sits beside a job as a ``*_SQL``
constant where the result can be stated in SQL."""
