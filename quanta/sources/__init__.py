"""Readers and writers: parquet tables, CSV, workbooks, JSON rate files,
JDBC, HTML pages, images and named dataset versions."""
