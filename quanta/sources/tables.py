"""Explicit schemas of the raw tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass over large
folders and fails fast when a delivery changes shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "impressions": (
        "impression_id bigint, user_id bigint, store_id bigint, viewed_at timestamp, "
        "kind_pay string, kind_card string, network string, industry string, gender string, "
        "money double, delay_time double, n_views bigint, view_day_of_week int, label int"
    ),
    "sensor_feed": (
        "msg_offset bigint, topic_partition int, received_at timestamp, msg_key string, value string"
    ),
    "bar_ratings": (
        "ref bigint, company string, company_location string, review_date int, bean_origin string, "
        "bar_name string, cocoa_percent string, ingredients string, characteristics string, rating double"
    ),
    "makers": (
        "company_name string, city string, state_province string, owner_maker string, country string"
    ),
    "shoppers": (
        "customer_id bigint, gender string, age bigint, annual_income_k bigint, spending_score bigint"
    ),
    "daily_prices": (
        "ticker_symbol string, day_date date, open_value double, high_value double, low_value double, "
        "close_value double, volume bigint"
    ),
    "job_pages": "page_id bigint, url string, search_term string, fetched_at timestamp, html string",
    "job_postings": (
        "source_file string, row_index bigint, title string, company string, location string, date string, "
        "salary string, seniority_level string, description string"
    ),
    "crashes": (
        "case_id bigint, state string, region string, month bigint, hour bigint, minutename bigint, "
        "light_condition string, weather string, road_type string, speed_limit bigint, peds bigint, "
        "ve_total bigint, total_per bigint, fatals bigint, severity bigint"
    ),
    "exposure_rates": "file_name string, body string",
    "frame_candidates": (
        "frame_id bigint, camera_id string, captured_at timestamp, width int, height int, "
        "candidates array<array<float>>"
    ),
    "plate_regions": (
        "region_id bigint, frame_id bigint, points array<double>, score double, "
        "logits array<array<float>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
