"""Stored-table layouts, zero factors, and laws of the trained models."""

import os

import numpy as np

from quanta.plans import parking
from quanta.sources.csv import read_csv, write_csv
from quanta.streaming.parking import batch_prices


def test_price_stream_reads_a_table_of_part_files(spark, sf01, tmp_path):
    feed = parking.feed(spark, sf01)
    feed.repartition(3).write.parquet(str(tmp_path / "sensor_feed.parquet"))
    served = parking.parking_price_stream(spark, str(tmp_path))
    expected = batch_prices(feed)
    assert served.columns == expected.columns and expected.count() > 0
    assert sorted(map(str, served.collect())) == sorted(map(str, expected.collect()))


def test_csv_keeps_outer_blanks(spark, tmp_path):
    path = write_csv(spark.createDataFrame([(" x ", "\ty")], "a string, b string"), str(tmp_path / "out"))
    assert tuple(read_csv(spark, path, "a string, b string").first()) == (" x ", "\ty")
