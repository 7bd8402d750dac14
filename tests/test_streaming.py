import os
import tempfile

import pyarrow.parquet as pq

from quanta.streaming import parking as pk
from tests.oracle import _rows


def test_stream_equals_batch_and_restart_adds_nothing_twice(spark, sf01):
    table = pq.read_table(os.path.join(sf01, "sensor_feed.parquet"))
    src = tempfile.mkdtemp(prefix="feed-")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "part-0.parquet"))
    out = tempfile.mkdtemp(prefix="serve-")
    serving, quarantine, ckpt = f"{out}/serving", f"{out}/quarantine", f"{out}/ckpt"
    pk.run_price_stream(spark, src, serving, quarantine, ckpt)
    pq.write_table(table.slice(half), os.path.join(src, "part-1.parquet"))
    pk.run_price_stream(spark, src, serving, quarantine, ckpt)
    pk.run_price_stream(spark, src, serving, quarantine, ckpt)
    streamed = pk.priced_windows(pk.read_serving_counts(spark, serving))
    batch = pk.batch_prices(spark.read.parquet(os.path.join(sf01, "sensor_feed.parquet")))
    assert sorted(_rows(streamed.collect())) == sorted(_rows(batch.collect()))
    bad = spark.read.parquet(quarantine)
    expected_bad = pk.invalid_messages(pk.parse_messages(spark.read.parquet(os.path.join(sf01, "sensor_feed.parquet"))))
    assert bad.count() == expected_bad.count()
    assert bad.select("msg_offset").distinct().count() == bad.count()


def test_validation_reasons(spark):
    # Made-up sensor payloads covering each rejection reason.
    rows = [(1, "1, 5, 2024-03-01T08:00:00, True"), (2, ""), (3, "2, 41"), (4, "'3', 1, 2024-03-01T08:00:00, 1"),
            (5, "4, 1, 2024-03-01T08:00:00, True"), (6, "1, 1, not-a-time, True"), (7, "1;2;3;4"),
            (8, "1, 12, 2024-03-05T07:15:00, True, extra")]
    df = spark.createDataFrame(rows, "msg_offset long, value string")
    got = {r.msg_offset: (r.reason, r.occupied) for r in pk.parse_messages(df).collect()}
    assert got[1] == (None, True)
    assert got[4] == (None, False)
    assert [got[i][0] for i in [2, 3, 5, 6, 7, 8]] == ["fields", "fields", "lot", "time", "fields", "fields"]


def test_event_times_are_utc_in_any_session_time_zone(spark):
    df = spark.createDataFrame([(1, "1, 5, 2024-03-04T08:00:00, True")], "msg_offset long, value string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        epoch = pk.parse_messages(df).selectExpr("unix_micros(event_time) AS us").first().us
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert epoch == 1709539200 * 1_000_000


def test_published_lines_show_utc_time_in_any_session_time_zone(spark):
    df = spark.createDataFrame([(1, "'2', 41, 2024-03-04T08:00:00.123456, True ")], "msg_offset long, value string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        line = pk.canonical_events(df).first().line
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert line == "2, 41, 2024-03-04T08:00:00.123456, True"
