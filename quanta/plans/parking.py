"""Parking lots: the price stream, its quarantine, status pages and re-published events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir
from ..sources.store import write_table
from ..sources.tables import read_table
from ..streaming import occupancy
from ..streaming import parking as pk


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_feed")


def feed_files(spark: SparkSession, data_dir: str) -> tuple[str, str | None]:
    """Folder and file pattern of the feed: a stream reads folders, so a table in one file is picked out of the one around it."""
    table = f"{data_dir}/sensor_feed.parquet"
    return (table, None) if pk.is_folder(spark, table) else (data_dir, "sensor_feed.parquet")


def parking_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sensor stream to completion and return the priced lot-window rows it served."""
    base = job_dir(spark, "parking_stream")
    serving, quarantine = f"{base}/serving", f"{base}/quarantine"
    source, file_glob = feed_files(spark, data_dir)
    pk.run_price_stream(spark, source, serving, quarantine, f"{base}/checkpoints", file_glob=file_glob)
    return pk.read_served_prices(spark, serving)


_VALID_SQL = r"""
p AS (SELECT msg_offset, received_at, value, string_split(value, ',') AS f FROM sensor_feed),
q AS (SELECT *, len(f) AS nf,
             TRY_CAST(regexp_replace(trim(f[1]), '^''+|''+$', '', 'g') AS INTEGER) AS lot,
             TRY_CAST(trim(f[2]) AS INTEGER) AS spot,
             CASE WHEN regexp_matches(trim(f[3]), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$')
                  THEN TRY_CAST(trim(f[3]) AS TIMESTAMP) END AS event_time,
             trim(f[4]) = 'True' AS occupied FROM p),
r AS (SELECT *, CASE WHEN nf <> 4 THEN 'fields' WHEN lot IS NULL OR lot NOT IN (1, 2, 3) THEN 'lot'
                     WHEN event_time IS NULL THEN 'time' END AS reason FROM q),
v AS (SELECT DISTINCT ON (value) * FROM r WHERE reason IS NULL),
c AS (SELECT lot, time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, count(*) AS messages,
             sum(CAST(occupied AS BIGINT)) AS cars FROM v GROUP BY ALL)
"""
_PRICED_SQL = f"""
WITH {_VALID_SQL},
e AS (SELECT window_start FROM c GROUP BY window_start HAVING count(DISTINCT lot) = 3),
priced AS (SELECT CAST(lot AS INTEGER) AS lot_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end,
                  cars, least(100.0, cars / 500.0 * 100.0) AS occrate,
                  2.0 + least(100.0, cars / 500.0 * 100.0) / 100.0 * 20.0 AS price
           FROM c WHERE window_start IN (SELECT window_start FROM e))
"""
PARKING_PRICE_STREAM_SQL = _PRICED_SQL + "SELECT * FROM priced"


def sensor_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the price stream cannot use, with the first failing check; written as a table."""
    bad = pk.invalid_messages(pk.parse_messages(feed(spark, data_dir)))
    return write_table(bad, "sensor_quarantine")


SENSOR_INVALID_MESSAGES_SQL = f"WITH {_VALID_SQL} SELECT msg_offset, received_at, value, reason FROM r WHERE reason IS NOT NULL"


def parking_lot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest occupancy rate and price of lots 1, 2 and 3."""
    return pk.lot_status(pk.batch_prices(feed(spark, data_dir)))


PARKING_LOT_STATUS_SQL = _PRICED_SQL + """
, l AS (SELECT unnest([1, 2, 3]) AS lot_id),
m AS (SELECT lot_id, arg_max(window_end, window_end) AS window_end, arg_max(occrate, window_end) AS occrate,
             arg_max(price, window_end) AS price FROM priced GROUP BY lot_id)
SELECT CAST(l.lot_id AS INTEGER) AS lot_id, m.window_end, m.occrate, m.price FROM l LEFT JOIN m USING (lot_id)
"""


def parking_lot_history(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The 30 newest priced windows of each lot, newest first."""
    return pk.lot_history(pk.batch_prices(feed(spark, data_dir)), n)


PARKING_LOT_HISTORY_SQL = _PRICED_SQL + """
, h AS (SELECT lot_id, CAST(row_number() OVER (PARTITION BY lot_id ORDER BY window_end DESC) AS INTEGER) AS rank,
               window_end, occrate, price FROM priced)
SELECT * FROM h WHERE rank <= 30
"""


def lot_window_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with valid messages, the lots that reported, and whether the stream emits them."""
    return pk.window_completeness(feed(spark, data_dir))


LOT_WINDOW_COMPLETENESS_SQL = f"""
WITH {_VALID_SQL}
SELECT time_bucket(INTERVAL 30 MINUTE, event_time) AS window_start, CAST(count(DISTINCT lot) AS INTEGER) AS lots_reporting,
       count(*) AS messages, count(DISTINCT lot) = 3 AS emitted FROM v GROUP BY ALL
"""


def sensor_event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events in canonical text, published in event-time order to a text folder."""
    events = pk.canonical_events(feed(spark, data_dir))
    pk.publish_lines(events, job_dir(spark, "sensor_events"))
    return events


SENSOR_EVENT_PUBLISH_SQL = f"""
WITH {_VALID_SQL},
e AS (SELECT event_time, CAST(lot AS INTEGER) AS lot_id, spot AS spot_id, occupied,
             concat_ws(', ', CAST(lot AS VARCHAR), CAST(spot AS VARCHAR), strftime(event_time, '%Y-%m-%dT%H:%M:%S.%f'),
                       CASE WHEN occupied THEN 'True' ELSE 'False' END) AS line
      FROM r WHERE reason IS NULL AND spot IS NOT NULL)
SELECT DISTINCT ON (line) * FROM e
"""


def lot_net_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars parked in each lot at the end of every window, with the rate and price that follow, kept by a stream with state per spot."""
    base = job_dir(spark, "parking_occupancy")
    source, file_glob = feed_files(spark, data_dir)
    occupancy.run_occupancy_stream(spark, source, f"{base}/serving", f"{base}/checkpoint", file_glob=file_glob)
    return occupancy.read_occupancy(spark, f"{base}/serving")


def parking_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every car's stay, with its minutes and the price that was posted when it came; written as a table."""
    messages = feed(spark, data_dir)
    return write_table(occupancy.priced_stays(messages, pk.batch_prices(messages)), "parking_stays")
