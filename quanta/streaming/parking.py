"""Parking sensors: message validation, event-time windows, occupancy and price.

Messages are text ``lot, spot, ISO event time, True|False``.  The stream
reads them with an explicit schema, quarantines invalid messages with the
first failing check, deduplicates identical payloads within the watermark,
counts arrivals per lot and 30-minute event-time window, and upserts each
lot-window row into a serving table.  The same rules exist as batch
functions, used by the status pages and to check the stream's output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.scalar import dynamic_price
from ..sources.tables import SCHEMAS

LOTS = [1, 2, 3]
WINDOW = "30 minutes"
LATENESS = "3 hours"          # late rows within this bound still count
CAPACITY = 500
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_messages(df: DataFrame, value: str = "value") -> DataFrame:
    """Split payloads into fields and attach ``reason`` (null when the message is valid).

    Checks in order: 'fields' (exactly four comma-separated fields), 'lot'
    (field 0, trimmed, single quotes stripped, is 1, 2 or 3), 'time'
    (field 2, trimmed, is an ISO date-time, read as UTC whatever the
    session time zone).
    """
    parts = F.split(F.col(value), ",", -1)
    lot_text = F.regexp_replace(F.trim(F.get(parts, 0)), r"^'+|'+$", "")
    lot = lot_text.try_cast("int")
    time_text = F.trim(F.get(parts, 2))
    event_time = F.when(time_text.rlike(ISO_DATETIME), F.concat(time_text, F.lit("Z")).try_cast("timestamp"))
    spot = F.trim(F.get(parts, 1)).try_cast("int")
    out = df.select("*", F.size(parts).alias("_fields"), lot.alias("lot_id"), spot.alias("spot_id"),
                    event_time.alias("event_time"), (F.trim(F.get(parts, 3)) == F.lit("True")).alias("occupied"))
    reason = (F.when(F.col("_fields") != 4, F.lit("fields"))
               .when(F.col("lot_id").isNull() | ~F.col("lot_id").isin(*LOTS), F.lit("lot"))
               .when(F.col("event_time").isNull(), F.lit("time")))
    return out.withColumn("reason", reason).drop("_fields")


def invalid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("msg_offset", "received_at", "value", "reason")


def valid_messages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def window_counts(valid: DataFrame, stream: bool = False) -> DataFrame:
    """Valid distinct messages and occupied count per lot and tumbling window."""
    if stream:
        valid = valid.withWatermark("event_time", LATENESS).dropDuplicates(["value", "event_time"])
    else:
        valid = valid.dropDuplicates(["value"])
    grouped = valid.groupBy(F.window("event_time", WINDOW).alias("w"), "lot_id").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("occupied").cast("long")).alias("cars"))
    return grouped.select("lot_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "messages", "cars")


def priced_windows(counts: DataFrame) -> DataFrame:
    """Keep windows where every lot reported and price each lot: occrate, price."""
    complete = (counts.groupBy("window_start").agg(F.count_distinct("lot_id").alias("_lots"))
                      .where(F.col("_lots") == len(LOTS)).select("window_start"))
    rate, price = dynamic_price(F.col("cars"), CAPACITY)
    return (counts.join(complete, "window_start", "left_semi")
                  .select(F.col("lot_id").cast("int").alias("lot_id"), "window_start", "window_end",
                          F.col("cars").cast("bigint").alias("cars"), rate.alias("occrate"), price.alias("price")))


def batch_prices(feed: DataFrame) -> DataFrame:
    """The price stream's final result computed in one batch job over a whole feed."""
    return priced_windows(window_counts(valid_messages(parse_messages(feed))))


def window_completeness(feed: DataFrame) -> DataFrame:
    """Per window: lots reporting, valid distinct messages, and whether it is emitted."""
    valid = valid_messages(parse_messages(feed)).dropDuplicates(["value"])
    grouped = valid.groupBy(F.window("event_time", WINDOW).alias("w")).agg(
        F.count_distinct("lot_id").cast("int").alias("lots_reporting"), F.count(F.lit(1)).alias("messages"))
    return grouped.select(F.col("w.start").alias("window_start"), "lots_reporting", "messages",
                          (F.col("lots_reporting") == len(LOTS)).alias("emitted"))


def canonical_events(feed: DataFrame) -> DataFrame:
    """Valid messages with an integer spot in one canonical text line, one row per distinct line."""
    valid = valid_messages(parse_messages(feed)).where(F.col("spot_id").isNotNull())
    flag = F.when(F.col("occupied"), F.lit("True")).otherwise(F.lit("False"))
    # date_format renders in the session zone; shift so the text shows UTC wall time.
    zone = feed.sparkSession.conf.get("spark.sql.session.timeZone")
    utc_text = F.date_format(F.to_utc_timestamp("event_time", zone), TIME_FORMAT)
    line = F.concat_ws(", ", F.col("lot_id").cast("string"), F.col("spot_id").cast("string"), utc_text, flag)
    return (valid.select("event_time", "lot_id", "spot_id", "occupied", line.alias("line"))
                 .dropDuplicates(["line"]))


def publish_lines(events: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write lines as text in event-time order: range partitions, sorted within each."""
    n = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (events.repartitionByRange(n, "event_time", "line").sortWithinPartitions("event_time", "line")
           .select("line").write.mode("overwrite").text(path))
    return path


# ---------------------------------------------------------------------------
# The stream
# ---------------------------------------------------------------------------

def read_sensor_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                       fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The sensor feed as a stream with the declared message schema.

    ``fmt`` may be any file source, or ``kafka`` with the broker and topic in
    ``options`` (its offset, partition, timestamp, key and value columns are
    mapped onto the same message schema).
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("topic_partition"),
                          F.col("timestamp").alias("received_at"), F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("value"))
    reader = reader.schema(SCHEMAS["sensor_feed"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(source)


def _upsert(serving: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Every attempt of a micro-batch writes a new folder under its batch id;
        # a replayed batch carries the same rows, and readers keep one attempt
        # per batch and the newest batch per key, so replays never double
        # count and nothing is ever overwritten or deleted.
        attempt = f"t{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
        rate, price = dynamic_price(F.col("cars"), CAPACITY)
        batch.withColumns({"occrate": rate, "price": price}).write.parquet(f"{serving}/batch_id={batch_id}/attempt={attempt}")
    return write


def run_price_stream(spark: SparkSession, source: str | None, serving: str, quarantine: str, checkpoint: str,
                     file_glob: str | None = None, available_now: bool = True, fmt: str = "parquet",
                     options: dict | None = None):
    """Start the quarantine and price streams; with ``available_now`` run them to completion.

    Otherwise both run as continuous 250 ms micro-batch streams and the two
    StreamingQuery handles are returned for the caller to manage.
    """
    parsed = parse_messages(read_sensor_stream(spark, source, file_glob, fmt, options))
    trigger = {"availableNow": True} if available_now else {"processingTime": "250 milliseconds"}
    q_bad = (invalid_messages(parsed).writeStream.format("parquet").option("path", quarantine)
             .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(**trigger).start())
    counts = window_counts(valid_messages(parsed), stream=True)
    q_good = (counts.writeStream.outputMode("update").foreachBatch(_upsert(serving))
              .option("checkpointLocation", f"{checkpoint}/prices").trigger(**trigger).start())
    if available_now:
        q_bad.awaitTermination()
        q_good.awaitTermination()
    return q_bad, q_good


def read_serving_counts(spark: SparkSession, serving: str) -> DataFrame:
    """Latest row per (lot, window) of the serving table."""
    rows = spark.read.parquet(serving)
    latest = rows.groupBy("lot_id", "window_start").agg(
        F.max_by(F.struct("window_end", "messages", "cars"), F.struct("batch_id", "attempt")).alias("r"))
    return latest.select("lot_id", "window_start", "r.window_end", "r.messages", "r.cars")


def read_served_prices(spark: SparkSession, serving: str) -> DataFrame:
    """Latest priced row per lot of every window in which all lots reported, as the stream wrote it."""
    rows = spark.read.parquet(serving)
    latest = rows.groupBy("lot_id", "window_start").agg(
        F.max_by(F.struct("window_end", F.col("cars").cast("bigint").alias("cars"), "occrate", "price"),
                 F.struct("batch_id", "attempt")).alias("r"))
    complete = (rows.groupBy("window_start").agg(F.count_distinct("lot_id").alias("_lots"))
                    .where(F.col("_lots") == len(LOTS)).select("window_start"))
    return latest.join(complete, "window_start", "left_semi").select(
        F.col("lot_id").cast("int").alias("lot_id"), "window_start", "r.*")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def lot_status(prices: DataFrame, lots=LOTS) -> DataFrame:
    """Latest emitted window per requested lot; nulls for a lot with none."""
    latest = prices.groupBy("lot_id").agg(F.max_by(F.struct("window_end", "occrate", "price"), "window_end").alias("r"))
    wanted = prices.sparkSession.createDataFrame([(int(x),) for x in lots], "lot_id int")
    return wanted.join(latest, "lot_id", "left").select(
        "lot_id", F.col("r.window_end").alias("window_end"), F.col("r.occrate").alias("occrate"),
        F.col("r.price").alias("price"))


def lot_history(prices: DataFrame, n: int = 30) -> DataFrame:
    """Up to ``n`` newest emitted windows per lot, rank 1 = newest."""
    w = Window.partitionBy("lot_id").orderBy(F.col("window_end").desc())
    ranked = prices.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("lot_id", "rank", "window_end", "occrate", "price")


def stays_to_events(stays: DataFrame, start: str = "arrived_at", end: str = "left_at") -> DataFrame:
    """Each parking stay (lot, spot, arrival, departure) becomes an arrival and a departure event."""
    events = F.array(F.struct(F.col(start).alias("event_time"), F.lit(True).alias("occupied")),
                     F.struct(F.col(end).alias("event_time"), F.lit(False).alias("occupied")))
    return stays.select("lot_id", "spot_id", F.inline(events))


def publish_events(events: DataFrame, fmt: str = "text", path: str | None = None,
                   options: dict | None = None) -> None:
    """Send canonical event lines to a text folder or, with ``fmt='kafka'``, to a topic."""
    lines = events.select(F.col("line").alias("value"))
    writer = lines.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)
