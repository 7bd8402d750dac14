"""Cars parked on each spot: arrivals and departures matched in order, as a stream and over a whole feed.

On a spot the car that came first leaves first, and no car stays longer than
two hours.  So what happens on a spot depends on little of its past, which the
stream keeps as state: the cars parked when the watermark passed, and the
messages since then.  Late messages change the counts they belong to.
"""

from __future__ import annotations

import time
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..functions.scalar import dynamic_price
from ..sources.store import write_table
from .parking import CAPACITY, LATENESS, LOTS, parse_messages, read_sensor_stream, valid_messages

MINUTE = 60_000_000                 # in microseconds, as all times here
LONGEST_STAY = 120 * MINUTE
WINDOW = 30 * MINUTE
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STAYS = "lot_id int, spot_id int, arrived bigint, departed bigint"
CHANGES = "lot_id int, window_start bigint, change bigint, reported boolean"


def match_stays(events: Iterable[tuple[int, bool]], parked: list[int]) -> Iterator[tuple[int, int | None]]:
    """Arrival and departure of the cars that leave a spot during ``events``; those still there stay in ``parked``.

    Events are times with True for an arrival, in order, departures first.
    A car without a departure is gone after the longest stay.
    """
    for at, arrives in events:
        while parked and at - parked[0] > LONGEST_STAY:
            yield parked.pop(0), None
        if arrives:
            parked.append(at)
        elif parked:
            yield parked.pop(0), at


def window_ends(arrived: int, departed: int | None) -> range:
    """Ends of the windows at which a car is parked: those after it came, up to when it left."""
    last = arrived + LONGEST_STAY if departed is None else departed
    return range((arrived // WINDOW + 1) * WINDOW, last + 1, WINDOW)


def parked_at(events: Iterable[tuple[int, bool]], parked: list[int]) -> Counter:
    """Cars at each window end, given the cars parked before and all events since."""
    queue = list(parked)
    counts = Counter(end for stay in match_stays(events, queue) for end in window_ends(*stay))
    counts.update(end for arrived in queue for end in window_ends(arrived, None))
    return counts


class SpotOccupancy(StatefulProcessor):
    """Turns the messages of a spot into changes of the number of cars at each window end.

    State holds the cars that were parked when the watermark last passed, and
    later messages.  A timer fires when the watermark passes them all: no
    message can come before them any more, so only the cars still parked are kept.
    """

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("spot", "parked array<bigint>, arrivals array<bigint>, departures array<bigint>")

    def _load(self) -> tuple[list[int], set[tuple[int, bool]]]:
        held = self.state.get()
        if held is None:
            return [], set()
        return list(held[0]), {(at, True) for at in held[1]} | {(at, False) for at in held[2]}

    def _save(self, parked: list[int], events: set[tuple[int, bool]]) -> None:
        if not parked and not events:
            self.state.clear()
            return
        self.state.update((parked, *[sorted(at for at, arrives in events if arrives == kind) for kind in (True, False)]))
        if not list(self.handle.listTimers()):
            last = max([at for at, _ in events] or [parked[-1] + LONGEST_STAY])
            self.handle.registerTimer(last // 1000 + 1)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        parked, events = self._load()
        before, reported = sorted(events), set()
        for part in rows:
            reported.update((part["at"] // WINDOW * WINDOW).tolist())
            moves = part[part["moves"]]
            events.update(zip(moves["at"].tolist(), moves["arrives"].tolist()))
        change = parked_at(sorted(events), parked)
        change.subtract(parked_at(before, parked))
        self._save(parked, events)
        starts = sorted({end - WINDOW for end, n in change.items() if n} | reported)
        yield pd.DataFrame({"lot_id": key[0], "window_start": starts, "change": [change[s + WINDOW] for s in starts],
                            "reported": [s in reported for s in starts]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        parked, events = self._load()
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        settled = {event for event in events if event[0] < passed}
        for _ in match_stays(sorted(settled), parked):
            pass                                    # its changes are out already
        self.handle.deleteTimer(expiredTimerInfo.getExpiryTimeInMs())
        self._save([at for at in parked if passed - at <= LONGEST_STAY], events - settled)
        yield pd.DataFrame({"lot_id": [], "window_start": [], "change": [], "reported": []}).astype(
            {"lot_id": "int32", "window_start": "int64", "change": "int64", "reported": "bool"})

    def close(self) -> None:
        pass


def spot_events(feed: DataFrame) -> DataFrame:
    """Valid messages with ``at`` in microseconds; ``moves`` tells arrivals and departures on a spot from the rest."""
    flag = F.trim(F.get(F.split("value", ",", -1), 3))
    return valid_messages(parse_messages(feed)).select(
        F.col("lot_id"), F.col("spot_id"), "event_time", F.unix_micros("event_time").alias("at"),
        (flag == "True").alias("arrives"), (flag.isin("True", "False") & F.col("spot_id").isNotNull()).alias("moves"))


def run_occupancy_stream(spark: SparkSession, source: str | None, serving: str, checkpoint: str, file_glob: str | None = None,
                         available_now: bool = True, fmt: str = "parquet", options: dict | None = None):
    """Start the stream that keeps ``serving`` up to date; with ``available_now`` run it to completion.

    Each micro-batch writes one row for every
    lot and window that it touches, with the change in parked cars.  A
    repeated batch writes the same changes again, of which readers take one copy.
    """
    events = spot_events(read_sensor_stream(spark, source, file_glob, fmt, options)).withWatermark("event_time", LATENESS)
    changes = events.groupBy("lot_id", "spot_id").transformWithStateInPandas(
        SpotOccupancy(), outputStructType=CHANGES, outputMode="Update", timeMode="EventTime")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        attempt = f"t{time.time_ns():020d}{uuid.uuid4().hex[:6]}"
        (batch.groupBy("lot_id", "window_start").agg(F.sum("change").alias("change"), F.max("reported").alias("reported"))
              .write.parquet(f"{serving}/batch_id={batch_id}/attempt={attempt}"))

    trigger = {"availableNow": True} if available_now else {"processingTime": "1 second"}
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")    # the one that has timers
    try:
        query = (changes.writeStream.outputMode("update").foreachBatch(upsert)
                        .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    if available_now:
        query.awaitTermination()
    return query


def net_occupancy(counts: DataFrame) -> DataFrame:
    """Rate and price of ``(lot_id, window_start, cars, reported)`` for windows in which every lot reported."""
    complete = counts.where("reported").groupBy("window_start").agg(F.count_distinct("lot_id").alias("lots")).where(F.col("lots") == len(LOTS))
    rate, price = dynamic_price(F.col("cars"), CAPACITY)
    return (counts.join(complete, "window_start", "left_semi")
                  .select("lot_id", F.timestamp_micros("window_start").alias("window_start"),
                          F.timestamp_micros(F.col("window_start") + WINDOW).alias("window_end"),
                          F.col("cars").cast("bigint").alias("cars"), rate.alias("occrate"), price.alias("price")))


def read_occupancy(spark: SparkSession, serving: str) -> DataFrame:
    """The lot-window rows that :func:`run_occupancy_stream` serves."""
    rows = spark.read.parquet(serving)
    last = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return net_occupancy(rows.join(last, ["batch_id", "attempt"], "left_semi").groupBy("lot_id", "window_start")
                             .agg(F.sum("change").alias("cars"), F.max("reported").alias("reported")))


def stays(feed: DataFrame) -> DataFrame:
    """``(lot_id, spot_id, arrived, departed)`` of every car in a whole feed; ``departed`` is null if no message tells.

    Tasks read the messages of their spots in order and remember only the cars
    parked, so a spot may have any number of messages.
    """
    moves = (spot_events(feed).where("moves").select("lot_id", "spot_id", "at", "arrives").distinct()
                              .repartition("lot_id", "spot_id").sortWithinPartitions("lot_id", "spot_id", "at", "arrives"))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spot, parked = None, []
        for part in batches:
            found = []
            for key, rows in part.groupby(["lot_id", "spot_id"], sort=False):
                if key != spot:
                    found += [(*spot, at, None) for at in parked] if spot else []
                    spot, parked = key, []
                found += [(*key, *stay) for stay in match_stays(zip(rows["at"].tolist(), rows["arrives"].tolist()), parked)]
            yield _stay_rows(found)
        yield _stay_rows([(*spot, at, None) for at in parked] if spot else [])

    return moves.mapInPandas(match, STAYS)


def _stay_rows(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["lot_id", "spot_id", "arrived", "departed"]).astype(
        {"lot_id": "int32", "spot_id": "int32", "arrived": "int64", "departed": "Int64"})


def batch_occupancy(feed: DataFrame) -> DataFrame:
    """What :func:`read_occupancy` gives once the stream has read all of ``feed``, in one batch job."""
    last = F.coalesce("departed", F.col("arrived") + LONGEST_STAY)
    first = F.floor(F.col("arrived") / WINDOW) * WINDOW
    starts = F.when(last >= first + WINDOW, F.sequence(first, last - WINDOW, F.lit(WINDOW).cast("bigint")))
    parked = stays(feed).select("lot_id", F.explode(starts).alias("window_start"), F.lit(1).alias("cars"), F.lit(False).alias("reported"))
    heard = spot_events(feed).select("lot_id", (F.floor(F.col("at") / WINDOW) * WINDOW).alias("window_start"), F.lit(0), F.lit(True)).distinct()
    return net_occupancy(parked.union(heard).groupBy("lot_id", "window_start")
                               .agg(F.sum("cars").alias("cars"), F.max("reported").alias("reported")))


def priced_stays(feed: DataFrame, prices: DataFrame) -> DataFrame:
    """Every stay with its minutes and the price posted when the car came: that of the newest window which had ended.

    ``prices`` has a price for some windows of each lot.  Each is carried on
    over the windows up to the next, so that stays find theirs by an equal join.
    """
    parked = write_table(stays(feed), "parking-stays")
    last = parked.agg(F.max("arrived")).first()[0]
    following = F.lead("end").over(Window.partitionBy("lot_id").orderBy("end"))
    posted = (prices.select("lot_id", "price", F.unix_micros("window_end").alias("end"))
                    .withColumn("until", F.coalesce(following, F.greatest(F.lit(last), "end") + WINDOW))
                    .select("lot_id", "price", F.explode(F.sequence("end", F.col("until") - 1, F.lit(WINDOW).cast("bigint"))).alias("slot")))
    return (parked.withColumn("slot", F.floor(F.col("arrived") / WINDOW) * WINDOW).join(posted, ["lot_id", "slot"], "left")
                  .select("lot_id", "spot_id", F.timestamp_micros("arrived").alias("arrived_at"), F.timestamp_micros("departed").alias("left_at"),
                          ((F.col("departed") - F.col("arrived")) / MINUTE).alias("minutes"), F.col("price").alias("posted_price")))
