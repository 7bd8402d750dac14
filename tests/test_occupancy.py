import os
import random
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from quanta.streaming import occupancy as oc
from quanta.streaming import parking as pk

START = datetime(2024, 3, 4, 8)


def message(lot, spot, minutes, flag):
    """A made-up sensor payload."""
    return f"{lot}, {spot}, {(START + timedelta(minutes=minutes)).isoformat()}, {flag}"


def feed_of(spark, payloads):
    return spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "msg_offset long, value string")


def plain_cars(moves, end):
    """Cars on a spot at minute ``end``: all moves before it replayed on a list."""
    cars = []
    for at, arrives in sorted(set(m for m in moves if m[0] < end)):
        cars = [c for c in cars if at - c <= 120]
        if arrives:
            cars.append(at)
        elif cars:
            cars.pop(0)
    return sum(end - c <= 120 for c in cars)


def test_counts_equal_a_plain_replay_in_any_order(spark):
    rng = random.Random(4)
    moves = {(lot, spot): [(rng.randrange(600), rng.random() < 0.55) for _ in range(40)] for lot in (1, 2, 3) for spot in (1, 2)}
    payloads = [message(*key, at, str(arrives)) for key, spot in moves.items() for at, arrives in spot]
    payloads += payloads[:50] + [message(1, 1, 15, "true"), message(1, "x", 15, "True"), message(9, 1, 15, "True"), "junk"]
    rng.shuffle(payloads)
    rows = oc.batch_occupancy(feed_of(spark, payloads)).collect()
    assert len(rows) > 50
    for r in rows:
        end = (r["window_end"] - START).total_seconds() / 60
        cars = sum(plain_cars(spot, end) for (lot, _), spot in moves.items() if lot == r["lot_id"])
        assert (r["cars"], r["occrate"], r["price"]) == (cars, cars / 500 * 100, 2 + cars / 500 * 100 / 100 * 20)


def test_stays_in_order_of_arrival(spark):
    payloads = [message(1, 7, 0, "True"), message(1, 7, 20, "True"), message(1, 7, 30, "False"), message(1, 7, 20, "False"),
                message(1, 7, 141, "False"), message(1, 7, 200, "True"), message(1, 7, 320, "False"), message(2, 7, 0, "False")]
    payloads += [message(lot, 1, 45, "none") for lot in (1, 2, 3)]           # prices from minute 60 on
    feed = feed_of(spark, payloads)
    got = {(r["arrived_at"] - START).total_seconds() / 60: (r["minutes"], r["posted_price"])
           for r in oc.priced_stays(feed, pk.batch_prices(feed)).collect()}
    assert got == {0: (20, None), 20: (10, None), 200: (120, 2.0)}


def test_stream_keeps_parked_cars_over_restarts(spark, sf01):
    """The feed arrives in twelve files over three starts; the last ones find cars that came before a restart."""
    table = pq.read_table(os.path.join(sf01, "sensor_feed.parquet")).sort_by("received_at")
    source, out, files = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="serve-"), 12
    size = -(-table.num_rows // files)
    for start in range(3):
        for part in range(start * 4, start * 4 + 4):
            pq.write_table(table.slice(part * size, size), os.path.join(source, f"part-{part:02}.parquet"))
        oc.run_occupancy_stream(spark, source, f"{out}/serving", f"{out}/checkpoint", options={"maxFilesPerTrigger": "1"})
    served = oc.read_occupancy(spark, f"{out}/serving").collect()
    whole = oc.batch_occupancy(spark.read.parquet(os.path.join(sf01, "sensor_feed.parquet"))).collect()
    assert len(whole) > 1000 and sorted(served) == sorted(whole)


def test_empty_feed(spark):
    assert oc.batch_occupancy(feed_of(spark, ["junk"])).count() == 0
    assert oc.priced_stays(feed_of(spark, ["junk"]), pk.batch_prices(feed_of(spark, ["junk"]))).count() == 0
