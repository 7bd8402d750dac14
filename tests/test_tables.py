from pyspark.sql import functions as F

from quanta.operators.tables import (cast_columns, drop_missing, filter_keys, head_tail, project_columns,
                                     select_by_type, union_tables)
from quanta.streaming.parking import stays_to_events


def test_shaping_operators(spark):
    df = spark.createDataFrame([(1, " a", "3"), (2, None, "x"), (None, "c", "5")], "id int, ` name ` string, n string")
    assert project_columns(df, strip=True, rename={"name": "label"}).columns == ["id", "label", "n"]
    assert select_by_type(df).columns == ["id"]
    assert [r.n for r in cast_columns(df, {"n": "int"}, default=0).collect()] == [3, 0, 5]
    assert filter_keys(df, "id", exclude=[1]).count() == 2
    assert drop_missing(df).count() == 1
    assert [r.id for r in head_tail(df.where(F.col("id").isNotNull()), [F.col("id")], 1, "tail").collect()] == [2]
    assert union_tables(df.select("id"), df.select("n")).columns == ["id", "n"]


def test_stays_become_two_events(spark):
    stays = spark.createDataFrame([(1, 7, "2024-03-01 08:00:00", "2024-03-01 09:00:00")],
                                  "lot_id int, spot_id int, arrived_at string, left_at string")
    events = stays_to_events(stays).collect()
    assert [(e.event_time, e.occupied) for e in events] == [("2024-03-01 08:00:00", True), ("2024-03-01 09:00:00", False)]
