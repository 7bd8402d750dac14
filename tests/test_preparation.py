from pyspark.sql import functions as F

from quanta.operators.recipe import load_recipe
from quanta.plans.preparation import prepare_table
from quanta.sources.csv import read_csv
from quanta.sources.snapshot import SnapshotStore


def _table(spark):
    # Made-up rows with nulls, a repeated row and a placeholder value.
    rows = [(1, "unkonwn", 5.0, "x"), (2, "male", None, "y"), (2, "male", None, "y"), (3, "", 900.0, None),
            (4, "female", 7.0, "x")]
    return spark.createDataFrame(rows, "id long, gender string, money double, kind string")


def test_snapshot_store_drop_restore_reset(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    df = _table(spark)
    store.save(df, "original")
    store.save(store.restore("original").dropDuplicates(), "dedup")
    store.drop("dedup")
    assert store.versions() == ["original"]
    assert store.reset().count() == 5
    listing = {r.version: r.rows for r in store.listing().collect()}
    assert listing == {"original": 5}


def test_prepare_table_logs_recipe_and_exports(spark, tmp_path):
    steps = [{"kind": "map_values", "column": "gender", "mapping": {"unkonwn": "unknown", "": "unknown"}},
             {"kind": "impute", "column": "money", "strategy": "median"},
             {"kind": "cap", "column": "money", "factor": 1.5},
             {"kind": "one_hot", "column": "kind"},
             {"kind": "drop_duplicates"}]
    before, prepared, after = prepare_table(_table(spark), steps, str(tmp_path / "out"), str(tmp_path / "r"), "t")
    assert prepared.count() == 4
    assert {r.gender for r in prepared.collect()} == {"unknown", "male", "female"}
    assert prepared.where(F.col("money").isNull()).count() == 0
    back = read_csv(spark, str(tmp_path / "out"), prepared.schema)
    assert back.count() == 4
    log = load_recipe(spark, str(tmp_path / "r"), "t").log()
    assert [s["kind"] for s in log] == [s["kind"] for s in steps]
    assert log[1]["value"] == 7.0 and log[3]["values"] == ["x", "y"]
    nulls = {r.column_name: r.nulls for r in before.collect()}
    assert nulls["money"] == 2 and {r.column_name: r.nulls for r in after.collect()}["money"] == 0
