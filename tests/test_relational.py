import math
import random

import numpy as np
from pyspark.sql import functions as F

from quanta.operators.relational import (equal_width_bins, exact_quantiles, global_index, rank_within_groups,
                                         smallest_by_hash, top_k)


def test_global_index_is_dense_and_ordered(spark):
    rng = random.Random(1)
    rows = [(i, rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, ts long")
    out = global_index(df, ["ts", "id"], "n", partitions=7).collect()
    got = sorted((r["n"], r["ts"], r["id"]) for r in out)
    want = sorted((t, i) for i, t in rows)
    assert [g[0] for g in got] == list(range(len(rows)))
    assert [(g[1], g[2]) for g in got] == want


def test_rank_within_groups_restarts_per_group(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "b"), ("b", "z"), ("a", "m"), ("b", "c")], "g string, v string")
    got = {(r["g"], r["v"]): r["code"] for r in rank_within_groups(df, "g", ["v"]).collect()}
    assert got == {("a", "b"): 0, ("a", "m"): 1, ("a", "x"): 2, ("b", "c"): 0, ("b", "z"): 1}


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.lognormal(3, 1, 5000), [0.0] * 300, [1e6]])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = exact_quantiles(df, ["x"], probs)["x"]
    want = np.quantile(values, probs)
    assert all(math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12) for g, w in zip(got, want))


def test_exact_quantiles_of_heavily_tied_columns(spark):
    rows = [(i % 7, 3.5 if i % 100 else None) for i in range(7000)]
    got = exact_quantiles(spark.createDataFrame(rows, "x int, y double"), ["x", "y"], [0.1, 0.25, 0.5, 0.93])
    assert got == {"x": np.quantile([x for x, _ in rows], [0.1, 0.25, 0.5, 0.93]).tolist(), "y": [3.5] * 4}


def test_exact_quantiles_small_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.75])["x"] == [1.75, 4.75]


def test_exact_quantiles_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])["x"] == [None]


def test_smallest_by_hash_is_exact_and_matches_a_full_sort(spark):
    df = spark.range(20000).withColumnRenamed("id", "k")
    for k in [0, 1, 777, 19999, 20000, 30000]:
        got = smallest_by_hash(df, ["k"], k, seed=5)
        want = (df.withColumn("h", F.xxhash64(F.lit(5), "k")).orderBy("h", "k").limit(k).select("k"))
        assert got.count() == min(k, 20000)
        assert sorted(r.k for r in got.collect()) == sorted(r.k for r in want.collect())


def test_equal_width_bins_last_bin_closed_and_constant_column(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (9.99,), (10.0,)], "x double")
    assert [r.bin for r in equal_width_bins(df, "x", 10).orderBy("x").collect()] == [1, 6, 10, 10]
    flat = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert {r.bin for r in equal_width_bins(flat, "x", 10).collect()} == {1}


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (2, 7), (4, 1)], "k int, v int")
    out = top_k(df, [F.col("v").desc(), F.col("k").asc()], 3).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in out] == [(1, 2), (2, 1), (3, 3)]
