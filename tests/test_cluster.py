"""k-means against a plain version on the same rows."""

import math

import numpy as np
import pytest

from quanta.operators.cluster import kmeans_models, kmeans_segments
from quanta.plans import shoppers


def plain_kmeans(x, k, rng):
    """One fit from k-means++ starts: its within-cluster sum of squares."""
    distances = lambda centres: ((x[:, None] - np.array(centres)[None]) ** 2).sum(axis=2)
    centres = [x[rng.integers(len(x))]]
    while len(centres) < k:
        far = distances(centres).min(axis=1)
        centres.append(x[rng.choice(len(x), p=far / far.sum())])
    while True:
        nearest = distances(centres).argmin(axis=1)
        moved = [x[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(k)]
        if np.allclose(moved, centres, rtol=0, atol=1e-12):
            return distances(centres).min(axis=1).sum()
        centres = moved


def test_elbow_is_as_low_as_independent_restarts(spark, odd):
    got = {r.k: r.wcss for r in shoppers.segment_elbow(spark, odd).collect()}
    x = shoppers.shoppers(spark, odd).select("annual_income_k", "spending_score").dropna().toPandas().to_numpy(float)
    rng = np.random.default_rng(7)
    assert sorted(got) == list(range(1, 11)) and got[10] < got[1]
    assert math.isclose(got[1], len(x) * x.var(axis=0).sum(), rel_tol=1e-9)
    for k in range(2, 11):
        assert got[k] <= 1.01 * min(plain_kmeans(x, k, rng) for _ in range(10))


def test_age_segments_are_nearest_means_in_order(spark, odd):
    seg = shoppers.segment_age_spending(spark, odd).toPandas()
    people = shoppers.shoppers(spark, odd).select("customer_id", "age", "spending_score").dropna(subset=["age", "spending_score"]).toPandas()
    assert len(seg) == len(people)
    centres = seg.groupby("segment")[["centroid_age", "centroid_score"]].first()
    assert list(centres.index) == [1, 2, 3, 4] and centres["centroid_age"].is_monotonic_increasing
    joined = people.drop_duplicates("customer_id").merge(seg.drop_duplicates("customer_id"), on="customer_id")
    x = joined[["age", "spending_score"]].to_numpy(float)
    distance = ((x[:, None] - centres.to_numpy()[None]) ** 2).sum(axis=2)
    assert np.allclose(distance[np.arange(len(x)), joined["segment"] - 1], distance.min(axis=1))


def test_repeated_rows_weigh_and_few_points_give_few_segments(spark):
    df = spark.createDataFrame([(0.0,)] * 9 + [(10.0,)] + [(100.0,), (None,)], "a double")
    models = kmeans_models(df, ["a"], [1, 2, 5], restarts=3)
    assert models[1] == (pytest.approx(9 * 100 + 90 ** 2), [(pytest.approx(10.0),)])
    assert models[2] == (pytest.approx(90.0), [(pytest.approx(1.0),), (100.0,)])
    assert models[5] == (0.0, [(0.0,), (10.0,), (100.0,)])


def test_no_rows(spark):
    df = spark.createDataFrame([], "a double, b double")
    assert kmeans_models(df, ["a", "b"], [1, 3]) == {1: (0.0, []), 3: (0.0, [])}
    assert kmeans_segments(df, ["a", "b"], 3, ["x", "y"]).count() == 0
