import numpy as np
import pytest

from quanta.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, i string"


def test_components_equal_a_local_decomposition(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((3000, 6)) @ rng.standard_normal((6, 6))).astype(np.float32)
    vectors[1000:2000] = vectors[0]                 # one vector in a third of the rows
    rows = [(i, v.tolist(), None, "x") for i, v in enumerate(vectors)]
    odd = [(9001, None, None, None), (9002, [1.0, None, 0.0, 0.0, 0.0, 0.0], None, None), (9003, [float("nan")] * 6, None, None),
           (9004, [float("inf")] * 6, None, None), (9005, [1.0], None, None), (9006, [], None, None), rows[5]]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(got) == 4 * 3001
    x = np.floor(256 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    want = ((x - sums / n) @ axes / np.sqrt(variance))[:, ::-1]
    values = np.zeros((3000, 4))
    for r in got:
        values[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == ((n * x[r["vec_id"]] - sums) ** 2).sum() and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(variance[-r["component"]] / variance.sum())
    sign = np.sign((values * want[:, :4]).sum(axis=0))
    assert np.abs(values * sign - want[:, :4]).max() < 1e-9


def test_components_without_variance_are_null(spark):
    rows = [(i, [float(i % 3), 1.0, 2.0], None, None) for i in range(9)]
    got = {(r["vec_id"], r["component"]): r for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 27 and got[0, 1]["explained"] == pytest.approx(1) and got[4, 1]["whitened"] == pytest.approx(0)
    assert all(got[i, k]["whitened"] is None for i in range(9) for k in (2, 3))
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], None, None)] * 2, SCHEMA)).collect()
    assert [(r["whitened"], r["explained"], r["deviation"]) for r in same] == [(None, None, 0)] * 4


def test_huge_entries_and_empty_tables(spark):
    rows = [(1, [3e38, 0.0], None, None), (2, [0.0, 1.0], None, None), (3, [1.0, 1.0], None, None)]
    assert {r["deviation"] for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, None, None, None)], SCHEMA)).count() == 0
