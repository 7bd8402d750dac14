"""Jobs without reference SQL, checked against brute force or the laws they must keep."""

import duckdb
import numpy as np
import pytest

from quanta.plans import clicks, prices, severity, shoppers


def test_undersample_laws_on_odd_rows(spark, odd):
    out = clicks.ctr_undersample(spark, odd)
    dedup = clicks.distinct_impressions(spark, odd)
    n1 = dedup.where("label = 1").count()
    n0 = dedup.where("label = 0").count()
    got = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert got[1] == n1 and got[0] == min(n0, n1 * 5 // 4)
    assert out.select("impression_id").distinct().count() == out.count()


def test_forecast_backtest_laws(spark, odd):
    rows = prices.forecast_backtest(spark, odd).collect()
    assert rows
    for r in rows:
        assert r.train_rows + r.test_rows >= 10
        assert abs(r.rmse ** 2 - r.mse) < 1e-9 * max(1.0, r.mse) and r.mae <= r.rmse + 1e-12
        assert 0.01 <= r.alpha <= 0.99


def test_segments_keep_their_laws(spark, odd):
    seg = shoppers.segment_income_spending(spark, odd).toPandas()
    data = duckdb.sql(f"SELECT customer_id, annual_income_k, spending_score FROM '{odd}/shoppers.parquet' "
                      "WHERE annual_income_k IS NOT NULL AND spending_score IS NOT NULL").df()
    joined = data.merge(seg, on="customer_id")
    assert len(joined) == len(data) == len(seg)
    cents = joined.groupby("segment")[["annual_income_k", "spending_score"]].mean()
    firsts = joined.groupby("segment")[["centroid_income", "centroid_score"]].first()
    assert np.allclose(cents.to_numpy(), firsts.to_numpy(), atol=1e-6)
    assert list(firsts["centroid_income"]) == sorted(firsts["centroid_income"])


def test_dimension_suggestions_are_distinct_columns(spark, odd):
    rows = severity.crash_dimension_suggest(spark, odd).orderBy("rank").collect()
    names = [r.feature for r in rows]
    assert len(rows) == 5 and len(set(names)) == 5 and "case_id" not in names and "severity" not in names
    imps = [r.importance for r in rows]
    assert all(i > 0 for i in imps) and imps == sorted(imps, reverse=True) and sum(imps) <= 1 + 1e-9


@pytest.mark.parametrize("name", ["approx_money_quantiles"])
def test_approximate_quantile_ranks(spark, odd, name):
    values = np.sort(duckdb.sql(f"SELECT money FROM '{odd}/impressions.parquet' WHERE money IS NOT NULL").df()
                     .money.to_numpy())
    n = len(values)
    for r in getattr(clicks, name)(spark, odd).collect():
        lo = np.searchsorted(values, r.value, "left") + 1
        hi = np.searchsorted(values, r.value, "right")
        assert r.value in values
        assert lo - 0.001 * n <= r.p * n <= hi + 0.001 * n


def test_severity_model_and_scoring_beat_the_majority_class(spark, sf01):
    report = {r.row_label: r for r in severity.crash_severity_model(spark, sf01).collect()}
    distinct = severity.distinct_crashes(spark, sf01)
    n = distinct.count()
    classes = [k for k in report if k not in ("accuracy", "macro avg", "weighted avg")]
    support = sum(report[k].support for k in classes)
    assert 0.19 * n <= support <= 0.21 * n
    majority_share = max(report[k].support for k in classes) / support
    assert report["accuracy"].f1 >= majority_share
    scored = severity.crash_severity_scoring(spark, sf01)
    joined = scored.join(distinct.select("case_id", "severity"), "case_id")
    assert scored.count() == n and scored.select("case_id").distinct().count() == n
    hits = joined.where("predicted_severity = severity").count()
    top = distinct.groupBy("severity").count().orderBy("count", ascending=False).first()["count"]
    assert hits >= top
    model = severity.saved_severity_model(spark, sf01)
    partial = severity.score_severity(model, distinct.drop("hour", "road_type", "severity"))
    assert partial.where("predicted_severity is not null").count() == n


def test_severity_scoring_needs_a_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        severity.crash_severity_scoring(spark, str(tmp_path))
