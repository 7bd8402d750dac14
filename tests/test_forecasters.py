"""Forecasters compared on hold-out data."""

import datetime
import math

import numpy as np
from quanta.plans import prices


def plain_support_vectors(x, y, new_x, cost, margin):
    """The dual problem by small steps along its gradient, each projected onto the allowed weights."""
    kernel = lambda a, b: np.exp(-((a[:, None] - b[None]) ** 2).sum(axis=2) / (x.shape[1] * x.var()))
    n, k = len(y), kernel(x, x)
    weights, rate = np.zeros(2 * n), 0.5 / np.linalg.eigvalsh(k)[-1]        # weights above the curve, then below it
    sign = np.repeat([1.0, -1.0], n)
    for _ in range(20_000):
        slope = sign * np.tile(k @ (weights[:n] - weights[n:]) - y, 2) + margin
        moved, low, high = weights - rate * slope, -1e3, 1e3
        for _ in range(60):                                                 # the shift at which both sides weigh the same
            shift = (low + high) / 2
            low, high = (shift, high) if sign @ np.clip(moved - shift * sign, 0, cost) > 0 else (low, shift)
        weights = np.clip(moved - shift * sign, 0, cost)
    beta = weights[:n] - weights[n:]
    free = np.flatnonzero((np.abs(beta) > 1e-4) & (np.abs(beta) < cost - 1e-4))
    level = np.mean((y - k @ beta - margin * np.sign(beta))[free])
    return kernel(new_x, x) @ beta + level


def test_support_vectors_learn_what_repeating_the_last_value_misses(spark, tmp_path):
    """Made-up closes that swing around a rising trend: far above the training prices at the end."""
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(d) for d in range(400)]
    rows = [(t, d, 1.0, 1.0, 1.0, 50 + i / 4 + swing * math.sin(i / 2), 1) for t, swing in (("AA", 3), ("BB", 8)) for i, d in enumerate(days)]
    spark.createDataFrame(rows, "ticker_symbol string, day_date date, open_value double, high_value double, low_value double, "
                                "close_value double, volume long").write.parquet(str(tmp_path / "daily_prices.parquet"))
    for r in prices.svr_lag_backtest(spark, str(tmp_path)).collect():
        closes = np.array([x[5] for x in rows if x[0] == r.ticker_symbol])[-r.test_rows - 1:]
        assert r.test_rows == 119 and r.rmse < 0.2 * np.sqrt(np.mean(np.diff(closes) ** 2))


def test_lag_regressor_splits_each_ticker_exactly(spark, sf01):
    sizes = {r.ticker_symbol: r["count"] - 1 for r in prices.observations(spark, sf01).groupBy("ticker_symbol").count().collect()}
    rows = prices.lag_regressor_backtest(spark, sf01).collect()
    assert {r.ticker_symbol for r in rows} == {t for t, m in sizes.items() if m >= 10}
    for r in rows:
        m = sizes[r.ticker_symbol]
        assert r.test_rows == m - 7 * m // 10
        assert 0 <= r.mae <= r.rmse and math.isclose(r.rmse ** 2, r.mse)


def test_model_comparison_scores_and_ranks_eight_models(spark, sf01):
    got = prices.forecast_model_comparison(spark, sf01).toPandas()
    backtest = {r.ticker_symbol: r for r in prices.forecast_backtest(spark, sf01).collect()}
    assert set(backtest) == set(got["ticker_symbol"])
    assert (got.groupby("ticker_symbol")["model"].nunique() == 8).all()
    for r in got[got["model"] == "ses"].itertuples():
        assert math.isclose(r.mse, backtest[r.ticker_symbol].mse) and r.test_rows == backtest[r.ticker_symbol].test_rows
    for _, group in got[got["mse"].notna()].groupby(["ticker_symbol", "one_step"]):
        assert group.sort_values("rank")["rmse"].is_monotonic_increasing
        assert sorted(group["rank"]) == list(range(1, len(group) + 1))
