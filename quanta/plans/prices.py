"""Daily stock quotes: clean series, positional features and per-ticker forecasts.

Every job works on many tickers at once.  Series operations are windows
partitioned by ticker; model fitting is a grouped pandas kernel per ticker
(``applyInPandas``), so the number of tickers scales out while each
calendar-bounded series fits in one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import forecast as fc
from ..operators.relational import distinct_rows
from ..operators.timeseries import (chronological_split as split_series, future_frame, lag_features,
                                    minmax_by_series, seasonal_decompose, sequence_windows, series_positions)
from ..sources.store import write_table
from ..sources.tables import read_table

KEY, TS, Y = "ticker_symbol", "day_date", "close_value"
#: Earlier closes that the support-vector model sees.
LAGS = 5
CLEAN_COLUMNS = [KEY, TS, "position", "open_value", "high_value", "low_value", Y, "volume"]


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (ticker, trading day), repeats removed, with its position in the series."""
    raw = read_table(spark, data_dir, "daily_prices")
    once = distinct_rows(raw, [KEY, TS])
    return series_positions(once, KEY, TS, Y).select(*CLEAN_COLUMNS)


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with a close value (those that carry a position)."""
    return clean_prices(spark, data_dir).where(F.col("position").isNotNull())


def price_series_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean series written as a table partitioned by ticker."""
    return write_table(clean_prices(spark, data_dir), "price_series_clean", partition_by=[KEY])


PRICE_SERIES_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM daily_prices)
SELECT ticker_symbol, day_date,
       CASE WHEN close_value IS NOT NULL THEN
         CAST(count(close_value) OVER (PARTITION BY ticker_symbol ORDER BY day_date ROWS UNBOUNDED PRECEDING) AS INTEGER) END
         AS position,
       open_value, high_value, low_value, close_value, volume
FROM d
"""
_OBS_SQL = """
obs AS (SELECT ticker_symbol, day_date, close_value,
               CAST(row_number() OVER (PARTITION BY ticker_symbol ORDER BY day_date) AS INTEGER) AS position
        FROM (SELECT DISTINCT * FROM daily_prices) WHERE close_value IS NOT NULL)
"""


def price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date x ticker table of closes, repeated cells averaged.

    The ticker list is fitted first (a distinct over one column, bounded by
    the number of series) so the pivot has a fixed schema and one pass.
    """
    raw = read_table(spark, data_dir, "daily_prices")
    tickers = [r[0] for r in raw.select(KEY).distinct().orderBy(KEY).collect()]
    return raw.groupBy(TS).pivot(KEY, tickers).agg(F.avg(Y)).orderBy(TS)


def seasonal_decomposition(spark: SparkSession, data_dir: str, period: int = 360) -> DataFrame:
    """Additive trend / seasonal / residual parts of every ticker's close (period 360)."""
    obs = observations(spark, data_dir)
    obs = obs.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(KEY))).where(F.col("_n") >= 2 * period)
    parts = seasonal_decompose(obs.drop("_n"), KEY, "position", Y, period)
    return parts.select(KEY, TS, F.col(Y).alias("observed"), "trend", "seasonal", "residual")


SEASONAL_DECOMPOSITION_SQL = f"""
WITH {_OBS_SQL},
s AS (SELECT *, count(*) OVER (PARTITION BY ticker_symbol) AS n FROM obs),
t AS (SELECT *,
        CASE WHEN position - 180 >= 1 AND position + 180 <= n THEN
          (sum(close_value) OVER (PARTITION BY ticker_symbol ORDER BY position ROWS BETWEEN 179 PRECEDING AND 179 FOLLOWING)
           + 0.5 * lag(close_value, 180) OVER (PARTITION BY ticker_symbol ORDER BY position)
           + 0.5 * lead(close_value, 180) OVER (PARTITION BY ticker_symbol ORDER BY position)) / 360.0 END AS trend,
        (position - 1) % 360 AS phase
      FROM s WHERE n >= 720),
m AS (SELECT ticker_symbol, phase, avg(close_value - trend) AS mj FROM t WHERE trend IS NOT NULL GROUP BY ALL),
c AS (SELECT ticker_symbol, avg(mj) AS cm FROM m GROUP BY ALL)
SELECT t.ticker_symbol, day_date, close_value AS observed, trend, mj - cm AS seasonal,
       close_value - trend - (mj - cm) AS residual
FROM t LEFT JOIN m USING (ticker_symbol, phase) LEFT JOIN c USING (ticker_symbol)
"""


def lag_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous trading observation's close beside every observation but the first."""
    return lag_features(observations(spark, data_dir), KEY, "position", Y, (1,)).select(KEY, TS, Y, "lag_1")


LAG_FEATURE_TABLE_SQL = f"""
WITH {_OBS_SQL},
l AS (SELECT ticker_symbol, day_date, close_value,
             lag(close_value) OVER (PARTITION BY ticker_symbol ORDER BY position) AS lag_1, position FROM obs)
SELECT ticker_symbol, day_date, close_value, lag_1 FROM l WHERE position >= 2
"""


def chronological_split(spark: SparkSession, data_dir: str, fraction: float = 0.9) -> DataFrame:
    """'train' for each ticker's first floor(0.9 n) observations, 'test' for the rest."""
    return split_series(observations(spark, data_dir), KEY, "position", fraction).select(KEY, TS, "position", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH {_OBS_SQL}
SELECT ticker_symbol, day_date, position,
       CASE WHEN position <= floor(0.9 * count(*) OVER (PARTITION BY ticker_symbol)) THEN 'train' ELSE 'test' END AS split
FROM obs
"""


def sequence_samples(spark: SparkSession, data_dir: str, lookback: int = 20) -> DataFrame:
    """Windows of 19 past closes and the next close per ticker (the last observation is never a target)."""
    windows = sequence_windows(observations(spark, data_dir), KEY, "position", Y, lookback)
    return windows.select(KEY, F.col(TS).alias("target_date"), "inputs", F.col(Y).alias("target"))


SEQUENCE_SAMPLES_SQL = f"""
WITH {_OBS_SQL},
w AS (SELECT ticker_symbol, day_date AS target_date, position,
             list(close_value) OVER (PARTITION BY ticker_symbol ORDER BY position ROWS BETWEEN 19 PRECEDING AND 1 PRECEDING) AS inputs,
             close_value AS target, count(*) OVER (PARTITION BY ticker_symbol) AS n FROM obs)
SELECT ticker_symbol, target_date, inputs, target FROM w WHERE position >= 20 AND position <= n - 1
"""


def future_dates(spark: SparkSession, data_dir: str, periods: int = 365) -> DataFrame:
    """History dates of every ticker followed by the next 365 calendar days."""
    return future_frame(observations(spark, data_dir), KEY, TS, periods)


FUTURE_DATES_SQL = f"""
WITH {_OBS_SQL}
SELECT ticker_symbol, day_date AS ds, false AS is_future FROM obs
UNION ALL
SELECT ticker_symbol, CAST(last + INTERVAL (i) DAY AS DATE) AS ds, true AS is_future
FROM (SELECT ticker_symbol, max(day_date) AS last FROM obs GROUP BY ALL), range(1, 366) t(i)
"""


def price_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's close rescaled to 0..1 by its own minimum and maximum."""
    scaled = minmax_by_series(observations(spark, data_dir), KEY, Y)
    return scaled.select(KEY, TS, "scaled", "min_close", "max_close")


PRICE_MINMAX_SCALE_SQL = f"""
WITH {_OBS_SQL},
m AS (SELECT *, min(close_value) OVER w AS min_close, max(close_value) OVER w AS max_close FROM obs
      WINDOW w AS (PARTITION BY ticker_symbol))
SELECT ticker_symbol, day_date, CASE WHEN max_close = min_close THEN 0.0
       ELSE (close_value - min_close) / (max_close - min_close) END AS scaled, min_close, max_close FROM m
"""


# ---------------------------------------------------------------------------
# Per-ticker smoothing forecasts
# ---------------------------------------------------------------------------

def _series(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.sort_values("position")[Y].to_numpy(dtype=float)


def _ses_kernel(horizon):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _series(pdf)
        if len(y) < 2:
            return pd.DataFrame(columns=[KEY, "step", "alpha", "forecast"])
        alpha, level, _ = fc.ses_fit(y)
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], "step": np.arange(1, horizon + 1, dtype="int32"),
                             "alpha": alpha, "forecast": level})
    return run


def forecast_ses(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Thirty-step flat forecast by simple exponential smoothing fitted on the whole series."""
    obs = observations(spark, data_dir).select(KEY, "position", Y)
    return obs.groupBy(KEY).applyInPandas(_ses_kernel(horizon),
                                          f"{KEY} string, step int, alpha double, forecast double")


def _holt_kernel(horizon):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _series(pdf)
        if len(y) < 3:
            return pd.DataFrame(columns=[KEY, "step", "alpha", "beta", "forecast"])
        a, b, level, trend = fc.holt_fit(y)
        steps = np.arange(1, horizon + 1)
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], "step": steps.astype("int32"), "alpha": a, "beta": b,
                             "forecast": level + steps * trend})
    return run


def forecast_holt(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Thirty-step forecast with level and additive trend smoothing (grid-fitted alpha, beta)."""
    obs = observations(spark, data_dir).select(KEY, "position", Y)
    return obs.groupBy(KEY).applyInPandas(
        _holt_kernel(horizon), f"{KEY} string, step int, alpha double, beta double, forecast double")


def _holt_winters_kernel(horizon, period):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _series(pdf)
        cols = [KEY, "step", "alpha", "beta", "gamma", "forecast"]
        if len(y) < 2 * period + 1:
            return pd.DataFrame(columns=cols)
        a, b, g, level, trend, season, _ = fc.holt_winters_fit(y, period)
        steps = np.arange(1, horizon + 1)
        fcast = level + steps * trend + season[(steps - 1) % period]
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], "step": steps.astype("int32"), "alpha": a, "beta": b,
                             "gamma": g, "forecast": fcast})
    return run


def forecast_holt_winters(spark: SparkSession, data_dir: str, horizon: int = 30, period: int = 12) -> DataFrame:
    """Additive trend and additive seasonality (period 12) forecast of every ticker's close."""
    obs = observations(spark, data_dir).select(KEY, "position", Y)
    return obs.groupBy(KEY).applyInPandas(
        _holt_winters_kernel(horizon, period),
        f"{KEY} string, step int, alpha double, beta double, gamma double, forecast double")


def _backtest_kernel(fraction, min_rows):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        y = pdf[Y].to_numpy(dtype=float)
        n = len(y)
        cols = [KEY, TS, "split", "alpha", "forecast", "actual"]
        if n < min_rows:
            return pd.DataFrame(columns=cols)
        m = int(math.floor(fraction * n))
        alpha, level, _ = fc.ses_fit(y[:m])
        test = pdf.iloc[m:]
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], TS: test[TS].to_numpy(), "split": "test", "alpha": alpha,
                             "forecast": level, "actual": y[m:]})
    return run


def forecast_backtest(spark: SparkSession, data_dir: str, fraction: float = 0.9, min_rows: int = 10) -> DataFrame:
    """Simple exponential smoothing fitted on each ticker's first 90%, scored on the last 10%.

    Test-period forecasts and the per-ticker metrics are both written as tables.
    """
    obs = observations(spark, data_dir).select(KEY, TS, "position", Y)
    n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
    sizes = obs.withColumn("_n", n).groupBy(KEY).agg(F.first("_n").alias("_n"))
    preds = obs.groupBy(KEY).applyInPandas(
        _backtest_kernel(fraction, min_rows),
        f"{KEY} string, {TS} date, split string, alpha double, forecast double, actual double")
    preds = write_table(preds, "forecast_backtest_predictions")
    err = F.col("forecast") - F.col("actual")
    metrics = (preds.groupBy(KEY).agg(F.first("alpha").alias("alpha"), F.count(F.lit(1)).alias("test_rows"),
                                      F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
               .join(sizes, KEY)
               .select(KEY, "alpha", (F.col("_n") - F.col("test_rows")).alias("train_rows"), "test_rows", "mse",
                       F.sqrt("mse").alias("rmse"), "mae"))
    return write_table(metrics, "forecast_backtest_metrics")


def _arima_kernel(fraction):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        y = pdf[Y].to_numpy(dtype=float)
        n = len(y)
        m = int(math.floor(fraction * n))
        cols = [KEY, TS, "step", "forecast", "actual"]
        if m < 10 or n - m < 1:
            return pd.DataFrame(columns=cols)
        pred = fc.arima_fit_forecast(y[:m], n - m)
        test = pdf.iloc[m:]
        return pd.DataFrame({KEY: pdf[KEY].iloc[0], TS: test[TS].to_numpy(),
                             "step": np.arange(1, n - m + 1, dtype="int32"), "forecast": pred, "actual": y[m:]})
    return run


def forecast_arima(spark: SparkSession, data_dir: str, fraction: float = 0.9) -> DataFrame:
    """ARIMA(2, 2, 1) fitted on each ticker's first 90% and forecast over its test period."""
    obs = observations(spark, data_dir).select(KEY, TS, "position", Y)
    return obs.groupBy(KEY).applyInPandas(
        _arima_kernel(fraction), f"{KEY} string, {TS} date, step int, forecast double, actual double")


def _additive_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    hist = pdf[~pdf["is_future"]].sort_values("ds")
    cols = [KEY, "ds", "is_future", "forecast"]
    if len(hist) < 10:
        return pd.DataFrame(columns=cols)
    allrows = pdf.sort_values("ds")
    pred = fc.additive_fit_predict(hist["ds"], hist[Y].to_numpy(dtype=float), allrows["ds"])
    return pd.DataFrame({KEY: allrows[KEY].to_numpy(), "ds": allrows["ds"].to_numpy(),
                         "is_future": allrows["is_future"].to_numpy(), "forecast": pred})


def forecast_additive(spark: SparkSession, data_dir: str, periods: int = 365) -> DataFrame:
    """Piecewise-linear trend plus Fourier seasonality, fitted per ticker, for the next 365 days.

    Rows are the future_dates frame with the close joined in; history rows
    carry the in-sample fit, future rows the forecast.
    """
    obs = observations(spark, data_dir)
    frame = future_frame(obs, KEY, TS, periods)
    joined = frame.join(obs.select(KEY, F.col(TS).alias("ds"), Y), [KEY, "ds"], "left")
    return joined.groupBy(KEY).applyInPandas(
        _additive_kernel, f"{KEY} string, ds date, is_future boolean, forecast double")


# ---------------------------------------------------------------------------
# Lag regressors
# ---------------------------------------------------------------------------

def _lag_split(spark, data_dir, fraction, lags):
    lagged = lag_features(observations(spark, data_dir), KEY, "position", Y, lags)
    w = Window.partitionBy(KEY)
    rank = F.row_number().over(w.orderBy("position"))
    return (lagged.withColumn("_m", F.count(F.lit(1)).over(w)).withColumn("_r", rank)
                  .withColumn("split", F.when(F.col("_r") <= F.floor(F.round(F.col("_m") * F.lit(fraction), 6)), "train")
                              .otherwise("test")))


def _per_ticker_metrics(pred: DataFrame, label: str, prediction: str) -> DataFrame:
    err = F.col(prediction) - F.col(label)
    return (pred.groupBy(KEY).agg(F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("mse"),
                                  F.avg(F.abs(err)).alias("mae"))
                .select(KEY, "test_rows", "mse", F.sqrt("mse").alias("rmse"), "mae"))


def _boosted_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("position")
    train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
    forecast = fc.boosted_trees(train["lag_1"].to_numpy(float), train[Y].to_numpy(float), test["lag_1"].to_numpy(float))
    return pd.DataFrame({KEY: test[KEY], "forecast": forecast, Y: test[Y]})


def lag_regressor_backtest(spark: SparkSession, data_dir: str, fraction: float = 0.7,
                           min_rows: int = 10) -> DataFrame:
    """One-step-ahead backtest of boosted trees of the close on the previous close, fitted per ticker.

    Each ticker's first floor(0.7 m) lag rows train, the rest are predicted
    from their true lag.
    """
    rows = _lag_split(spark, data_dir, fraction, (1,)).where(F.col("_m") >= min_rows)
    pred = rows.select(KEY, "position", "split", "lag_1", Y).groupBy(KEY).applyInPandas(
        _boosted_kernel, f"{KEY} string, forecast double, {Y} double")
    return _per_ticker_metrics(pred, Y, "forecast")


def _support_vector_kernel(lags: list[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        train, test = pdf[pdf["split"] == "train"], pdf[pdf["split"] == "test"]
        forecast = fc.support_vector_next(train[lags].to_numpy(float), train[Y].to_numpy(float), test[lags].to_numpy(float))
        return pd.DataFrame({KEY: test[KEY], "forecast": forecast, Y: test[Y]})
    return run


def svr_lag_backtest(spark: SparkSession, data_dir: str, fraction: float = 0.7, lags: int = LAGS, min_rows: int = 20) -> DataFrame:
    """One-step-ahead backtest of support-vector regression on the last closes, fitted per ticker.

    Each ticker's first floor(0.7 m) lag rows train, the rest are predicted
    from their true earlier closes.
    """
    rows = _lag_split(spark, data_dir, fraction, range(1, lags + 1)).where(F.col("_m") >= min_rows)
    names = [f"lag_{k}" for k in range(lags, 0, -1)]
    pred = rows.select(KEY, "position", "split", *names, Y).groupBy(KEY).applyInPandas(
        _support_vector_kernel(names), f"{KEY} string, forecast double, {Y} double")
    return _per_ticker_metrics(pred, Y, "forecast")


# ---------------------------------------------------------------------------
# All forecasters side by side
# ---------------------------------------------------------------------------

WINDOW = 19
#: Models that forecast the whole test period from the training rows, with the fewest of these that each needs.
FROM_TRAINING = {"ses": 2, "holt": 3, "holt_winters": 25, "arima": 10, "additive": 10}
#: Models that forecast each close from the true closes before it, likewise.
ONE_STEP = {"boosted_trees": 3, "support_vector": LAGS + 3, "recurrent": WINDOW + 3}


def _from_training(model: str, y: np.ndarray, days: pd.Series, m: int) -> np.ndarray:
    steps = np.arange(1, len(y) - m + 1)
    if model == "ses":
        return np.full(len(steps), fc.ses_fit(y[:m])[1])
    if model == "holt":
        _, _, level, trend = fc.holt_fit(y[:m])
        return level + steps * trend
    if model == "holt_winters":
        *_, level, trend, season, _ = fc.holt_winters_fit(y[:m], 12)
        return level + steps * trend + season[(steps - 1) % 12]
    if model == "arima":
        return fc.arima_fit_forecast(y[:m], len(steps))
    return fc.additive_fit_predict(days[:m], y[:m], days[m:])


def _one_step(model: str, y: np.ndarray, m: int) -> np.ndarray:
    low, span = y[:m].min(), np.ptp(y[:m]) or 1.0
    scaled = (y - low) / span
    before = np.lib.stride_tricks.sliding_window_view(scaled, {"recurrent": WINDOW, "support_vector": LAGS}.get(model, 1))[:-1]
    first_test = m - before.shape[1]
    fit = {"boosted_trees": lambda x, t, new: fc.boosted_trees(x[:, 0], t, new[:, 0]),
           "support_vector": fc.support_vector_next, "recurrent": fc.recurrent_regression}[model]
    return low + span * fit(before[:first_test], scaled[before.shape[1]:m], before[first_test:])


def _holdout_kernel(fraction: float, min_rows: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position").reset_index(drop=True)
        y, m = pdf[Y].to_numpy(float), math.floor(fraction * len(pdf))
        if len(y) < min_rows:
            return pd.DataFrame(columns=[KEY, "model", "one_step", "forecast", "actual"])
        out = []
        for model, needed in (FROM_TRAINING | ONE_STEP).items():
            if m < needed:
                forecast = np.full(len(y) - m, np.nan)
            else:
                forecast = _one_step(model, y, m) if model in ONE_STEP else _from_training(model, y, pdf[TS], m)
            out.append(pd.DataFrame({KEY: pdf[KEY].iloc[0], "model": model, "one_step": model in ONE_STEP,
                                     "forecast": forecast, "actual": y[m:]}))
        return pd.concat(out)
    return run


def forecast_model_comparison(spark: SparkSession, data_dir: str, fraction: float = 0.9, min_rows: int = 10) -> DataFrame:
    """Errors of every forecaster on each ticker's last 10%, ranked among the models that know equally much.

    A model for which a series is too short has null errors and no rank.
    """
    obs = observations(spark, data_dir).select(KEY, TS, "position", Y)
    pred = obs.groupBy(KEY).applyInPandas(
        _holdout_kernel(fraction, min_rows), f"{KEY} string, model string, one_step boolean, forecast double, actual double")
    err = F.col("forecast") - F.col("actual")
    errors = pred.groupBy(KEY, "model", "one_step").agg(
        F.count(F.lit(1)).alias("test_rows"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"))
    place = F.row_number().over(Window.partitionBy(KEY, "one_step").orderBy(F.col("mse").asc_nulls_last(), "model"))
    return errors.select(KEY, "model", "one_step", "test_rows", "mse", F.sqrt("mse").alias("rmse"), "mae",
                         F.when(F.col("mse").isNotNull(), place).cast("int").alias("rank"))
