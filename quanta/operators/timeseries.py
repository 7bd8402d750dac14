"""Positional time-series operations over many series at once.

A series is a long table (key, ts, y).  Every window is partitioned by the
series key and ordered by time: one series must fit in a task, which holds
for calendar-bounded series (a trading day per row after deduplication),
while the number of series can grow without limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_positions(df: DataFrame, key: str, ts: str, y: str, position: str = "position") -> DataFrame:
    """1-based rank of ``ts`` within its series among rows with non-null ``y``; null where ``y`` is null."""
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(position, F.when(F.col(y).isNotNull(), F.count(y).over(w)).cast("int"))


def with_series_length(df: DataFrame, key: str, length: str = "n") -> DataFrame:
    return df.withColumn(length, F.count(F.lit(1)).over(Window.partitionBy(key)))


def lag_features(df: DataFrame, key: str, order: str, col: str, lags=(1,)) -> DataFrame:
    """Previous-row values as features; rows without a full set of lags are dropped."""
    w = Window.partitionBy(key).orderBy(order)
    out = df.withColumns({f"lag_{k}": F.lag(col, k).over(w) for k in lags})
    return out.where(F.col(f"lag_{max(lags)}").isNotNull())


def chronological_split(df: DataFrame, key: str, position: str, fraction: float = 0.9,
                        split: str = "split") -> DataFrame:
    """'train' for positions <= floor(fraction * n) of each series, else 'test'."""
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return df.withColumn(split, F.when(F.col(position) <= F.floor(n * F.lit(fraction)), F.lit("train"))
                         .otherwise(F.lit("test")))


def seasonal_decompose(df: DataFrame, key: str, position: str, y: str, period: int = 360) -> DataFrame:
    """Additive decomposition: centred moving-average trend, zero-centred phase means, residual.

    For an even period the trend weights the two window ends by one half.
    Trend is null where the window leaves the series; the seasonal phase
    means are a per-series group-by joined back, not a second window.
    """
    half = period // 2
    w = Window.partitionBy(key).orderBy(position)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    if period % 2 == 0:
        inner = F.sum(y).over(w.rowsBetween(-(half - 1), half - 1))
        total = inner + 0.5 * F.lag(y, half).over(w) + 0.5 * F.lead(y, half).over(w)
    else:
        total = F.sum(y).over(w.rowsBetween(-half, half))
    valid = (F.col(position) - half >= 1) & (F.col(position) + half <= F.col("_n"))
    trended = (df.withColumn("_n", n)
                 .withColumn("trend", F.when(valid, total / F.lit(float(period))))
                 .withColumn("_phase", F.pmod(F.col(position) - 1, F.lit(period))))
    phase_means = (trended.where(F.col("trend").isNotNull())
                          .groupBy(key, "_phase").agg(F.avg(F.col(y) - F.col("trend")).alias("_m")))
    centre = phase_means.groupBy(key).agg(F.avg("_m").alias("_c"))
    seasonal = phase_means.join(centre, key).select(key, "_phase", (F.col("_m") - F.col("_c")).alias("seasonal"))
    out = trended.join(seasonal, [key, "_phase"], "left")
    return out.withColumn("residual", F.col(y) - F.col("trend") - F.col("seasonal")).drop("_n", "_phase")


def sequence_windows(df: DataFrame, key: str, position: str, y: str, lookback: int = 20,
                     include_last: bool = False) -> DataFrame:
    """Samples of ``lookback - 1`` past values and the current value as target.

    One row per target position lookback..n - 1 (..n with ``include_last``).
    """
    w = Window.partitionBy(key).orderBy(position)
    past = F.collect_list(F.col(y)).over(w.rowsBetween(-(lookback - 1), -1))
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    out = df.withColumn("inputs", past).withColumn("_n", n)
    last = F.col("_n") if include_last else F.col("_n") - 1
    return out.where((F.col(position) >= lookback) & (F.col(position) <= last)).drop("_n")


def future_frame(df: DataFrame, key: str, ts: str, periods: int = 365) -> DataFrame:
    """History dates per series plus the next ``periods`` calendar days (is_future true)."""
    hist = df.select(key, F.col(ts).alias("ds"), F.lit(False).alias("is_future"))
    last = df.groupBy(key).agg(F.max(ts).alias("_last"))
    future = last.select(key, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds"),
                         F.lit(True).alias("is_future"))
    return hist.unionByName(future)


def minmax_by_series(df: DataFrame, key: str, y: str, scaled: str = "scaled") -> DataFrame:
    """(y - min) / (max - min) within each series (0 for a flat series), with min and max kept."""
    w = Window.partitionBy(key)
    lo, hi = F.min(y).over(w), F.max(y).over(w)
    out = df.withColumn("min_close", lo).withColumn("max_close", hi)
    span = F.col("max_close") - F.col("min_close")
    return out.withColumn(scaled, F.when(span == 0, F.lit(0.0)).otherwise((F.col(y) - F.col("min_close")) / span))
