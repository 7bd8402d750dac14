"""Profiling and chart-data aggregates.

Each returns the table behind a chart instead of the picture, computed with
partial (map-side) aggregation so the shuffle carries one row per group and
task, not raw rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .relational import bin_edges, equal_width_bins, scalar, with_share


def group_mean_std(df: DataFrame, x: str, y: str, count: str = "rows",
                   mean: str = "mean", std: str = "std") -> DataFrame:
    """Row count, mean and sample standard deviation of ``y`` per ``x``."""
    return df.groupBy(x).agg(F.count(F.lit(1)).alias(count), F.avg(y).alias(mean),
                             F.stddev_samp(y).alias(std))


def group_sum_share(df: DataFrame, x: str, y: str, total: str = "total",
                    share: str = "share") -> DataFrame:
    """Sum of ``y`` per ``x`` and each group's share of the grand total."""
    sums = df.groupBy(x).agg(F.sum(y).alias(total))
    return with_share(sums, total, share)


def histogram(df: DataFrame, col: str, bins: int = 10, count: str = "rows") -> DataFrame:
    """Counts in equal-width bins from min to max, empty bins included."""
    x = F.col(col).cast("double")
    lo, hi = scalar(df, F.min(x)), scalar(df, F.max(x))
    binned = equal_width_bins(df, col, bins, "bin", lo, hi)
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count))
    grid = bin_edges(df.sparkSession, bins, lo, hi)
    return (grid.join(counts, "bin", "left")
                .select("bin", "lower", "upper", F.coalesce(F.col(count), F.lit(0)).cast("bigint").alias(count)))


def heatmap_2d(df: DataFrame, x: str, y: str, bins: int = 10,
               aggs: Sequence[Column] = (), x_bin: str = "x_bin", y_bin: str = "y_bin",
               count: str = "rows") -> DataFrame:
    """Counts (plus optional aggregates) per cell of an equal-width 2-D grid."""
    binned = equal_width_bins(df, x, bins, x_bin)
    binned = equal_width_bins(binned, y, bins, y_bin,
                              scalar(df, F.min(F.col(y).cast("double"))),
                              scalar(df, F.max(F.col(y).cast("double"))))
    return binned.groupBy(x_bin, y_bin).agg(F.count(F.lit(1)).alias(count), *aggs)


def value_counts_by(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """``(by, v, n)``: rows per group and non-null value, all that order statistics of few distinct values need."""
    return df.where(F.col(col).isNotNull()).groupBy(*by, F.col(col).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))


def box_stats(df: DataFrame, col: str, by: Sequence[str], factor: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier count per group.

    Rows are first counted per group and value, and everything else comes
    from those counts: right for counts and other small integer domains.  A
    null group is its own box.
    """
    counts = value_counts_by(df, col, by)
    quartiles = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("n"))
    boxes = counts.groupBy(*by).agg(quartiles.alias("q"), F.collect_list(F.struct("v", "n")).alias("held"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    inside = lambda x: (x["v"] >= q1 - factor * (q3 - q1)) & (x["v"] <= q3 + factor * (q3 - q1))
    within = F.transform(F.filter("held", inside), lambda x: x["v"])
    outliers = F.aggregate(F.filter("held", lambda x: ~inside(x)), F.lit(0).cast("long"), lambda total, x: total + x["n"])
    return boxes.select(*by, q1.alias("q1"), F.col("q")[1].alias("median"), q3.alias("q3"),
                        F.array_min(within).alias("lower_whisker"), F.array_max(within).alias("upper_whisker"),
                        outliers.alias("outliers"))


def letter_values(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """``(by, depth, lower, upper, outside)``: the quantiles 0.5^depth and 1 - 0.5^depth of each group.

    Depths go from the median (1) to where about four rows lie beyond a
    value, at least to the quartiles (2); ``outside`` counts the rows beyond
    both.  Like :func:`box_stats` it works on rows per distinct value.
    """
    depths = range(1, 62)       # a 64-bit count halves 62 times
    tails = F.array(*[F.lit(q) for d in depths for q in (0.5 ** d, 1 - 0.5 ** d)])
    groups = value_counts_by(df, col, by).groupBy(*by).agg(
        F.percentile("v", tails, F.col("n")).alias("q"), F.collect_list(F.struct("v", "n")).alias("held"), F.sum("n").alias("rows"))
    halvings = F.length(F.bin("rows")) - 1
    at = groups.withColumn("depth", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(2), halvings - 2))))
    at = at.withColumns({"lower": F.get("q", 2 * F.col("depth") - 2), "upper": F.get("q", 2 * F.col("depth") - 1)})
    beyond = F.filter("held", lambda x: (x["v"] < F.col("lower")) | (x["v"] > F.col("upper")))
    return at.select(*by, "depth", "lower", "upper",
                     F.aggregate(beyond, F.lit(0).cast("long"), lambda total, x: total + x["n"]).alias("outside"))


def kernel_density(df: DataFrame, col: str, grid: Sequence[float], by: Sequence[str] = (),
                   min_rows: int = 1) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth, std * n^(-1/5), per group.

    Rows are first reduced to (group, value, count), so the grid is evaluated
    once per distinct value instead of once per row.
    """
    x = F.col(col).cast("double")
    base = df.where(x.isNotNull())
    stats = base.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(x).alias("_sd"))
    stats = (stats.where(F.col("n") >= min_rows)
                  .withColumn("bandwidth", F.col("_sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
                  .where(F.col("bandwidth").isNotNull() & (F.col("bandwidth") > 0)))
    values = base.groupBy(*by, x.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    pts = F.explode(F.array(*[F.lit(float(g)) for g in grid])).alias("x")
    z = (F.col("x") - F.col("_v")) / F.col("bandwidth")
    kernel = F.exp(-z * z / 2) / (F.col("bandwidth") * F.lit(math.sqrt(2 * math.pi)))
    if by:
        joined = values.join(stats.select(*by, "n", "bandwidth"), list(by))
    else:
        joined = values.select("*", stats.select("n").scalar().alias("n"),
                               stats.select("bandwidth").scalar().alias("bandwidth")).where(
            F.col("bandwidth").isNotNull())
    return (joined.select(*by, "n", "bandwidth", "_v", "_c", pts)
                  .groupBy(*by, "x")
                  .agg((F.sum(kernel * F.col("_c")) / F.first("n")).alias("density"),
                       F.first("bandwidth").alias("bandwidth")))


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair, in one pass."""
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            if a == b:
                var = F.regr_sxx(xa, xa)
                aggs.append(F.when(var > 0, F.lit(1.0)).alias(f"{a}__{b}"))
            else:
                aggs.append(pearson(xa, xb).alias(f"{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), F.col(key).alias("correlation")))
    return wide.select(F.inline(F.array(*pairs)))


def eta_squared(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Share of the target's variance explained by each column's groups.

    sum over groups of n_g (mean_g - mean)^2 divided by the total sum of
    squares; null forms its own group; null when the target is constant.
    The columns are unpivoted so one shuffle serves all of them.
    """
    y = F.col(target).cast("double")
    overall = df.agg(F.avg(y).alias("m"), F.var_pop(y).alias("v"), F.count(y).alias("n"))
    mean = overall.select("m").scalar()
    sst = overall.select(F.col("v") * F.col("n")).scalar()
    long = df.select(y.alias("_y"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in cols])).alias("_e"))
    groups = (long.where(F.col("_y").isNotNull())
                  .groupBy(F.col("_e.feature").alias("feature"), F.col("_e.value").alias("value"))
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mg")))
    ssb = groups.groupBy("feature").agg(F.sum(F.col("n") * F.pow(F.col("mg") - mean, 2)).alias("ssb"))
    return ssb.select("feature", F.try_divide(F.col("ssb"), F.nullif(sst, F.lit(0.0))).alias("value"))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated) and max per column.

    The columns are unpivoted into (column, value) and aggregated in one
    grouped pass; exact ``percentile`` suits bounded integer domains.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("e")
    ).select("e.*").where(F.col("v").isNotNull())
    q = F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (long.groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
                     F.min("v").alias("min"), q.alias("_q"), F.max("v").alias("max"))
                .select("column_name", "count", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max"))


def most_frequent(df: DataFrame, col: str) -> DataFrame:
    """One row: the most frequent non-null value (ties to the smallest) and its count."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("freq"))
    return counts.orderBy(F.col("freq").desc(), F.col(col).asc()).limit(1)


def describe_categorical(df: DataFrame, col: str) -> DataFrame:
    """count, distinct count, top value (ties to the smallest) and its frequency."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("freq"))
    top = counts.orderBy(F.col("freq").desc(), F.col(col).asc()).limit(1)
    summary = counts.agg(F.sum("freq").alias("count"), F.count(F.lit(1)).alias("distinct"))
    return (summary.select(F.lit(col).alias("column_name"), F.coalesce("count", F.lit(0)).alias("count"),
                           "distinct",
                           top.select(col).scalar().alias("top"),
                           top.select("freq").scalar().alias("freq")))
