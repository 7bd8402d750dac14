"""Relational building blocks shared by the jobs.

Everything here is expressed with DataFrame operations so Catalyst can prune
columns, push filters into the scan and pick join strategies; nothing
collects unbounded data to the driver.  Results that must reach the driver
are bounded statistics (counts, a few order statistics, histogram buckets).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources.store import write_table


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def distinct_rows(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeated rows.

    When the table guarantees that rows equal on ``copy_key`` are identical
    copies, deduplicating on that key gives the same rows while hashing far
    less data in the shuffle.
    """
    if copy_key:
        return df.dropDuplicates(list(copy_key))
    return df.dropDuplicates()


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` as a scalar-subquery Column (stays lazy)."""
    return df.agg(expr.alias("_v")).scalar()


def with_share(df: DataFrame, value: str, share: str = "share") -> DataFrame:
    """Add ``value / sum(value)`` over all rows; null when the total is 0."""
    total = scalar(df, F.sum(value))
    return df.withColumn(share, F.try_divide(F.col(value).cast("double"),
                                             F.nullif(total, F.lit(0)).cast("double")))


def with_group_share(df: DataFrame, value: str, by: Sequence[str], share: str = "share") -> DataFrame:
    """Add ``value`` over the sum of ``value`` within each ``by`` group.

    Group totals are a small aggregate joined back on the group key, so a hot
    group never has to sit in one window partition.
    """
    totals = df.groupBy(*by).agg(F.sum(value).alias("_group_total"))
    return (df.join(totals, list(by))
              .withColumn(share, F.try_divide(F.col(value).cast("double"),
                                              F.nullif(F.col("_group_total"), F.lit(0)).cast("double")))
              .drop("_group_total"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each task keeps its
    own k best rows, so only k rows per task move.  Ranking the k survivors
    needs no partition key.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Up to ``k`` rows per group; Spark inserts a per-task group limit before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def global_index(df: DataFrame, order: Sequence[str | Column], index: str = "row_number",
                 partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in a total ``order`` without a one-partition window.

    Rows are range-partitioned and sorted within partitions, tagged with their
    partition and position, and checkpointed so both passes below see the
    same partitioning.  A per-partition count (one row per partition) turns
    into offsets that are broadcast back.  ``order`` must be a total order
    (end it with a unique key) for the numbering to be deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    tagged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return (tagged.withColumn("_pid", pid)
                  .join(F.broadcast(offsets), "_pid")
                  .withColumn(index, F.col("_offset") + local)
                  .drop("_pid", "_mid", "_offset"))


def rank_within_groups(df: DataFrame, group: str, order: Sequence[str | Column],
                       index: str = "code") -> DataFrame:
    """0-based position of each row inside its group, in ``order``.

    Built on :func:`global_index` over ``(group, order)``: the position is the
    global index minus the group's first index, so a large group is spread
    over many range partitions instead of one window task.
    """
    indexed = global_index(df, [F.col(group)] + _cols(order), "_g")
    first = indexed.groupBy(group).agg(F.min("_g").alias("_g0"))
    return (indexed.join(first, group)
                   .withColumn(index, F.col("_g") - F.col("_g0"))
                   .drop("_g", "_g0"))


def equal_width_bins(df: DataFrame, col: str, bins: int, bin_col: str = "bin",
                     lo: Column | None = None, hi: Column | None = None) -> DataFrame:
    """Assign 1-based equal-width bins between the column's min and max.

    Bin i covers [lo + (i-1)w, lo + i w); the maximum joins the last bin and
    a constant column falls entirely in bin 1.  ``lo``/``hi`` default to
    scalar subqueries over ``df``.
    """
    x = F.col(col).cast("double")
    lo = lo if lo is not None else scalar(df, F.min(x))
    hi = hi if hi is not None else scalar(df, F.max(x))
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((x - lo) / width) + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    return df.withColumn(bin_col, b)


def bin_edges(spark, bins: int, lo: Column, hi: Column) -> DataFrame:
    """One row per bin with its lower and upper edge (the complete bin grid)."""
    width = (hi - lo) / F.lit(bins)
    return (spark.range(1, bins + 1)
                 .select(F.col("id").cast("int").alias("bin"))
                 .withColumn("lower", lo + (F.col("bin") - 1) * width)
                 .withColumn("upper", lo + F.col("bin") * width))


# --------------------------------------------------------------------------
# Exact order statistics without holding a column in one task
# --------------------------------------------------------------------------

def values_at_ranks(values: DataFrame, group: str, value: str, ranks: Callable[[object, int], Sequence[int]]) -> dict:
    """``{(group, rank): value}`` for the 0-based ranks that ``ranks(group, rows)`` asks for.

    Rows are counted per distinct value, so ties cost nothing; the distinct
    values are range-partitioned in order, and the row counts of the parts
    tell which part holds a rank.  Only those parts are read again.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    parts = write_table(counts.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()),
                        "ordered-values")
    sizes: dict = {}
    for g, part, n in parts.groupBy(group, "_part").agg(F.sum("_n")).collect():
        sizes.setdefault(g, []).append((part, n))
    wanted = {}
    for g, found in sizes.items():
        asked, start = sorted(set(ranks(g, sum(n for _, n in found)))), 0
        for part, n in sorted(found):
            inside = [r - start for r in asked if start <= r < start + n]
            if inside:
                wanted[g, part] = (start, inside)
            start += n
    if not wanted:
        return {}
    upto = F.sum("_n").over(Window.partitionBy(group, "_part").orderBy(value))
    held = F.lit(False)
    for (g, part), (_, inside) in wanted.items():
        hit = F.lit(False)
        for r in inside:
            hit = hit | ((F.col("_upto") > r) & (F.col("_upto") - F.col("_n") <= r))
        held = held | ((F.col(group) == F.lit(g)) & (F.col("_part") == part) & hit)
    read = parts.where(F.col("_part").isin(sorted({part for _, part in wanted})))
    out = {}
    for row in read.withColumn("_upto", upto).where(held).collect():
        start, inside = wanted[row[group], row["_part"]]
        out |= {(row[group], start + r): row[value] for r in inside if row["_upto"] - row["_n"] <= r < row["_upto"]}
    return out


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact interpolated quantiles (position p (n - 1), 0-based) per column.

    Returns ``{column: [quantile per prob]}``; None for an all-null column.
    """
    cells = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v"))
                                          for c in cols])).alias("x")).select("x.*").where("v is not null")
    rows = {}

    def ranks(c: str, n: int) -> list[int]:
        rows[c] = n
        return [r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))]

    found = values_at_ranks(cells, "c", "v", ranks)

    def quantile(c: str, p: float) -> float | None:
        if c not in rows:
            return None
        at = p * (rows[c] - 1)
        a, b = found[c, math.floor(at)], found[c, math.ceil(at)]
        return a + (b - a) * (at - math.floor(at)) if a != b else a

    return {c: [quantile(c, p) for p in probs] for c in cols}


def iqr_fences(df: DataFrame, cols: Sequence[str], factor: float = 1.5) -> dict[str, tuple]:
    """(q1, q3, lower fence, upper fence) per column from exact quartiles."""
    qs = exact_quantiles(df, cols, [0.25, 0.75])
    fences = {}
    for c in cols:
        q1, q3 = qs[c]
        if q1 is None:
            fences[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            fences[c] = (q1, q3, q1 - factor * iqr, q3 + factor * iqr)
    return fences


# --------------------------------------------------------------------------
# Exact seeded sampling: the k rows with the smallest hash
# --------------------------------------------------------------------------

def smallest_by_hash(df: DataFrame, keys: Sequence[str], k: int, seed: int = 0) -> DataFrame:
    """Exactly the ``k`` rows with the smallest seeded hash of ``keys``.

    A random subset of exact size that reruns reproduce.  Rows are counted by
    the first 16 bits of their hash; the slice that holds the k-th row is
    then ordered to find the exact cut.  ``keys`` must identify rows uniquely.
    """
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in keys]))
    first_bits = F.shiftright("_h", 48)
    below = 0
    for part, n in sorted(hashed.groupBy(first_bits).count().collect()):
        if below + n >= k:
            break
        below += n
    else:
        return df
    if k <= 0:
        return df.where(F.lit(False))
    place = F.struct("_h", *keys)
    inside = hashed.where(first_bits == part).select(F.lit(0).alias("_all"), place.alias("_place"))
    cut = values_at_ranks(inside, "_all", "_place", lambda _, n: [k - below - 1])[0, k - below - 1]
    last = F.struct(*[F.lit(v).cast(hashed.schema[c].dataType).alias(c) for c, v in cut.asDict().items()])
    return hashed.where((first_bits < part) | ((first_bits == part) & (place <= last))).drop("_h")
