"""Feature preparation: imputation, capping, encoding, scaling, power transforms, sampling.

Statistics are bounded aggregates computed in one pass where possible and
applied as literal expressions, so ``transform`` is a narrow projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .relational import exact_quantiles, iqr_fences, rank_within_groups, smallest_by_hash
from .summaries import most_frequent


def impute_statistics(df: DataFrame, strategies: Mapping[str, str]) -> dict[str, object]:
    """Fill values per column: 'median' (interpolated), 'mean' or 'mode' (ties to the smallest)."""
    stats: dict[str, object] = {}
    medians = [c for c, s in strategies.items() if s == "median"]
    if medians:
        qs = exact_quantiles(df, medians, [0.5])
        stats.update({c: qs[c][0] for c in medians})
    means = [c for c, s in strategies.items() if s == "mean"]
    if means:
        row = df.agg(*[F.avg(c).alias(c) for c in means]).first()
        stats.update({c: row[c] for c in means})
    for c in [c for c, s in strategies.items() if s == "mode"]:
        top = most_frequent(df, c).first()
        stats[c] = top[c] if top else None
    return stats


def fill_values(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls by the given per-column values; other values unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items() if v is not None})


def clip_columns(df: DataFrame, bounds: Mapping[str, tuple], suffix: str | None = None) -> DataFrame:
    """Clip columns to [lower, upper]; nulls stay null.  With ``suffix`` keep the originals."""
    out = {}
    for c, (lo, hi) in bounds.items():
        x = F.col(c).cast("double")
        clipped = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
            F.least(F.greatest(x, F.lit(lo)), F.lit(hi))) if lo is not None else x
        out[c + suffix if suffix else c] = clipped
    return df.withColumns(out)


def cap_outliers(df: DataFrame, cols: Sequence[str], factor: float = 1.5,
                 suffix: str | None = "_capped") -> DataFrame:
    """Clip columns to their IQR fences (q1 - f IQR, q3 + f IQR)."""
    fences = iqr_fences(df, cols, factor)
    return clip_columns(df, {c: (fences[c][2], fences[c][3]) for c in cols}, suffix)


def label_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, code): codes 0.. in code-point order of each column's distinct values.

    Values of all columns are unpivoted and numbered with a range-partitioned
    global index, so a column with a huge domain is not ranked in one task.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias("e")
    ).select("e.*").where(F.col("value").isNotNull()).distinct()
    coded = rank_within_groups(long, "column_name", ["value"], "code")
    return coded.select("column_name", "value", F.col("code").cast("int").alias("code"))


def apply_codes(df: DataFrame, col: str, mapping: Mapping[str, int], out: str | None = None,
                unseen: int | None = -1) -> DataFrame:
    """Encode ``col`` with a fitted value -> code map; unseen values get ``unseen``, nulls stay null."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]) if mapping else None
    code = F.try_element_at(lookup, F.col(col).cast("string")) if lookup is not None else F.lit(None)
    expr = F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.coalesce(code, F.lit(unseen))).cast("int")
    return df.withColumn(out or col, expr)


def one_hot_flags(df: DataFrame, col: str, values: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 column per listed value (none dropped); null and unseen values give all zeros."""
    prefix = prefix or col
    return df.withColumns({f"{prefix}_{v}": F.coalesce((F.col(col) == F.lit(v)).cast("int"), F.lit(0))
                           for v in values})


def standard_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled",
                   stats: Mapping[str, tuple] | None = None) -> DataFrame:
    """(x - mean) / population std; zero deviation gives 0; nulls stay null."""
    if stats is None:
        row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
        stats = {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}
    out = {}
    for c in cols:
        mean, sd = stats[c]
        x = F.col(c).cast("double")
        if mean is None:
            out[c + suffix] = F.lit(None).cast("double")
        elif not sd:
            out[c + suffix] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            out[c + suffix] = (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(out)


def yeo_johnson(x: Column, lam: float) -> Column:
    """The Yeo-Johnson power transform of ``x`` with parameter ``lam``."""
    pos = F.log1p(x) if abs(lam) < 1e-12 else (F.pow(x + 1, F.lit(lam)) - 1) / F.lit(lam)
    neg = -F.log1p(-x) if abs(lam - 2) < 1e-12 else -(F.pow(1 - x, F.lit(2 - lam)) - 1) / F.lit(2 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def yeo_johnson_scores(df: DataFrame, cols: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """Profile log-likelihood of every grid lambda for every column.

    Each task transforms its values with every lambda, a batch at a time, and
    gives one row of moments per column and lambda, whatever the table size.
    Means and squared deviations are merged, not sums of squares, so that
    large values keep their precision.
    """
    lams = np.array([float(v) for v in grid])

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {c: [0, np.zeros(len(lams)), np.zeros(len(lams)), 0.0, np.inf, -np.inf] for c in cols}
        for rows in batches:
            for c, column in zip(cols, rows.columns):
                x = column.drop_null().to_numpy()
                if not len(x):
                    continue
                below = x < 0
                logs = np.log1p(np.abs(x))
                n, mean, squares, signed, low, high = held[c]
                new_mean, new_squares = np.zeros(len(lams)), np.zeros(len(lams))
                for sign, part in ((1, logs[~below]), (-1, logs[below])):
                    signed += sign * part.sum()
                for k, lam in enumerate(lams):
                    t = _transformed(logs, lam)
                    if below.any():
                        t[below] = -_transformed(logs[below], 2 - lam)
                    new_mean[k] = t.mean()
                    t -= new_mean[k]
                    new_squares[k] = t @ t
                both, apart = n + len(x), new_mean - mean
                held[c] = [both, mean + apart * len(x) / both, squares + new_squares + apart ** 2 * n * len(x) / both, signed,
                           min(low, x.min()), max(high, x.max())]
        out = [(c, lam, n, mean[k], squares[k], signed, low, high) for c, (n, mean, squares, signed, low, high) in held.items() if n
               for k, lam in enumerate(lams)]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in zip(*out)], names=["column_name", "lam", "n", "mean", "squares", "s", "low", "high"])

    parts = df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(cols)]).mapInArrow(
        moments, "column_name string, lam double, n long, mean double, squares double, s double, low double, high double")
    agg = parts.groupBy("column_name", "lam").agg(
        F.sum("n").alias("n"), F.sum("squares").alias("squares"), F.sum("s").alias("s"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("m"),
        F.collect_list(F.struct("n", "mean")).alias("parts"), (F.min("low") < F.max("high")).alias("varies"))
    between = F.aggregate("parts", F.lit(0.0), lambda a, p: a + p["n"] * (p["mean"] - F.col("m")) * (p["mean"] - F.col("m")))
    variance = F.when(F.col("varies"), (F.col("squares") + between) / F.col("n"))
    score = -F.col("n") / 2 * F.log(variance) + (F.col("lam") - 1) * F.col("s")
    return agg.select("column_name", F.col("lam").alias("lambda"), score.alias("score"))


def _transformed(logs: np.ndarray, lam: float) -> np.ndarray:
    """The power transform of values that are zero or more, given as ln(x + 1)."""
    return logs.copy() if abs(lam) < 1e-12 else np.expm1(lam * logs) / lam


def fit_yeo_johnson(df: DataFrame, cols: Sequence[str], lo: float = -3.0, hi: float = 3.0,
                    step: float = 0.01, coarse: int = 10, keep: int = 3) -> DataFrame:
    """Maximum-likelihood lambda per column on the grid lo, lo + step, ..., hi (ties to the smaller).

    The profile log-likelihood is concave in lambda, so the grid is searched
    coarse to fine: every ``coarse``-th grid point first, then the full-step
    grid around the ``keep`` best coarse points.  Two passes over the data
    score about a fifth of the grid.  A column with a single value or none
    needs no transform: its lambda is 1, its score null.
    """
    n = int(round((hi - lo) / step))
    grid = [round(lo + i * step, 10) for i in range(n + 1)]
    first = grid[::coarse] + ([grid[-1]] if n % coarse else [])
    scored = yeo_johnson_scores(df, cols, first).where(~F.isnan("score")).where("score is not null").collect()
    fine = set()
    for c in cols:
        rows = sorted([r for r in scored if r["column_name"] == c], key=lambda r: (-r["score"], r["lambda"]))
        for r in rows[:keep]:
            i = int(round((r["lambda"] - lo) / step))
            fine.update(grid[max(0, i - coarse):min(n, i + coarse) + 1])
    flat = df.sparkSession.createDataFrame([(c, 1.0, None) for c in cols if c not in {r["column_name"] for r in scored}],
                                           "column_name string, lambda double, score double")
    if not fine:
        return flat
    scores = yeo_johnson_scores(df, cols, sorted(fine)).where(~F.isnan("score")).where("score is not null")
    best = scores.groupBy("column_name").agg(F.max(F.struct("score", (-F.col("lambda")).alias("neg"))).alias("b"))
    return best.select("column_name", (-F.col("b.neg")).alias("lambda"), F.col("b.score").alias("score")).union(flat)


def hash_fraction(keys: Sequence[str], seed: int) -> Column:
    """A uniform [0, 1) number from a seeded hash of ``keys``, stable across reruns."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def random_split(df: DataFrame, keys: Sequence[str], test_fraction: float, seed: int = 42):
    """Unstratified (train, test) split by a seeded hash of ``keys``; sizes are approximate."""
    u = hash_fraction(keys, seed)
    return df.where(u >= test_fraction), df.where(u < test_fraction)


def undersample(df: DataFrame, label: str, keys: Sequence[str], ratio: float = 0.8, seed: int = 0,
                minority: int = 1) -> DataFrame:
    """Keep every minority row and exactly min(majority, floor(minority / ratio)) majority rows.

    The majority rows kept are those with the smallest seeded hash, found
    without sorting the majority class (see ``smallest_by_hash``).
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min = counts.get(minority, 0)
    keep = int(math.floor(n_min / ratio))
    majority = df.where(F.col(label) != minority)
    kept = smallest_by_hash(majority, keys, keep, seed)
    return df.where(F.col(label) == minority).unionByName(kept)


class CosineTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage adding cos(2 pi x / period) columns; listed unknown codes give null."""

    columns = Param(Params._dummy(), "columns", "input columns", typeConverter=TypeConverters.toListString)
    periods = Param(Params._dummy(), "periods", "period per column", typeConverter=TypeConverters.toListFloat)
    unknown = Param(Params._dummy(), "unknown", "codes meaning unknown", typeConverter=TypeConverters.toListFloat)
    suffix = Param(Params._dummy(), "suffix", "output column suffix", typeConverter=TypeConverters.toString)

    def __init__(self, columns=(), periods=(), unknown=(), suffix="_cos"):
        super().__init__()
        self._setDefault(columns=[], periods=[], unknown=[], suffix="_cos")
        self._set(columns=list(columns), periods=[float(p) for p in periods],
                  unknown=[float(u) for u in unknown], suffix=suffix)

    def _transform(self, df: DataFrame) -> DataFrame:
        unknown = tuple(self.getOrDefault(self.unknown))
        suffix = self.getOrDefault(self.suffix)
        out = {}
        for c, p in zip(self.getOrDefault(self.columns), self.getOrDefault(self.periods)):
            value = F.cos(F.col(c).cast("double") * F.lit(2 * math.pi / p))
            if unknown:
                value = F.when(F.col(c).isin(*unknown), F.lit(None).cast("double")).otherwise(value)
            out[c + suffix] = value
        return df.withColumns(out)
