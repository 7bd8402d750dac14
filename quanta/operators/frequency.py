"""Scenario frequencies scaled from a sample to a population."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .relational import scalar

NATIONAL_CRASHES = 5_930_000  # population total the sample is scaled to


def filter_conditions(df: DataFrame, conditions: Mapping[str, object],
                      allowed: Sequence[str] | None = None) -> DataFrame:
    """AND of per-column conditions: list = IN (empty = no filter), tuple = inclusive range,
    scalar = equality.  Columns outside ``allowed`` (or absent) are ignored."""
    cond: Column | None = None
    for col, rule in conditions.items():
        if col not in df.columns or (allowed is not None and col not in allowed):
            continue
        c = F.col(col)
        if isinstance(rule, list):
            if not rule:
                continue
            term = c.isin(*rule)
        elif isinstance(rule, tuple):
            term = c.between(rule[0], rule[1])
        else:
            term = c == F.lit(rule)
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def _scale(samples: Column, total: float, scale: str) -> Column:
    if scale == "population":
        return F.lit(float(total)) / samples.cast("double")
    if scale == "sample":
        return F.lit(1.0 / 84)
    return F.lit(1.0)


def combined_frequency(df: DataFrame, cols: Sequence[str], total: float = NATIONAL_CRASHES,
                       samples: Column | None = None, scale: str = "population",
                       conditions: Mapping[str, object] | None = None,
                       extra: Sequence[Column] = ()) -> DataFrame:
    """Per combination of non-null ``cols``: n, estimate = n * s, frequency = estimate / total.

    ``s`` is total / samples (population scaling), where samples defaults to
    the row count of ``df`` *before* conditions, nulls included; the result
    is not renormalised.  ``conditions`` apply only to grouping columns.
    ``frequency_sum`` repeats the sum of frequencies on every row.
    """
    samples = samples if samples is not None else scalar(df, F.count(F.lit(1)))
    s = _scale(samples, total, scale)
    base = filter_conditions(df, conditions or {}, allowed=cols)
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    grouped = base.where(keep).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"), *extra)
    scored = (grouped.withColumn("estimate", F.col("n") * s)
                     .withColumn("frequency", F.col("estimate") / F.lit(float(total))))
    return scored.withColumn("frequency_sum", scalar(scored, F.sum("frequency")))
