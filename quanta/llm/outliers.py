"""Quality rules for texts: fixed limits, then robust multivariate outliers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import write_table
from .text import BLANKS, words, write_summary

SYMBOL = "[#*$%&|<>]"
WINDOW = 8
#: Statistics of a text that are compared within its group, and the smallest deviation of each that matters.
#: Most texts have no symbols or repeats at all; without it their estimated spread would be zero.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("log1p(n_symbols / n_words)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.2),
}
NAMES = list(FEATURES)


def text_statistics(docs: DataFrame, id_col: str, text_col: str, group_cols: list[str]) -> DataFrame:
    """``(id, groups, n_words, n_lines, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of every row.

    ``n_repeat_words`` counts the words inside any eight-word window that the
    text holds twice or more.  Windows are compared by hash and sorted, with
    their positions, only in texts where two are equal; each step is a column
    of its own, so that later steps read it and don't compute it again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measured = docs.select(
        F.col(id_col).alias("id"), *[F.col(c).cast("string").alias(f"group_{i}") for i, c in enumerate(group_cols)],
        (F.size(F.split(text, SYMBOL)) - 1).cast("long").alias("n_symbols"),
        lines.alias("lines"), words(F.col(text_col)).alias("words"))
    kept = [c for c in measured.columns if c not in ("lines", "words")]
    hashed = measured.select(*kept, F.size("lines").cast("long").alias("n_lines"),
                             (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                             F.size("words").cast("long").alias("n_words"),
                             F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                             F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    kept += ["n_lines", "n_dup_lines", "n_words", "word_chars"]
    window = lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])
    starts = F.sequence(F.lit(0), F.size("hashes") - WINDOW)
    windows = hashed.select(*kept, F.when(F.size("hashes") >= WINDOW, F.transform(starts, window))
                                    .otherwise(F.array().cast("array<bigint>")).alias("windows"))
    some_equal = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    sorted_ = windows.select(*kept, F.when(some_equal, ordered)
                                     .otherwise(F.array().cast("array<struct<w: bigint, i: int>>")).alias("ordered"))
    same = lambda x, i: F.coalesce(F.get("ordered", i)["w"] == x["w"], F.lit(False))
    repeated = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    found = sorted_.select(*kept, F.sort_array(F.transform(repeated, lambda x: x["i"])).alias("starts"))
    after = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.lit(2 ** 31 - 1)))
    covered = F.aggregate(F.zip_with("starts", after, lambda a, b: F.least(b - a, F.lit(WINDOW))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(*kept, F.when(F.size("starts") > 0, covered).otherwise(F.lit(0)).cast("long").alias("n_repeat_words"))


def chi_square_share(x: float, degrees: int) -> float:
    """Probability that a chi-square variable with an even number of degrees is at most ``x``."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def chi_square_quantile(p: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, degrees) < p else (low, middle)
    return high


def _moments(rows: DataFrame) -> DataFrame:
    """Count, means and mean products of the features per group."""
    pairs = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[i:]]
    return rows.groupBy("group").agg(F.count(F.lit(1)).alias("n"), *[F.avg(a).alias(f"m_{a}") for a in NAMES],
                                     *[F.avg(F.col(a) * F.col(b)).alias(f"p_{a}_{b}") for a, b in pairs])


def _factored(moments: DataFrame, widen: float) -> DataFrame:
    """Group means and the Cholesky factor ``l_i_j`` of each group's covariance, widened by a constant factor."""
    out = moments
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[:i + 1]):
            value = widen * (F.col(f"p_{b}_{a}") - F.col(f"m_{a}") * F.col(f"m_{b}"))
            value = value + FEATURES[a][1] ** 2 if i == j else value
            for k in range(j):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l_{j}_{j}"))
    return out.select("group", *[f"m_{a}" for a in NAMES], *[f"l_{i}_{j}" for i in range(len(NAMES)) for j in range(i + 1)])


def _distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with their squared Mahalanobis ``distance`` from the estimates of their group."""
    out = rows.join(estimates, "group")
    for i, a in enumerate(NAMES):
        rest = F.col(a) - F.col(f"m_{a}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.withColumn("distance", sum(F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(NAMES)))).select(
        *rows.columns, "distance")


def robust_distance(rows: DataFrame, inner: float = 0.75, steps: int = 3) -> DataFrame:
    """``rows`` with their squared ``distance`` from the robust centre of their ``group``.

    Minimum covariance determinant: start from the group's medians, then
    repeatedly estimate mean and covariance from the ``inner`` share of rows
    that are nearest under the last estimate, which never raises the
    determinant.  The covariance of the inner rows is widened to that of all
    rows under a normal distribution.  Groups meet only in aggregates that
    each task prepares.
    """
    size = len(NAMES)
    widen = inner / chi_square_share(chi_square_quantile(inner, size), size + 2)
    medians = write_summary(rows.groupBy("group").agg(*[F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in NAMES]),
                          "outlier-medians")
    off = rows.join(medians, "group").withColumn(
        "distance", sum(((F.col(a) - F.col(f"m_{a}")) / FEATURES[a][1]) ** 2 for a in NAMES)).select(*rows.columns, "distance")
    for _ in range(steps + 1):
        limits = write_summary(off.groupBy("group").agg(F.percentile_approx("distance", inner, 1000).alias("limit")),
                             "outlier-limits")
        nearest = off.join(limits, "group").where(F.col("distance") <= F.col("limit"))
        estimates = write_summary(_factored(_moments(nearest), widen), "outlier-estimates")
        off = _distance(rows, estimates)
    return off


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     group_cols: tuple[str, ...] = ("lang", "source"), min_words: int = 20,
                     max_repeat_percent: int = 30, false_alarms: float = 1e-6) -> DataFrame:
    """``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, distance)`` per row.

    Texts with fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows, fail the base rules
    and take no part in the estimates.  The others are kept unless their
    statistics lie further from the centre of their group than all but
    ``false_alarms`` of normally distributed ones would.  Rows with null in a
    group column form groups of their own; null texts count as empty.
    """
    group = F.to_json(F.array(*[f"group_{i}" for i in range(len(group_cols))]))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = write_table(text_statistics(docs, id_col, text_col, list(group_cols))
                       .withColumns({"base_failed": failed, "group": group})
                       .withColumns({a: F.when(~F.col("base_failed"), F.expr(formula)) for a, (formula, _) in FEATURES.items()}),
                       "text-statistics")
    limit = chi_square_quantile(1 - false_alarms, len(NAMES))
    shown = ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = robust_distance(rows.where("not base_failed")).select(*shown, (F.col("distance") <= limit).alias("kept"), "distance")
    rest = rows.where("base_failed").select(*shown, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return judged.union(rest).withColumnRenamed("id", id_col)
