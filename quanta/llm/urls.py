"""Judging web addresses: by rules for hosts and paths, and where none fits, by their characters.

Addresses that a rule allows or blocks train two character models.  Each is a
variable-order Markov model: a character's probability comes from the longest
context that was seen, smoothed with that of the shorter ones (Witten-Bell).
An address without a rule is blocked if its characters are likelier in blocked
addresses by more than a calibrated limit.  The models stay tables that Spark
joins, so they may grow with the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import write_table
from .text import text_key

#: Stands before the first character of an address.
BEFORE = "\x02"
#: Characters that a model without any count takes for equally likely.
ALPHABET = 256
#: Scores are told apart to this fraction when the limit is set.
BINS = 1000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct of the longest ``rule`` that fits and its ``verdict``, or null.

    ``rules`` are pairs of a verdict and ``host/path``; one fits its host and
    all subdomains, where the path starts with the rule's.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, start, rest = rule.partition("/")
        same_host = (host == name) | host.endswith("." + name)
        fits.append(F.when(same_host & path.startswith(start + rest), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def grams(urls: DataFrame, order: int) -> DataFrame:
    """Each character of ``url`` with the ``order`` before it as ``gram``, beside the other columns."""
    chars = F.split(F.lower(F.regexp_replace("url", r"(?s)^.*?://", "")), "")
    padded = urls.withColumn("chars", F.concat(F.array_repeat(F.lit(BEFORE), order), F.filter(chars, lambda c: c != "")))
    places = F.when(F.size("chars") > order, F.sequence(F.lit(1), F.size("chars") - order))
    return (padded.withColumn("gram", F.explode(F.transform(places, lambda i: F.array_join(F.slice("chars", i, order + 1), ""))))
                  .drop("url", "chars"))


def log_ratios(counts: DataFrame, order: int) -> DataFrame:
    """``(gram, ratio)``: log of how much likelier a gram's last character is among allowed addresses than among blocked ones.

    ``counts`` has the grams with their number in either kind, ``allow`` and ``block``, which may be 0.
    """
    kinds, model = ("allow", "block"), None
    for length in range(order + 1):                 # of the context
        level = (counts.groupBy(F.right("gram", F.lit(length + 1)).alias("gram"))
                       .agg(*[F.sum(k).alias(k) for k in kinds]).withColumn("context", F.left("gram", F.lit(length))))
        contexts = level.groupBy("context").agg(*[F.sum(k).alias(f"{k}_all") for k in kinds],
                                                *[F.count_if(F.col(k) > 0).alias(f"{k}_next") for k in kinds])
        level = level.join(contexts, "context")
        if model is None:
            level = level.withColumns({f"{k}_shorter": F.lit(1 / ALPHABET) for k in kinds})
        else:
            shorter = model.select(F.col("gram").alias("end"), *[F.col(f"p_{k}").alias(f"{k}_shorter") for k in kinds])
            level = level.withColumn("end", F.right("gram", F.lit(length))).join(shorter, "end")
        model = level.select("gram", *[
            F.when(F.col(f"{k}_all") > 0, (F.col(k) + F.col(f"{k}_next") * F.col(f"{k}_shorter")) / (F.col(f"{k}_all") + F.col(f"{k}_next")))
             .otherwise(F.col(f"{k}_shorter")).alias(f"p_{k}") for k in kinds])
    return model.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio"))


def score_limit(scored: DataFrame) -> float:
    """The score from which an address is allowed, so that the error rates of both kinds in ``(score, verdict)`` add up to the least."""
    bins = (scored.groupBy(F.round(F.col("score") * BINS).cast("long").alias("bin"))
                  .agg(F.count_if(F.col("verdict") == "allow"), F.count_if(F.col("verdict") == "block")).collect())
    at, allow, block = np.array(sorted(bins), float).reshape(-1, 3).T
    if not allow.sum() or not block.sum():
        return 0.0
    # Errors if the limit lies below the first bin, between the first and the second, and so on.
    errors = np.r_[0, np.cumsum(allow)] / allow.sum() + 1 - np.r_[0, np.cumsum(block)] / block.sum()
    edges = np.r_[at[0] - 1, (at[1:] + at[:-1]) / 2, at[-1] + 1]
    return float(edges[np.argmin(errors)] / BINS)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
               order: int = 5, calibration: int = 5) -> DataFrame:
    """``(id, host, path, rule, verdict, score)`` for every row of ``pages``; the verdict is ``allow`` or ``block``.

    ``rules`` are pairs of verdict and ``host/path``, see :func:`fitting_rule`.
    ``score`` is null where one fits.  Else it is the mean over the characters
    after ``://`` of the log of how much likelier each is, after the ``order``
    before it, among the allowed addresses than among the blocked ones.  One
    in ``calibration`` addresses with a rule, by checksum, is kept out of the
    models to find the limit of that score.

    Null and empty addresses have no score and are allowed.  So are all
    addresses without a rule if the rules don't allow some and block others.
    Addresses of any length are read whole.  Repeated rows each get their own;
    other columns, whatever their names, are not read.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    parts = rows.select("id", "url", host.alias("host"), path.alias("path"))
    ruled = write_table(parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), "url-rules")
    verdict = F.col("fit.verdict")
    held_out = F.crc32("url") % calibration == 0
    learnt = verdict.isNotNull() & ~held_out
    texts = ruled.select("url", *[F.coalesce((learnt & (verdict == k)).cast("int"), F.lit(0)).alias(k) for k in ("allow", "block")])
    counts = write_table(grams(texts, order).groupBy("gram").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")), "url-grams")
    known = counts.agg(F.sum("allow"), F.sum("block")).first()
    without = ruled.where(verdict.isNull())
    score, limit = F.lit(None).cast("double"), 0.0
    if known[0] and known[1]:
        model = write_table(log_ratios(counts, order), "url-model")
        urls = ruled.where(verdict.isNull() | held_out).select("url", verdict.alias("verdict")).distinct()
        scores = write_table(grams(urls.withColumn("key", text_key(F.col("url"))), order).join(model, "gram")
                             .groupBy("key", "verdict").agg(F.avg("ratio").alias("score")), "url-scores")
        limit = score_limit(scores.where("verdict is not null"))
        without = (without.withColumn("key", text_key(F.col("url")))
                          .join(scores.where("verdict is null").select("key", "score"), "key", "left"))
        score = F.col("score")
    by_score = F.when(score < limit, F.lit("block")).otherwise(F.lit("allow"))
    columns = [F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule")]
    return (ruled.where(verdict.isNotNull()).select(*columns, verdict.alias("verdict"), F.lit(None).cast("double").alias("score"))
                 .union(without.select(*columns, by_score.alias("verdict"), score.alias("score"))))
