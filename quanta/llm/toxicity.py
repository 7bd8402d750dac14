"""Toxic documents and the sentences that make them so, learnt from document labels.

A document is a bag of sentences.  Each sentence has a probability of being
toxic from the words in it, and a document is toxic unless all its sentences
are clean (noisy-or).  Training sees labels of documents only, so blame
settles on the sentences that toxic documents have and clean ones lack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import write_table

SENTENCE_END = re.compile(r"[.!?\n]+")
WORD = re.compile(r"\w+")
STEM = 4
#: Log-odds that the weights of a sentence's telling words add to.
BIAS = -10.0
#: Of the sentences less likely toxic than this only the worst counts; else their number alone would make a long text toxic.
SUSPECT = 0.1
#: Sentences with this score are listed as toxic.
TOXIC_SENTENCE = 0.5
JUDGED = "score double, worst_sentence string, worst_score double, toxic_sentences array<struct<sentence: string, score: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each word and word beginning, and the log-odds that they add to."""

    weights: dict[str, float]
    bias: float


def features(sentence: str) -> set[str]:
    """The words of a lower-case sentence, and the beginnings (marked ``-``) of the longer ones."""
    words = set(WORD.findall(sentence))
    return words | {w[:STEM] + "-" for w in words if len(w) > STEM}


def sentences(text: str | None) -> list[str]:
    return [s for s in SENTENCE_END.split((text or "").lower()) if WORD.search(s)]


def fit_noisy_or(label: np.ndarray, n_sentences: np.ndarray, doc: np.ndarray, lengths: np.ndarray, ids: np.ndarray,
                 size: int, steps: int = 300, rate: float = 0.2, decay: float = 3e-5,
                 bias: float = BIAS) -> tuple[np.ndarray, float]:
    """Weights for ``size`` features.

    ``label`` and ``n_sentences`` describe documents; ``doc`` and ``lengths``
    the sentences that have features: their document and how many of ``ids``
    are theirs.  The bias stays where it is: a sentence in which nothing
    telling occurs is clean, however many of them a long document has.  Both
    classes weigh the same.
    """
    sentence = np.repeat(np.arange(len(doc)), lengths)
    plain = (n_sentences - np.bincount(doc, minlength=len(label))) * np.log1p(np.exp(bias))
    share = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, weights[ids], len(doc))
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(-plain - np.bincount(doc, np.logaddexp(0, z), len(label)))      # no sentence is toxic
        blame = np.where(label == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * share
        slope = np.bincount(ids, (blame[doc] * p)[sentence], size) + decay * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-9)
    return weights, bias


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_docs_per_class: int = 10_000, max_features: int = 20_000) -> ToxicityModel:
    """Fit a model on the labelled documents.

    At most ``max_docs_per_class`` documents of each class are used, those
    with the smallest hash of their id, and of their words and beginnings the
    ``max_features`` that speak for toxicity most clearly: their log-odds are
    over three standard errors above zero.  Rows without a label, id or text are left out.  Without
    documents of both classes nothing is toxic.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null")
    chosen = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(max_docs_per_class) for c in (0, 1)]
    sample = write_table(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                             .join(F.broadcast(chosen[0].union(chosen[1]).distinct()), "id"), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, BIAS)

    def document_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            held = (Counter(), Counter())
            for text, label in zip(rows["text"], rows["label"]):
                held[label].update({f for s in sentences(text) for f in features(s)})
            names = list(held[0].keys() | held[1].keys())
            yield pd.DataFrame({"feature": names, "clean": [held[0][f] for f in names], "toxic": [held[1][f] for f in names]})

    counts = (sample.select("text", "label").mapInPandas(document_counts, "feature string, clean long, toxic long")
                    .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
                    .where("clean + toxic >= 3"))
    clean, toxic = F.col("clean") + 0.5, F.col("toxic") + 0.5
    log_odds = F.log(toxic / sizes[1]) - F.log(clean / sizes[0])
    telling = counts.select("feature", (log_odds / F.sqrt(1 / clean + 1 / toxic)).alias("difference")).where("difference > 3")
    names = [r["feature"] for r in telling.orderBy(F.desc("difference"), "feature").limit(max_features).collect()]
    place = {f: i for i, f in enumerate(names)}

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for text, label in zip(rows["text"], rows["label"]):
                split = sentences(text)
                ids = [x for s in split if (x := sorted(place[f] for f in features(s) if f in place))]
                lengths = np.array([len(x) for x in ids], np.int32)
                found.append((label, len(split), lengths.tobytes(), np.array([i for x in ids for i in x], np.int32).tobytes()))
            yield pd.DataFrame(found, columns=["label", "n", "lengths", "ids"])

    bags = (sample.select("text", "label").mapInPandas(encoded, "label int, n int, lengths binary, ids binary")
                  .toPandas().sort_values(["label", "n", "lengths", "ids"]))
    lengths = [np.frombuffer(x, np.int32) for x in bags["lengths"]]
    weights, bias = fit_noisy_or(bags["label"].to_numpy(), bags["n"].to_numpy(),
                                 np.repeat(np.arange(len(bags)), [len(x) for x in lengths]), np.concatenate(lengths),
                                 np.frombuffer(b"".join(bags["ids"]), np.int32), len(names))
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 0.01}, bias)


def judge(text: str | None, model: ToxicityModel) -> tuple[float, str | None, float, list[dict]]:
    """Score of a text, its most toxic sentence with the score of that, and all sentences from ``TOXIC_SENTENCE``."""
    weights, bias = model.weights, model.bias
    clean, mild, worst, most, toxic = 0.0, -np.inf, None, -np.inf, []
    for sentence in sentences(text):
        z = bias + sum(weights[f] for f in features(sentence) if f in weights)
        if z >= np.log(SUSPECT / (1 - SUSPECT)):
            clean -= np.logaddexp(0, z)
            if (score := float(1 / (1 + np.exp(-z)))) >= TOXIC_SENTENCE:
                toxic.append({"sentence": sentence.strip(), "score": score})
        else:
            mild = max(mild, z)
        if z > most:
            worst, most = sentence.strip(), z
    return float(-np.expm1(clean - np.logaddexp(0, mild))), worst, float(1 / (1 + np.exp(-most))), toxic


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Struct of a text's ``score``, its ``worst_sentence`` in lower case, the ``worst_score`` of that, and ``toxic_sentences``."""
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.pandas_udf(JUDGED)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, shared.value) for t in texts], columns=["score", "worst_sentence", "worst_score", "toxic_sentences"])

    return judged(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score, predicted, worst_sentence, worst_score, toxic_sentences)`` for every row of ``docs``.

    ``predicted`` is 1 from a score of 0.5, and only those rows name their
    worst sentence and list, in order, all that score at least
    ``TOXIC_SENTENCE`` by themselves.  Texts without a word, and null texts,
    score 0; those in which no word speaks for toxicity share the next lowest score.
    """
    rows = docs.select(F.col(id_col).alias("id"), toxicity_of(F.col(text_col), model).alias("j"))
    toxic = F.col("j.score") >= 0.5
    return rows.select(F.col("id").alias(id_col), F.col("j.score").alias("score"), toxic.cast("int").alias("predicted"),
                       F.when(toxic, F.col("j.worst_sentence")).alias("worst_sentence"),
                       F.when(toxic, F.col("j.worst_score")).alias("worst_score"),
                       F.when(toxic, F.col("j.toxic_sentences")).alias("toxic_sentences"))
