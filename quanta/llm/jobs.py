"""The corpus operators applied to the tables of a data folder.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contamination import find_leaks
from .lines import drop_site_boilerplate
from .mixing import mix_sources
from .outliers import quality_verdicts
from .sharding import shard_plan
from .simhash import near_duplicates
from .tokens import token_counts
from .toxicity import score_toxicity, train_toxicity
from .urls import judge_urls
from .whitening import whiten
from .wrappers import extract_main_text


HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"
#: Which sites and sections to crawl.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"), shingle=3, max_bits=2)


def document_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats across documents of the same language."""
    site = F.concat(F.coalesce("source", F.lit("")), F.lit("/"), F.coalesce("lang", F.lit("")))
    return drop_site_boilerplate(_table(spark, data_dir, "documents"), site)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_plan(_table(spark, data_dir, "documents"), shards=8)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document; ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(_table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json", limit=512)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return mix_sources(_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_repeat=2.0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of every document, and whether the rules keep it."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones; the others are marked held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = train_toxicity(docs, labels.where(f"not ({HELD_OUT})"))
    return score_toxicity(docs, model).withColumn("held_out", F.expr(HELD_OUT))


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each web page, by its address alone."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four components with most variance of every embedding, whitened."""
    return whiten(_table(spark, data_dir, "embeddings"), components=4, steps=256)
