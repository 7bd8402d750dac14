"""Prepare a corpus for training: every stage works on what the one before it kept.

``run`` applies the stages to the table ``documents``; between stages the
documents are written as Parquet, so a lost executor never costs more than
the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quanta.llm.contamination import find_leaks
from quanta.llm.mixing import mix_blocks
from quanta.llm.sharding import with_shard
from quanta.llm.simhash import near_duplicates
from quanta.llm.toxicity import toxicity_of, train_toxicity
from quanta.sources.store import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't call toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_of(F.col("text"), model)["score"] < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; of repeated rows one stays."""
    others = near_duplicates(docs, shingle=3, max_bits=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns).distinct()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The drawn blocks of a mix of the sources, with the documents in each; ``mix_shard`` is the shard a block was drawn for."""
    return mix_blocks(docs).withColumnRenamed("shard", "mix_shard")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All blocks with the output shard of each."""
    return with_shard(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
