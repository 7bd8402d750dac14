"""Shards of near equal bytes, by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import write_table
from .text import text_key

BUNDLES = 4096


def longest_first(sizes: dict, shards: int) -> dict:
    """Largest item first, each to the shard with the least load so far."""
    heap = [(0, shard) for shard in range(shards)]
    placed = {}
    for item in sorted(sizes, key=lambda item: (-sizes[item], item)):
        load, shard = heapq.heappop(heap)
        placed[item] = shard
        heapq.heappush(heap, (load + sizes[item], shard))
    return placed


def _measured(docs: DataFrame, text_col: str) -> dict:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return {"_size": (F.octet_length(text) + 1).cast("long"), "_key": text_key(F.col(text_col)),
            "_bundle": F.pmod(F.xxhash64(F.lit("bundle"), text), F.lit(BUNDLES)).cast("int")}


def with_shard(docs: DataFrame, text_col: str = "text", shards: int = 8) -> DataFrame:
    """``docs`` with a column ``shard``; equal texts share one, null counts as empty.

    What must stay together is first summed up.  A group with more than
    1/4096 of all bytes is an item of its own, and there are fewer than 4,096
    of those; the others are packed by hash into 4,096 bundles.  The driver
    places these at most 8,192 items, and both lists go back to the rows by
    broadcast, so texts are never shuffled.  An existing column ``shard`` is
    replaced.
    """
    spark = docs.sparkSession
    rows = docs.withColumns(_measured(docs, text_col))
    groups = write_table(rows.groupBy("_key", "_bundle").agg(F.sum("_size").alias("bytes")), "text-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") * BUNDLES > total
    items = {(r["a"], r["b"]): r["bytes"] for r in groups.where(large).select("_key.*", "bytes").collect()}
    items |= {(r["_bundle"],): r["n"] for r in groups.where(~large).groupBy("_bundle").agg(F.sum("bytes").alias("n"))
                                                     .collect()}
    placed = longest_first(items, shards)
    single = spark.createDataFrame([(k, s) for k, s in placed.items() if len(k) == 2],
                                   "_key struct<a: long, b: long>, _single int")
    bundled = spark.createDataFrame([(*k, s) for k, s in placed.items() if len(k) == 1], "_bundle int, _bundled int")
    return (rows.join(F.broadcast(single), "_key", "left").join(F.broadcast(bundled), "_bundle", "left")
                .withColumn("shard", F.coalesce("_single", "_bundled"))
                .drop("_size", "_key", "_bundle", "_single", "_bundled"))


def number_rows(rows: DataFrame, group: str, order: list[str], number: str, section_rows: int = 10_000) -> DataFrame:
    """``rows`` with a gapless ``number`` from 0 in every ``group``.

    Rows are numbered in sections of about ``section_rows`` that a hash of
    ``order`` picks; counts of the sections before give each its first number.
    """
    sections = rows.count() // section_rows + 1
    cut = rows.withColumn("_section", F.pmod(F.xxhash64(*order), F.lit(sections)))
    counts = cut.groupBy(group, "_section").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    first = write_table(counts.select(group, "_section", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first")),
                        "section-starts")
    within = F.row_number().over(Window.partitionBy(group, "_section").orderBy(*order)) - 1
    return (cut.withColumn("_within", within).join(first, [group, "_section"])
               .withColumn(number, F.col("_first") + F.col("_within"))
               .drop("_section", "_within", "_first"))


def shard_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """``(id, size, text_crc32, law, shard, slot, grown_shard)`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one, ``slot`` the row's gapless
    number in its shard.  ``law`` names what is balanced, here bytes;
    ``grown_shard`` would be the shard after adding one, which this law does
    not define.  Repeated rows each take a slot.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = with_shard(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", shards)
    sized = write_table(rows.select("id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), "shard"), "shard-sizes")
    return number_rows(sized, "shard", ["id", "text_crc32"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
