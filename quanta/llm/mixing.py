"""Mixing sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.store import write_table
from .text import words, write_summary

#: Multipliers of the index permutations: primes, of which one that doesn't divide the number of blocks is taken.
PRIMES = (1_000_003, 1_000_033, 1_000_037)
SECTION_ROWS = 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """``sizes(source_key, source_size)`` with the words to take, ``target``, of each source.

    Keys in order get ``weights``, repeating, and divide ``share`` of all
    words by them.  No source gives more than ``max_repeat`` times its size;
    what that leaves over goes to the others by weight.  With sources ordered
    by how soon they reach their limit, the words per unit of weight rise
    until the last one that does, so their maximum is what the others get.
    """
    every, order = Window.partitionBy(), Window.orderBy("limit_per_weight", "source_key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = F.row_number().over(Window.orderBy(F.col("source_key") == "", "source_key")) - 1
    filled = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (sizes.withColumn("weight", F.get(cycle, F.pmod(place, F.lit(len(weights)))))
                 .withColumn("limit", max_repeat * F.col("source_size"))
                 .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
                 .withColumn("per_weight", (share * F.sum("source_size").over(every) - filled) / left)
                 .withColumn("target", F.least("limit", F.max("per_weight").over(every) * F.col("weight")))
                 .select("source_key", "source_size", "target"))


def permuted(index: Column, n: Column, *seed: Column) -> Column:
    """Where a seeded permutation of ``0 .. n - 1`` puts ``index``."""
    multiplier = F.when(n % PRIMES[0] != 0, PRIMES[0]).when(n % PRIMES[1] != 0, PRIMES[1]).otherwise(PRIMES[2])
    return (index * multiplier + F.pmod(F.xxhash64(*seed), n)) % n


def drawn_blocks(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """One row ``(source_key, slot, block, shard)`` for every slot of the mix.

    A source fills slots in proportion to its target.  Each slot draws its
    output shard, so the sources' counts in a shard are multinomial, given
    that the slots of each source add up to its target.  Slots go through the
    source's blocks in a permuted order, each block once before any repeats.
    Slots are counted out in rows of ``SECTION_ROWS``, so a large source is
    spread over tasks.
    """
    n_slots = F.round(F.col("target") / F.col("source_size") * F.col("n_blocks")).cast("long")
    last_run = F.floor((F.col("n_slots") - 1) / SECTION_ROWS)
    runs = (sources.where("source_size > 0").withColumn("n_slots", n_slots).where("n_slots > 0")
                   .withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), last_run))))
    first = F.col("run") * SECTION_ROWS
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few rows that grow to many
    slots = (runs.repartition(tasks, "source_key", "run")
                 .withColumn("slot", F.explode(F.sequence(first, F.least(first + SECTION_ROWS, F.col("n_slots")) - 1))))
    turn = F.floor(F.col("slot") / F.col("n_blocks"))
    return slots.select(
        "source_key", "slot",
        permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), F.lit(seed), F.col("source_key"), turn).alias("block"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("shard"), "source_key", "slot"), F.lit(shards)).cast("int").alias("shard"))


def _packed(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float], share: float,
            max_repeat: float, block_words: int, with_text: bool) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` with the place of its first word in its source, and the sources with their targets.

    Texts stay in the first table until all places are known, so that finding these doesn't move them.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    held = ["text"] if with_text else []
    rows = write_table(docs.select(F.col(id_col).alias("id"), key.alias("source_key"),
                                   F.size(words(F.col(text_col))).cast("long").alias("size"),
                                   F.xxhash64(F.col(text_col)).alias("text_hash"), F.monotonically_increasing_id().alias("row"),
                                   *[F.col(text_col).alias(name) for name in held]), "mix-sizes")
    texts = rows.select("row", *held)
    sections = rows.count() // SECTION_ROWS + 1
    rows = rows.drop(*held).withColumn("section", F.pmod(F.xxhash64("id", "text_hash"), F.lit(sections)))
    by_section = write_table(rows.groupBy("source_key", "section").agg(F.sum("size").alias("words")), "mix-sections")
    sizes = by_section.groupBy("source_key").agg(F.sum("words").alias("source_size"))
    sources = write_summary(source_targets(sizes, weights, share, max_repeat)
                          .withColumn("n_blocks", F.ceil(F.col("source_size") / block_words)), "mix-sources")

    before = Window.partitionBy("source_key").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    starts = write_table(by_section.select("source_key", "section",
                                           F.coalesce(F.sum("words").over(before), F.lit(0)).alias("section_start")),
                         "mix-section-starts")
    within = (Window.partitionBy("source_key", "section").orderBy("id", "text_hash")
                    .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
                  .join(starts, ["source_key", "section"])
                  .select("id", "source_key", "size", (F.col("section_start") + F.col("before")).alias("start"), "row"))
    placed = write_table(placed, "mix-places")
    return placed.join(texts, "row").withColumn("words", words(F.col("text"))).drop("text") if with_text else placed, sources


def _drawn(placed: DataFrame, sources: DataFrame, block_words: int, shards: int, seed: int) -> DataFrame:
    """One row ``(shard, slot, source_key, block, spans)`` for every slot, with the spans of documents in its block."""
    # Words are used more than once here, so Spark splits a text once and not again for each of its blocks.
    end = F.col("start") + (F.size("words") if "words" in placed.columns else F.col("size"))

    def span(block: Column) -> Column:
        first = F.greatest("start", block * block_words)
        n = F.least(end, (block + 1) * block_words) - first
        text = [F.array_join(F.slice("words", (first - F.col("start") + 1).cast("int"), n.cast("int")), " ").alias("text")]
        return F.struct(block.alias("block"), F.struct(
            (first - block * block_words).alias("at"), "row", "id", (first - F.col("start")).alias("first"), n.alias("words"),
            *(text if "words" in placed.columns else [])).alias("span"))

    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    packed = (placed.where("size > 0").select("source_key", F.explode(F.transform(blocks, span)).alias("part"))
                    .groupBy("source_key", F.col("part.block").alias("block"))
                    .agg(F.sort_array(F.collect_list("part.span")).alias("spans")))
    slots = drawn_blocks(sources, shards, seed).hint("merge")  # its size isn't known from the few rows it grows from
    return packed.join(slots, ["source_key", "block"]).select("shard", "slot", "source_key", "block", "spans")


def mix_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeat: float = 2.0,
               block_words: int = 128, shards: int = 64, seed: int = 7) -> DataFrame:
    """The mix: ``(shard, slot, source, block, spans, text)`` for every drawn block.

    The words of each source, documents in a hashed order, are packed into
    blocks of ``block_words``, and :func:`drawn_blocks` draws them for the
    output shards.  ``slot`` numbers a source's draws.  ``spans`` lists, in
    order, the documents in a block: their id, the first of their words there
    and how many follow, and the text.  Words are joined by single blanks.
    The same input and seed give the same mix.
    """
    placed, sources = _packed(docs, id_col, text_col, source_col, weights, share, max_repeat, block_words, True)
    source = F.when(F.col("source_key") != "", F.substr("source_key", F.lit(2)))
    spans = F.transform("spans", lambda s: F.struct(s["id"].alias(id_col), s["first"].alias("first"), s["words"].alias("words"),
                                                    s["text"].alias("text")))
    return (_drawn(placed, sources, block_words, shards, seed)
            .select("shard", "slot", source.alias("source"), "block", spans.alias("spans"),
                    F.array_join(F.transform("spans", lambda s: s["text"]), " ").alias("text")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeat: float = 2.0,
                block_words: int = 128, shards: int = 64, seed: int = 7) -> DataFrame:
    """``(id, size, source_size, target, taken)`` for every row of ``docs``.

    Sizes count words, and ``taken`` the words of the document in the blocks
    that :func:`mix_blocks` draws, repeats included.  Rows without a source
    form a source of their own, which is last in order.  Null and blank texts
    have size 0.  Repeated rows count one by one.
    """
    placed, sources = _packed(docs, id_col, text_col, source_col, weights, share, max_repeat, block_words, False)
    taken = (_drawn(placed, sources, block_words, shards, seed).select(F.explode("spans").alias("span"))
             .groupBy("span.row").agg(F.sum("span.words").alias("taken")))
    return (placed.join(taken, "row", "left").join(sources, "source_key")
                  .select(F.col("id").alias(id_col), "size", "source_size", "target",
                          F.coalesce("taken", F.lit(0)).alias("taken")))
