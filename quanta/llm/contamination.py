"""Benchmark items that leaked into a corpus, also where they were reworded.

Passages are compared with items in a latent space: a randomised singular
value decomposition of the corpus's TF-IDF passages, over the items' words.
Passages near an item by cosine are then checked word by word: most of the
item, and most of its answer, must stand there in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ..sources.store import write_table

WORD = re.compile(r"\w+")
#: Words in a block; a passage is two blocks in a row.
BLOCK = 32
#: Bits of the word signature by which passages that lack too many of an item's words are passed over.
SIGNATURE = 256
ANSWER_WORDS = 8
#: Words of several texts, and blocks of one or more, that a task works on at once.
WORDS_AT_ONCE = 1 << 18
BLOCKS_AT_ONCE = 4096


def common_length(positions: dict[int, int], length: int, words: list[int]) -> int:
    """Longest common subsequence of ``words`` and a sequence given as a bit mask of places per word."""
    full = (1 << length) - 1
    free = full
    for word in words:
        if hit := free & positions.get(word, 0):
            free = (free + hit | free - hit) & full
    return length - free.bit_count()


def places(words: list[int]) -> dict[int, int]:
    held: dict[int, int] = {}
    for i, word in enumerate(words):
        held[word] = held.get(word, 0) | 1 << i
    return held


def _portions(rows: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``rows`` in parts whose lists in ``column`` have at most ``WORDS_AT_ONCE`` words together, or of one row."""
    offsets = rows.column(column).offsets.to_numpy()
    at = 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + WORDS_AT_ONCE, "right")) - 1)
        yield rows.slice(at, end - at)
        at = end


def _blocks(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch of encoded texts, the block each is in, and the first block of each text and the end."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    words = column.values.to_numpy()[offsets[0]:offsets[-1]]
    lengths = np.diff(offsets)
    first = np.r_[0, np.cumsum(-(-lengths // BLOCK))]
    inside = np.arange(len(words)) - np.repeat(offsets[:-1] - offsets[0], lengths)
    return words, np.repeat(first[:-1], lengths) + inside // BLOCK, first


def _signatures(words: np.ndarray, block: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` blocks the bits of the item words in it."""
    bits = np.zeros(n * SIGNATURE, bool)
    bits[(block * SIGNATURE + words % SIGNATURE)[words > 0]] = True
    return np.packbits(bits.reshape(n, SIGNATURE), axis=1).view(np.uint64)


def _spans(signature: np.ndarray, longest: int) -> list[np.ndarray]:
    """Signatures of 1, 2, 4, ... blocks in a row from each block on, up to ``longest`` blocks."""
    spans = [signature]
    while 2 << len(spans) - 1 <= min(longest, len(signature)):
        step = 1 << len(spans) - 1
        spans.append(spans[-1].copy())
        spans[-1][:-step] |= spans[-2][step:]
    return spans


def _missing(marks: np.ndarray, query: np.ndarray, spans: list[np.ndarray], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many bits of each query's signature the blocks from ``first`` to ``last`` lack."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.zeros(len(query), np.int64)
    for k in np.unique(level):
        at = np.flatnonzero(level == k)
        held = spans[k][first[at]] | spans[k][last[at] + 1 - (1 << k)]
        out[at] = np.bitwise_count(marks[query[at]] & ~held).sum(axis=1, dtype=np.int64)
    return out


def _project(words: np.ndarray, block: np.ndarray, begin: int, end: int, table: np.ndarray, weight: np.ndarray):
    """Sum over each block from ``begin`` to ``end`` of its words' rows in ``table``, and the words with a weight, with their blocks."""
    inside = slice(*np.searchsorted(block, (begin, end)))
    telling = np.flatnonzero(weight[words[inside]]) + inside.start
    words, block = words[telling], block[telling] - begin
    out = np.zeros((end - begin, table.shape[1]), np.float32)
    if len(words):
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        out[block[starts]] = np.add.reduceat(table[words], starts, axis=0)
    return out, words, block


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
               rank: int = 64, min_cosine: float = 0.3, min_overlap: float = 0.7, min_answer: float = 0.5,
               max_items: int = 100_000, seed: int = 11) -> DataFrame:
    """``(id, item_id, cosine, overlap, answer_overlap)`` for every document and item that it holds.

    ``overlap`` is the share of the item's words that the passage has in the
    same order, ``answer_overlap`` that of its answer, which is ``answer_col``
    or else the item's last words.  Items are a query set that every task
    reads; they are searched in parts of about ``max_items``, one after another.
    Word weights and the latent space are fitted on all documents.
    Items without words match nothing, and neither do null or blank texts.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    listed = write_table(items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text"),
                                      answer.alias("answer")).distinct(), "leak-items")
    parts = max(1, -(-listed.count() // max_items))
    part = F.pmod(F.xxhash64("id", "text", "answer"), F.lit(parts))
    return reduce(DataFrame.union, [
        _find_part(docs, listed.where(part == k).collect(), id_col, text_col, rank, min_cosine, min_overlap, min_answer, seed)
        for k in range(parts)])


def _find_part(docs: DataFrame, listed: list[Row], id_col: str, text_col: str, rank: int, min_cosine: float,
               min_overlap: float, min_answer: float, seed: int) -> DataFrame:
    """:func:`find_leaks` for items that fit in memory, given as ``(id, text, answer)``."""
    spark = docs.sparkSession
    split = [(i, WORD.findall((text or "").lower()), WORD.findall((told or "").lower())) for i, text, told in sorted(listed, key=str)]
    split = [(i, words, told or words[-ANSWER_WORDS:]) for i, words, told in split if words]
    code = {w: k for k, w in enumerate(sorted({w for _, words, told in split for w in words + told}), 1)}
    size = len(code) + 1
    queries = [(i, [code[w] for w in words], [code[w] for w in told]) for i, words, told in split]
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [np.fromiter((code.get(w, 0) for w in WORD.findall(t.as_py().lower())), np.int32) for t in rows.column(1)]
            offsets = np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32)
            words = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([rows.column(0), words], names=["id", "words"])

    encoded = write_table(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                              .mapInArrow(encode, f"id {id_type}, words array<int>"), "leak-words")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for rows in (part for batch in batches for part in _portions(batch, 0)):
            words, block, first = _blocks(rows.column(0))
            held += np.bincount(np.unique(block * size + words) % size, minlength=size)
            held[0] += first[-1] - np.count_nonzero(np.bincount(block[words == 0], minlength=first[-1]))
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(held[seen])], names=["word", "n"])

    counts = np.zeros(size)
    for word, n in (encoded.select("words").mapInArrow(frequencies, "word long, n long")
                           .groupBy("word").agg(F.sum("n")).collect()):
        counts[word] = n
    passages = max(1.0, counts[0])                  # place 0 has the number of all blocks
    # Common words count too: those of a passage that is copied often are all common.
    weight = (np.log((passages + 1) / (counts + 1)) + 1).astype(np.float32)
    weight[0] = 0
    rank = min(rank, size)
    start = np.random.default_rng(seed).standard_normal((size, rank)).astype(np.float32) * weight[:, None]

    def range_finder(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, rank))              # many small parts are added
        for rows in (part for batch in batches for part in _portions(batch, 0)):
            all_words, all_blocks, first = _blocks(rows.column(0))
            for at in range(0, first[-1], BLOCKS_AT_ONCE):
                projected, words, block = _project(all_words, all_blocks, at, min(at + BLOCKS_AT_ONCE, first[-1]), start, weight)
                order = np.argsort(words, kind="stable")
                words, block = words[order], block[order]
                if len(words):
                    starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
                    total[words[starts]] += weight[words[starts], None] * np.add.reduceat(projected[block], starts, axis=0)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array([total[w].astype(np.float32).tobytes() for w in seen], pa.binary())],
                                         names=["word", "row"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for rows in batches:
            for word, row in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                total[word] = total.get(word, 0) + np.frombuffer(row, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                         names=["word", "row"])

    sketch = np.zeros((size, rank), np.float32)
    for word, row in (encoded.select("words").mapInArrow(range_finder, "word long, row binary")
                             .repartition("word").mapInArrow(add_up, "word long, row binary").collect()):
        sketch[word] = np.frombuffer(row, np.float32)
    # The sketch spans the corpus's leading right singular vectors.
    basis = np.linalg.qr(sketch)[0].astype(np.float32) * weight[:, None]

    def latent(words: list[int]) -> np.ndarray:
        vector = basis[words].sum(axis=0)
        return vector / max(np.linalg.norm(vector), 1e-9)

    targets = np.array([latent(words) for _, words, _ in queries], np.float32).reshape(len(queries), rank)
    lengths = np.array([len(words) for _, words, _ in queries], np.int64)
    flat = np.array([w for _, words, _ in queries for w in words], np.int64)
    marks = _signatures(flat, np.repeat(np.arange(len(queries)), lengths), len(queries))
    # Each word of an item that the searched text lacks leaves at most one bit unset.
    spare = np.floor((1 - min_overlap) * lengths + 1e-6)
    around = -(-lengths // BLOCK)                   # blocks searched on either side of a passage
    shared = spark.sparkContext.broadcast((basis, weight, targets, marks, spare, around, [
        (i, len(words), places(words), len(told), places(told)) for i, words, told in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        basis, weight, targets, marks, spare, around, checks = shared.value
        for rows in (part for batch in batches for part in _portions(batch, 1)):
            words, block, first = _blocks(rows.column(1))
            text_of = np.repeat(np.arange(len(rows)), np.diff(first))
            spans = _spans(_signatures(words, block, first[-1]), 2 * int(around.max(initial=0)) + 2)
            starts = np.r_[0, np.cumsum(np.diff(rows.column(1).offsets.to_numpy()))]
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            step = min(BLOCKS_AT_ONCE, max(1, (1 << 23) // max(1, len(checks))))     # bounds the cosines held at once
            for at in range(0, first[-1], step):
                end = min(at + step, first[-1])
                # One block more, which the last passage goes on in.
                passage = _project(words, block, at, min(end + 1, first[-1]), basis, weight)[0]
                goes_on = np.flatnonzero(text_of[at + 1:end + 1] == text_of[at:end][:first[-1] - at - 1])
                passage[goes_on] += passage[goes_on + 1]
                length = np.linalg.norm(passage[:end - at], axis=1)
                part = np.flatnonzero(length > 1e-6)
                cosines = passage[part] @ targets.T / length[part, None]
                near_k, near_q = np.nonzero(cosines >= min_cosine)
                part += at
                middle, text = part[near_k], text_of[part[near_k]]
                likely = _missing(marks, near_q, spans, np.maximum(first[text], middle - around[near_q]),
                                  np.minimum(first[text + 1] - 1, middle + 1 + around[near_q])) <= spare[near_q]
                for k, q in zip(near_k[likely], near_q[likely]):
                    item, n, held, told, told_held = checks[q]
                    text = text_of[part[k]]
                    begin = starts[text] + (part[k] - first[text]) * BLOCK
                    near = words[max(starts[text], begin - n):min(starts[text + 1], begin + 2 * BLOCK + n)].tolist()
                    overlap = common_length(held, n, near) / n
                    if overlap >= min_overlap and (answered := common_length(told_held, told, near) / told) >= min_answer:
                        found = (overlap, float(cosines[k, q]), answered)
                        best[text, q] = max(best.get((text, q), found), found)
            keys = list(best)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array([t for t, _ in keys], pa.int64())), pa.array([checks[q][0] for _, q in keys], pa.int64()),
                 *[pa.array([best[k][x] for k in keys], pa.float64()) for x in (1, 0, 2)]],
                names=["id", "item_id", "cosine", "overlap", "answer_overlap"])

    return (encoded.mapInArrow(search, f"id {id_type}, item_id long, cosine double, overlap double, answer_overlap double")
                   .withColumnRenamed("id", id_col))
