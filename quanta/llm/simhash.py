"""Near-duplicate documents by SimHash fingerprints.

Distinct fingerprints are searched through an index in two parts.  The upper
nodes are bit patterns that several fingerprints share: the 64 bits are cut
into ``4 * max_bits`` blocks, and two fingerprints at most ``max_bits`` apart
agree on all blocks but ``max_bits`` of them, so they meet under at least one
such pattern.  The patterns leave at most 16 bits open (up to three bits
apart), which bounds a node to 65,536 distinct fingerprints however many
copies a corpus holds.  Below, the members of a node are sorted by Gray rank,
which puts codes that differ in few bits side by side; runs of them share
masked patterns in turn, and a pair of runs is dropped as soon as the
differences in their shared bits exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import write_table
from .components import components

SEED = 42
FAN_OUT = 16
PAIRS_AT_ONCE = 1 << 12


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 when it has no words."""
    words = (text or b"").lower().split()  # on bytes both know only the ASCII characters
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def shared_patterns(max_bits: int) -> list[int]:
    """Masks such that codes at most ``max_bits`` apart agree under one of them."""
    if max_bits == 0:
        return [-1]
    blocks = [int(x) for x in np.linspace(0, 64, 4 * max_bits + 1)]
    masks = []
    for open_blocks in combinations(range(4 * max_bits), max_bits):
        mask = 2 ** 64 - 1
        for i in open_blocks:
            mask &= ~(2 ** blocks[i + 1] - 2 ** blocks[i])
        masks.append(mask - 2 ** 64 if mask >= 2 ** 63 else mask)
    return masks


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the order where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of Gray-ordered ``codes`` at most ``max_bits`` apart."""
    levels = [(codes, np.full(len(codes), 2 ** 64 - 1, np.uint64))]
    while len(levels[-1][0]) > 1:
        patterns, masks = levels[-1]
        starts = np.arange(0, len(patterns), FAN_OUT)
        every, some = np.bitwise_and.reduceat(patterns, starts), np.bitwise_or.reduceat(patterns, starts)
        levels.append((every, np.bitwise_and.reduceat(masks, starts) & ~(every ^ some)))
    child = np.arange(FAN_OUT)
    left, right = (x.ravel() for x in np.meshgrid(child, child, indexing="ij"))
    found = []
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            found.append((a[a < b], b[a < b]))
            continue
        if len(a) > PAIRS_AT_ONCE:
            todo += [(level, a[i:i + PAIRS_AT_ONCE], b[i:i + PAIRS_AT_ONCE]) for i in range(0, len(a), PAIRS_AT_ONCE)]
            continue
        patterns, masks = levels[level - 1]
        a, b = (a[:, None] * FAN_OUT + left).ravel(), (b[:, None] * FAN_OUT + right).ravel()
        inside = (a <= b) & (b < len(patterns))
        a, b = a[inside], b[inside]
        near = np.bitwise_count((patterns[a] ^ patterns[b]) & masks[a] & masks[b]) <= max_bits
        if near.any():
            todo.append((level - 1, a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


def smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that the pairs connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for end in (a, b):
            np.minimum.at(label, before[end], low)
            np.minimum.at(label, end, low)
        label = label[label]
        if (label == before).all():
            return label


def link_under_patterns(batches: Iterable[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links ``(a, b)`` that connect the nodes of close codes, for rows ``(mask, code, node)`` sorted by pattern."""
    def links(mask, code, node):
        pattern = code & mask
        new = np.r_[True, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])]
        starts = np.flatnonzero(new)
        sizes = np.diff(np.r_[starts, len(mask)])
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            codes, nodes = code[start:start + size].view(np.uint64), node[start:start + size]
            order = np.argsort(gray_rank(codes))
            a, b = close_pairs(codes[order], max_bits)
            if len(a):
                label = smallest_reached(size, a, b)
                moved = np.flatnonzero(label != np.arange(size))
                yield nodes[order][moved], nodes[order][label[moved]]

    def batch(pairs):
        if pairs:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*pairs)], names=["a", "b"])

    rest = [np.zeros(0, np.int64)] * 3
    for rows in batches:
        mask, code, node = (np.concatenate([old, column.to_numpy(zero_copy_only=False)])
                            for old, column in zip(rest, rows.columns))
        if not len(mask):
            continue
        last = (mask == mask[-1]) & ((code & mask) == (code[-1] & mask[-1]))  # may go on in the next batch
        rest = [x[last] for x in (mask, code, node)]
        if not last.all():
            yield from batch(list(links(*(x[~last] for x in (mask, code, node)))))
    if len(rest[0]):
        yield from batch(list(links(*rest)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id reachable over links, the
    document's own included.  Null and blank texts have fingerprint zero and
    are linked like any other.  Repeated rows each give a row.  Rows with a
    null id take the component of the documents linked to them, or null.
    Other columns of ``docs`` are not read.

    Components return to the documents by fingerprint.  Fingerprints that
    hold over a thousandth of all documents, fewer than 1,000, are sent to
    every task, so that a large group of copies is never gathered in one.
    """
    simhash = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, shingle)).astype("int64"), "long")
    codes = write_table(docs.select(F.col(id_col).cast("long").alias("node"),
                                    simhash(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("code")),
                        "fingerprints")
    distinct = write_table(codes.groupBy("code").agg(F.min("node").alias("node"), F.count(F.lit(1)).alias("copies")),
                           "fingerprints-distinct")
    total = codes.count()
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in shared_patterns(max_bits)])).alias("mask")
    pattern = F.col("code").bitwiseAND(F.col("mask"))
    under = (distinct.where("node is not null").select(masks, "code", "node")
                     .repartition("mask", pattern).sortWithinPartitions("mask", pattern))
    links = under.mapInArrow(lambda batches: link_under_patterns(batches, max_bits), "a long, b long")
    labels = components(links)
    of_code = write_table(distinct.join(labels, "node", "left")
                                  .select("code", F.coalesce("component", "node").alias("component_id"),
                                          (F.col("copies") * 1000 > total).alias("common")),
                          "fingerprint-components")
    common = F.broadcast(of_code.where("common").drop("common"))
    rare = codes.join(common, "code", "left_anti").join(of_code.where("not common").drop("common"), "code")
    return codes.join(common, "code").unionByName(rare).select(
        F.col("node").alias(id_col), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
