"""Periodic runs: stretches in which a text repeats the same words over and over.

Words are appended to a :class:`SquareCatcher` in order.  For every power of
two it keeps catchers on the completed blocks of that many words, and each
appended word advances the comparison of the text's end with them.  A match is
a square (words that stand twice in a row); squares of one period that
overlap merge into a run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words appended at once; bounds the memory of a step.
STEP = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def matched(words: np.ndarray, at: int, period: int, end: int, step: int) -> int:
    """How many words from ``at`` on, going by ``step`` (1 or -1), equal those ``period`` later; none from ``end`` on."""
    total, size = 0, 64
    while room := min(size, (end - period - at) if step > 0 else at + 1):
        here = slice(at, at + room) if step > 0 else slice(at - room + 1, at + 1)
        differ = np.flatnonzero((words[here] != words[here.start + period:here.stop + period])[::step])
        if len(differ):
            return total + int(differ[0])
        total, at, size = total + room, at + room * step, size * 2
    return total


class SquareCatcher:
    """The runs of a sequence of word codes that grows at its end.

    Finds every run of at least four periods, with its smallest period, up to
    ``max_period``.  Such a run holds two neighbouring blocks of ``b`` words
    and their copy, where ``b`` is the power of two with ``b <= period < 2b``.
    So each word needs one comparison for every ``b``: that of the last ``2b``
    words with the blocks that were completed before them.
    """

    def __init__(self, max_period: int | None = None):
        self.max_period = max_period
        self.size = 0
        self.words = np.zeros(0, np.int64)
        self.prints = np.zeros(1, np.uint64)        # fingerprint of the first i words
        self.powers = np.ones(1, np.uint64)
        self.reach = np.zeros(0, np.int64)          # how far a known run goes on from each of its words
        self.compared: dict[int, int] = {}          # by block size: first word whose copy wasn't looked for yet
        self.found: list[list[int]] = []            # start, end, period
        self.growing: list[list[int]] = []          # those that end with the sequence

    def _reserve(self, size: int) -> None:
        if size > len(self.words):
            room = max(size, 2 * len(self.words))
            more = np.full(room - len(self.words), BASE)
            more[:1] *= self.powers[-1:]
            self.powers = np.r_[self.powers, np.cumprod(more, dtype=np.uint64)]
            self.words, self.reach, self.prints = (np.r_[x, np.zeros(room + k - len(x), x.dtype)]
                                                   for x, k in ((self.words, 0), (self.reach, 0), (self.prints, 1)))

    def append(self, words: np.ndarray) -> None:
        if not len(words):
            return
        begin, end = self.size, self.size + len(words)
        self._reserve(end)
        self.words[begin:end] = words
        terms = words.astype(np.uint64) * self.powers[begin:end]
        self.prints[begin + 1:end + 1] = self.prints[begin] + np.cumsum(terms, dtype=np.uint64)
        self.size = end
        still, self.growing = self.growing, []
        for run in still:
            run[1] += matched(self.words, run[1] - run[2], run[2], end, 1)
        still.sort(key=lambda run: -run[2])
        block = 1
        while 3 * block <= end and (self.max_period is None or block <= self.max_period):
            while still and still[-1][2] < 2 * block:       # a longer period doesn't hide the squares in it
                self._mark(still.pop())
            self._advance(block)
            block *= 2
        self.growing += [run for run in still if run[1] == end]

    def _mark(self, run: list[int]) -> None:
        start, end, _ = run
        np.maximum(self.reach[start:end], end, out=self.reach[start:end])
        if end == self.size:
            self.growing.append(run)

    def _advance(self, block: int) -> None:
        """Compare the ``2 * block`` words from each new place on with the blocks completed ``block`` to ``2 * block`` before."""
        first, last = self.compared.get(block, block), self.size - 2 * block + 1
        self.compared[block] = max(first, last)
        if first >= last:
            return
        begin = first // block * block              # whole blocks have one catcher each
        rows = -(-(last - begin) // block)
        caught = np.arange(begin - block, begin - block + rows * block, block)
        held = (self.prints[caught + 2 * block] - self.prints[caught]) * self.powers[block]
        place = np.arange(first, last)
        seen = self.prints[first + 2 * block:last + 2 * block] - self.prints[first:last]
        wanted = (np.repeat(held, block) * np.tile(self.powers[:block], rows))[first - begin:last - begin]
        copies = place[seen == wanted]
        if not len(copies):
            return
        origin = (copies // block - 1) * block
        # Inside a known run this is a multiple of its period.
        new = self.reach[origin] < copies + 2 * block
        origin, period = origin[new], (copies - origin)[new]
        order = np.lexsort((origin, period))
        for start, q in zip(origin[order].tolist(), period[order].tolist()):
            if self.reach[start] >= start + q + 2 * block:
                continue                            # merged into the run of a square before
            length = matched(self.words, start, q, self.size, 1)
            if length >= 2 * block:                 # else only the fingerprints were equal
                run = [start - matched(self.words, start - 1, q, self.size, -1), start + length + q, q]
                self.found.append(run)
                self._mark(run)

    def runs(self, min_length: int = 6, min_repeats: int = 4) -> np.ndarray:
        """Rows of start, length and period, by start and then period."""
        if min_repeats < 4:
            raise ValueError("runs of fewer than four periods aren't all found")
        out = np.array([(a, b - a, q) for a, b, q in self.found if b - a >= max(min_length, min_repeats * q)], np.int64).reshape(-1, 3)
        return out[np.lexsort((out[:, 2], out[:, 0]))]


def text_runs(texts: list[list[bytes]], min_length: int = 6, min_repeats: int = 4) -> list[np.ndarray]:
    """The runs of each of some texts, given as words.  All are appended to one catcher, with a mark of its own after each."""
    code: dict[bytes, int] = defaultdict(count().__next__)
    lengths = np.array([len(words) for words in texts], np.int64)
    starts = np.r_[0, np.cumsum(lengths + 1)]
    codes = np.empty(starts[-1], np.int64)
    for i, words in enumerate(texts):
        codes[starts[i]:starts[i + 1] - 1] = np.fromiter(map(code.__getitem__, words), np.int64, len(words))
        codes[starts[i + 1] - 1] = -1 - i
    catcher = SquareCatcher(int(lengths.max(initial=0)) // min_repeats)
    for at in range(0, len(codes), STEP):
        catcher.append(codes[at:at + STEP])
    runs = catcher.runs(min_length, min_repeats)
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - (start, 0, 0) for a, b, start in zip(cuts, cuts[1:], starts)]


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run repeats: of each run its first period stays, unless another run drops it."""
    if not len(runs):
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6,
                  min_repeats: int = 4) -> DataFrame:
    """``(id, n_words, runs, text)`` for every row of ``docs``.

    ``runs`` lists ``(start, length, period)`` in words, numbered from 0, of
    each stretch of at least ``min_length`` words and ``min_repeats`` (four or
    more) periods that no neighbouring word extends, by start and then period.
    ``text`` has the words that are left when each run keeps only its first
    period, joined by blanks.  Words are separated by white space of ASCII.

    Null and blank texts have no words, no runs and an empty text.  Texts of
    any length are read whole.  Repeated rows each get their own row; other
    columns, whatever their names, are not read.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            first, held, size = 0, [], 0
            for i, text in enumerate(rows.column(1), 1):
                held.append(text.as_py().split())
                size += len(held[-1])
                if size >= STEP or i == len(rows):
                    found = text_runs(held, min_length, min_repeats)
                    flat = np.concatenate(found)
                    offsets = pa.array(np.r_[0, np.cumsum([len(x) for x in found])].astype(np.int32))
                    spans = pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], names=["start", "length", "period"])
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).slice(first, i - first), pa.array([len(x) for x in held], pa.int64()),
                         pa.ListArray.from_arrays(offsets, spans),
                         pa.array([b" ".join(without_repeats(w, r)) for w, r in zip(held, found)], pa.binary())],
                        names=["id", "n_words", "runs", "text"])
                    first, held, size = i, [], 0

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"))
                .mapInArrow(collapse, f"id {kind}, n_words bigint, runs {RUNS}, text binary")
                .select(F.col("id").alias(id_col), "n_words", "runs", F.col("text").cast("string").alias("text")))


def run_report(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """For each row of :func:`collapse_runs` the number of runs, the longest one, and digests of all runs and the text.

    Of runs of the same length the first counts, and of those that start
    together the one with the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (collapsed.withColumn("longest", longest)
                     .select(id_col, F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"),
                             F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
                             F.expr("(1000 * longest.length) div (-longest.period)").alias("exponent_milli"),
                             F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                             F.sha2("text", 256).alias("collapsed_sha256")))
