import random

import numpy as np
import pytest

from quanta.llm.periodic import SquareCatcher, collapse_runs, run_report, text_runs

SCHEMA = "doc_id long, text string, runs string, words string"


def plain_runs(words, min_length=6, min_repeats=4):
    """Every stretch that repeats with each distance, without those that have a smaller period."""
    n, out = len(words), []
    for q in range(1, n // min_repeats + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - start + q
            smaller = any(all(words[x] == words[x + p] for x in range(start, start + length - p)) for p in range(1, q))
            if end > start and length >= max(min_length, min_repeats * q) and not smaller:
                out.append((start, length, q))
            start = max(end, start + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def sequences(seed, n):
    """Made-up sequences with many repeats, some inside others."""
    rng = random.Random(seed)
    for _ in range(n):
        words = [rng.randrange(rng.choice([1, 2, 3, 20])) for _ in range(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 4)):
            if len(words) > 4:
                a, p = rng.randrange(len(words)), rng.randint(1, 12)
                for i in range(a, min(len(words), a + rng.randint(1, 60))):
                    words[i] = words[a + (i - a) % p]
        yield words, rng


def test_runs_are_those_of_a_plain_search_however_words_are_appended():
    for words, rng in sequences(1, 1500):
        whole, bit_by_bit, at = SquareCatcher(), SquareCatcher(), 0
        whole.append(np.array(words, np.int64))
        while at < len(words):
            size = rng.choice([1, 1, 2, 7])
            bit_by_bit.append(np.array(words[at:at + size], np.int64))
            at += size
        want = plain_runs(words)
        assert [tuple(r) for r in whole.runs().tolist()] == want
        assert [tuple(r) for r in bit_by_bit.runs().tolist()] == want


def test_texts_in_one_batch_stay_apart():
    texts = [[b"a"] * 5, [b"a"] * 5, [], [b"x", b"y"] * 30, [b"y"] + [b"x", b"y"] * 4]
    assert [r.tolist() for r in text_runs(texts)] == [[], [], [], [[0, 60, 2]], [[0, 9, 2]]]


def test_fewer_than_four_periods_are_refused():
    with pytest.raises(ValueError):
        SquareCatcher().runs(min_repeats=3)


def test_collapsed_texts(spark):
    long = "word " * 300_000
    rows = [(1, "start " + "a b c " * 5 + "end", None, "x"), (2, None, None, None), (3, " \t\n", None, None), (4, long, None, None),
            (5, "no\u00a0repeats here", None, None), (5, "no\u00a0repeats here", None, None), (None, "ha " * 6, None, None)]
    got = collapse_runs(spark.createDataFrame(rows, SCHEMA))
    texts = sorted((str(r["doc_id"]), r["n_words"], r["text"], [tuple(x) for x in r["runs"]]) for r in got.collect())
    assert texts == [("1", 17, "start a b c end", [(1, 15, 3)]), ("2", 0, "", []), ("3", 0, "", []),
                     ("4", 300_000, "word", [(0, 300_000, 1)]), ("5", 2, "no\u00a0repeats here", []),
                     ("5", 2, "no\u00a0repeats here", []), ("None", 6, "ha", [(0, 6, 1)])]
    report = {r["doc_id"]: r for r in run_report(got).collect()}
    assert report[1][1:6] == (1, 1, 15, 3, 5000) and report[2][1:6] == (0, None, None, None, None)
    assert report[2]["runs_sha256"] == report[3]["collapsed_sha256"] is not None


def test_empty_table(spark):
    assert run_report(collapse_runs(spark.createDataFrame([], SCHEMA))).count() == 0
