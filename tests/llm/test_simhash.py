import itertools
import random
import re

import numpy as np
import xxhash

from quanta.llm import simhash


def plain_fingerprint(text, width=3):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    if not words:
        return 0
    grams = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(codes, max_bits):
    """Smallest connected id by comparing all pairs."""
    label = {i: i for i in codes}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in itertools.combinations(codes, 2):
        if (codes[a] ^ codes[b]).bit_count() <= max_bits:
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {i: root(i) for i in codes}


def test_fingerprint_matches_definition():
    rng = random.Random(1)
    texts = ["", None, " \t\n", "One", "one TWO", "É é A\x0bB\x1cC", "a b c d " * 300]
    texts += [" ".join(rng.choice(["Ab", "cd", "ÉF", "gh!"]) for _ in range(n)) for n in (3, 4, 50)]
    for text in texts:
        got = simhash.fingerprint(None if text is None else text.encode(), 3) % 2 ** 64
        assert got == plain_fingerprint(text), text


def test_every_close_pair_meets_under_a_pattern():
    for max_bits, count in ((0, 1), (1, 4), (2, 28), (3, 220)):
        masks = [m % 2 ** 64 for m in simhash.shared_patterns(max_bits)]
        assert len(masks) == count and min(m.bit_count() for m in masks) >= 46
        for bits in itertools.combinations(range(0, 64, 3), max_bits):
            difference = sum(1 << b for b in bits)
            assert any(difference & m == 0 for m in masks)


def test_index_finds_all_close_pairs():
    rng = np.random.default_rng(3)
    dense = np.unique(rng.integers(0, 1 << 12, 900).astype(np.uint64))        # a crowded corner of the code space
    spread = np.unique(rng.integers(0, 2 ** 63, 300).astype(np.uint64))
    for codes in (dense, spread, np.array([5], np.uint64)):
        codes = codes[np.argsort(simhash.gray_rank(codes))]
        a, b = simhash.close_pairs(codes, 2)
        near = np.bitwise_count(codes[:, None] ^ codes[None]) <= 2
        assert set(zip(a.tolist(), b.tolist())) == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_groups_match_all_pairs_comparison(spark):
    rng = random.Random(5)
    base = [rng.choice(["la", "ko", "mi", "tu", "re"]) + str(rng.randrange(40)) for _ in range(60)]
    texts = {}
    for i in range(120):                       # near copies: each changes a few words of one text
        words = list(base)
        for _ in range(rng.randrange(3)):
            words[rng.randrange(60)] = f"x{rng.randrange(5)}"
        texts[500 - i] = " ".join(words)
    texts |= {1: None, 2: "", 3: "alone in the world", 4: "alone in the world", 5: "One", 6: " one\n"}
    rows = [(i, t, "ignored") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, code string").repartition(5)
    got = simhash.near_duplicates(docs).collect()
    codes = {i: plain_fingerprint(t) for i, t in texts.items()}
    expected = plain_components(codes, 2)
    assert len(got) == len(rows) + 1
    assert list(expected.values()).count(381) > 20      # one large group of near copies
    for row in got:
        assert row["fingerprint"] == f"{codes[row['doc_id']]:016x}"
        assert row["component_id"] == expected[row["doc_id"]]


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = simhash.near_duplicates(spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "z")], schema))
    assert sorted((r["doc_id"] or -1, r["component_id"] or -1) for r in rows.collect()) == [(-1, -1), (-1, 7), (7, 7)]
