import math
import random

import pytest

from quanta.llm import contamination
from quanta.llm.contamination import common_length, find_leaks, places

DOCS, ITEMS = "doc_id long, text string, words string", "item_id long, text string"


def plain_common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_length_matches_table():
    rng = random.Random(9)
    for _ in range(300):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 30))] for _ in range(2))
        assert common_length(places(a), len(a), b) == plain_common_length(a, b)


def test_finds_copies_and_paraphrases(spark):
    rng = random.Random(10)
    vocabulary = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(3000)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: prose(rng.randrange(15, 70)) for i in range(30)}
    docs, truth = [], set()
    for i in range(600):
        words = prose(rng.randrange(0, 400))
        if i % 4 == 0:
            item = rng.randrange(30)
            leak = list(items[item])
            if i % 8 == 0:                              # reworded: some words replaced, one added
                for k in range(0, len(leak) - 8, 7):
                    leak[k] = "other"
                leak.insert(5, "added")
            at = rng.randrange(len(words) + 1)
            words[at:at] = [w.upper() for w in leak]
            truth.add((i, item))
        elif i % 4 == 1:                                # a few first words alone is no leak
            words += items[rng.randrange(30)][:5]
        docs.append((i, " ".join(words), "x"))
    docs += [(9000, None, None), (9001, "", None), docs[0]]
    listed = [(i, " ".join(w)) for i, w in items.items()] + [(100, None), (101, " .")]
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(listed, ITEMS)).collect()
    pairs = {(r["doc_id"], r["item_id"]) for r in got}
    assert pairs <= truth and len(pairs) >= 0.97 * len(truth)
    assert len(got) == len(pairs) + ((0, next(b for a, b in truth if a == 0)) in pairs)     # a repeated row counts again


def test_finds_items_that_much_of_the_corpus_holds(spark):
    rng = random.Random(12)
    vocabulary = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = spark.createDataFrame([(i, prose(40)) for i in range(5)], ITEMS)
    leaks = [r["text"] for r in items.orderBy("item_id").collect()]
    copied = f"{prose(70)} {leaks[0]} {prose(80)}"
    docs = [(i, copied if i % 3 == 0 else prose(150), None) for i in range(600)]
    docs[1] = (1, f"{prose(50)} {leaks[1]}", None)
    pairs = lambda rows: {(r["doc_id"], r["item_id"]) for r in find_leaks(spark.createDataFrame(rows, DOCS), items).collect()}
    assert pairs(docs) == {(i, 0) for i in range(0, 600, 3)} | {(1, 1)}
    assert pairs([(1, leaks[2], None), (2, prose(20), None), (3, f"{prose(9)} {leaks[3]}", None)]) == {(1, 2), (3, 3)}
    assert pairs([(i, leaks[4], None) for i in range(3)]) == {(i, 4) for i in range(3)}


def test_finds_reworded_items_wherever_they_stand(spark):
    items = {i: [f"w{i}x{k}" for k in range(n)] for i, n in enumerate((34, 40, 48, 56, 63, 64, 90))}
    docs, truth = [], set()
    for i, words in items.items():
        lost = int(0.3 * len(words) + 1e-6)
        for at in range(32):
            for side in (0, 1):                         # the words that are missing stand where most of a passage is
                first = (len(words) - 8 - lost) * side
                leak = [*words[:first], *["other"] * lost, *words[first + lost:]]
                docs.append((len(docs), " ".join(["filler"] * at + leak + ["filler"] * 50), None))
                truth.add((len(docs) - 1, i))
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], ITEMS))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == truth


def test_searches_many_items_in_parts(spark):
    texts = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(7)]
    docs = spark.createDataFrame([(i, f"before {t} after", None) for i, t in enumerate(texts)], DOCS)
    got = find_leaks(docs, spark.createDataFrame(list(enumerate(texts)), ITEMS), max_items=3)
    assert sorted((r["doc_id"], r["item_id"]) for r in got.collect()) == [(i, i) for i in range(7)]


def test_portions_change_nothing(spark, monkeypatch):
    rng = random.Random(13)
    prose = lambda n: " ".join(f"w{rng.randrange(900)}" for _ in range(n))
    items = [(i, prose(30)) for i in range(9)]
    rows = [(i, f"{prose(rng.randrange(300))} {items[i % 9][1] if i % 2 else ''} {prose(40)}", None) for i in range(60)] + [(99, "", None)]
    found = []
    for blocks, words in ((1, 1), (3, 100), (4096, 1 << 18)):
        for name, size in (("BLOCKS_AT_ONCE", blocks), ("WORDS_AT_ONCE", words)):
            monkeypatch.setattr(contamination, name, size)
        got = find_leaks(spark.createDataFrame(rows, DOCS).coalesce(2), spark.createDataFrame(items, ITEMS)).collect()
        found.append(sorted((r["doc_id"], r["item_id"], r["overlap"], r["answer_overlap"], pytest.approx(r["cosine"], abs=1e-4)) for r in got))
    assert found[0] == found[1] == found[2] and len(found[0]) == 30


def test_search_finds_what_a_comparison_of_all_pairs_finds(spark):
    """Items with up to a third of the words replaced, in texts made of the same words; nine in ten leaks must be found."""
    rng = random.Random(14)
    vocabulary = [f"v{k}" for k in range(400)]
    draw = lambda n: [vocabulary[min(int(rng.expovariate(0.02)), 399)] for _ in range(n)]
    items = {i: draw(rng.randrange(15, 60)) for i in range(40)}
    docs = {}
    for i in range(500):
        leak = [w if rng.random() < 0.8 else rng.choice(vocabulary) for w in items[rng.randrange(40)]]
        docs[i] = draw(rng.randrange(100)) + leak + draw(rng.randrange(100))
    truth = set()
    for i, words in docs.items():
        for j, item in items.items():
            windows = [words[max(0, at - len(item)):at + 64 + len(item)] for at in range(0, len(words), 32)]
            for near in windows:
                told = item[-8:]
                if (common_length(places(item), len(item), near) >= 0.7 * len(item)
                        and common_length(places(told), 8, near) >= 4):
                    truth.add((i, j))
    got = {(r["doc_id"], r["item_id"]) for r in find_leaks(
        spark.createDataFrame([(i, " ".join(w), None) for i, w in docs.items()], DOCS),
        spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], ITEMS)).collect()}
    assert got <= truth and len(got) >= 0.9 * len(truth) > 300


def test_weights_come_from_all_documents(spark):
    """With so few words the latent space is whole, and cosines are those of the weighted words."""
    words, n = [f"w{k}" for k in range(20)], 24_000
    lengths = [i % 24 % 20 + 1 for i in range(n)]       # each text has the item's first words
    weight = [math.log((n + 1) / (sum(length > k for length in lengths) + 1)) + 1 for k in range(20)]
    norm = lambda length: math.sqrt(sum(w * w for w in weight[:length]))
    docs = spark.createDataFrame([(i, " ".join(words[:length]), None) for i, length in enumerate(lengths)], DOCS)
    got = find_leaks(docs, spark.createDataFrame([(1, " ".join(words))], ITEMS)).where("doc_id < 24").collect()
    assert {r["doc_id"]: r["cosine"] for r in got} == {i: pytest.approx(norm(i + 1) / norm(20), abs=1e-5) for i in range(15, 20)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text", None)], DOCS)
    items = spark.createDataFrame([(1, "some item"), (2, "other item")], ITEMS)
    assert find_leaks(spark.createDataFrame([], DOCS), items).count() == 0
    assert find_leaks(docs, spark.createDataFrame([], ITEMS)).count() == 0
    assert find_leaks(docs, items, max_items=1).count() == 0
