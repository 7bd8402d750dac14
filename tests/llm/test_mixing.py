import random
from collections import defaultdict

from quanta.llm.mixing import PRIMES, drawn_blocks, mix_blocks, mix_sources, permuted
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights, share, most):
    """Share out by weight, cap, and share the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, total = {}, share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in fixed]
        per = (total - sum(fixed.values())) / (sum(weight[s] for s in rest) or 1)
        above = [s for s in rest if per * weight[s] > most * sizes[s]]
        if not above:
            return fixed | {s: per * weight[s] for s in rest}
        fixed |= {s: most * sizes[s] for s in above}


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randrange(300), rng.choice(["a", "b", "b", "b", "b", "c", "d", "", None]), "x")
            for i in range(2500)]
    rows += [(9000, None, "a", None), (9001, " \n", "only blanks", None), (9002, "w " * 20000, "b", None), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs, block_words=32).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r for r in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        source = texts[r["doc_id"]][2]
        assert r["size"] == len((texts[r["doc_id"]][1] or "").split())
        assert 0 <= r["taken"] <= 2 * r["size"]
        size[source] += r["size"]
        taken[source] += r["taken"]
        target[source] = r["target"]
    expected = plain_targets(size, (3, 1, 2), 1.5, 2)
    for source, words in expected.items():
        assert abs(target[source] - words) < 1e-6 * max(1, words)
        assert abs(taken[source] - words) <= 64
    again = mix_sources(docs.repartition(3), block_words=32).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_blocks_hold_the_words_of_their_documents(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(rng.randrange(90))), rng.choice(["a", "b", None]), None) for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, "a", None)], SCHEMA)
    text, source, taken = {r[0]: r[1].split() for r in rows}, {r[0]: r[2] for r in rows}, defaultdict(int)
    blocks = mix_blocks(docs, block_words=32, shards=4).collect()
    assert len({(b["source"], b["slot"]) for b in blocks}) == len(blocks) and {b["shard"] for b in blocks} == set(range(4))
    for b in blocks:
        held = []
        for s in b["spans"]:
            assert source[s["doc_id"]] == b["source"]
            held += (part := text[s["doc_id"]][s["first"]:s["first"] + s["words"]])
            assert s["text"].split() == part and len(part) == s["words"]
            taken[s["doc_id"]] += s["words"]
        assert b["text"] == " ".join(held) and len(held) <= 32
    assert sum(len(b["text"].split()) < 32 for b in blocks) <= 6        # only the last block of a source is short
    assert {r["doc_id"]: r["taken"] for r in mix_sources(docs, block_words=32, shards=4).collect() if r["taken"]} == taken


def test_slots_repeat_a_block_only_after_all_others(spark):
    sources = spark.createDataFrame([("=a", 1000, 1500.0, 10), ("=b", 0, 0.0, 0)],
                                    "source_key string, source_size long, target double, n_blocks long")
    blocks = [r["block"] for r in drawn_blocks(sources, 4, 1).collect()]
    assert len(blocks) == 15 and set(blocks) == set(range(10))


def test_permutation_reaches_every_index(spark):
    for n in (1, 2, 97, 1000):
        rows = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), F.lit(3)).alias("x")).collect()
        assert sorted(r["x"] for r in rows) == list(range(n))
    assert len(set(PRIMES)) == 3 and all(p % d for p in PRIMES for d in range(2, 1001))


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
