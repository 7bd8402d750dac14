import zlib
from collections import defaultdict

from quanta.llm.sharding import longest_first, shard_plan, with_shard

SCHEMA = "doc_id long, text string, shard string, slot string"


def test_longest_first_places_on_the_least_loaded():
    assert longest_first({"a": 7, "b": 5, "c": 4, "d": 3, "e": 1}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}
    assert longest_first({}, 3) == {}


def test_plan_balances_bytes_and_keeps_equal_texts_together(spark):
    rows = [(i, f"text {i} " + "é" * (i % 97), None, "x") for i in range(3000)]
    rows += [(5000 + i, "a copied text " * 3, None, None) for i in range(400)]
    rows += [(9001, None, None, None), (9002, "", None, None), (9003, "long " * 2000, None, None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = shard_plan(docs, shards=4).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    load, slots, together = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        together[data].add(r["shard"])
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and len(slots) == 4
    assert all(len(x) == 1 for x in together.values())
    kept = with_shard(docs, shards=4)
    assert sorted(kept.columns) == sorted(docs.columns) and kept.count() == len(rows)


def test_empty_table(spark):
    assert shard_plan(spark.createDataFrame([], SCHEMA)).count() == 0
