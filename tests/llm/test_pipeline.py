import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: 1 in 6 insults, 300 to 304 are copies, 310 holds a benchmark item; some are null or empty."""
    rng = random.Random(15)
    vocabulary = ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randrange(3, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = {i: prose(60) + (". you zwarg" if i % 6 == 0 else "") for i in range(300)}
    item, copied = prose(40), prose(80)
    texts |= {i: copied for i in range(300, 305)} | {310: f"{prose(30)} {item} {prose(30)}", 320: None, 321: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_is_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = lambda rows: {r["doc_id"] for r in rows.select("doc_id").collect()}
    clean = corpus_pipeline.drop_toxic(spark, docs, corpus)
    assert kept(docs) - kept(clean) == set(range(0, 300, 6)) and clean.columns == docs.columns
    single = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert kept(docs) - kept(single) == {301, 302, 303, 304, 321} and single.columns == docs.columns
    pure = corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus)
    assert kept(docs) - kept(pure) == {310} and pure.columns == docs.columns
    blocks = corpus_pipeline.mix_to_weights(spark, docs, corpus)
    assert blocks.count() > 100 and blocks.where("text = ''").count() == 0
    shards = corpus_pipeline.assign_shards(spark, blocks, corpus)
    assert shards.count() == blocks.count() and {r["shard"] for r in shards.select("shard").distinct().collect()} == set(range(8))


def test_stages_take_empty_tables(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        assert docs.count() == 0
