import random

from quanta.llm.toxicity import BIAS, ToxicityModel, judge, score_toxicity, train_toxicity

SCHEMA = "doc_id long, text string, score string"


def test_learns_sentences_from_document_labels(spark):
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in ("ba", "ke", "mi", "lo", "su") for b in ("ran", "tel", "vor", "nis", "pud", "gam")]
    bad = ["zwarg", "flemish-not", "krutz"]                     # made-up insults for the test
    docs, labels = [], []
    for i in range(1200):
        lines = [" ".join(rng.choice(vocabulary) for _ in range(8)) for _ in range(rng.randrange(1, 12))]
        if toxic := i % 6 == 0:
            at = rng.randrange(len(lines))
            lines[at] += " " + rng.choice(["zwarg", "krutz"])
        docs.append((i, ". ".join(lines), "x"))
        labels.append((i, int(toxic)))
    docs += [(5000, None, None), (5001, "", None), (5002, "...", None), (5003, "kind words. " * 3000, None), docs[0]]
    table = spark.createDataFrame(docs, SCHEMA)
    known = spark.createDataFrame([x for x in labels if x[0] % 5] + [(7, None), (None, 1)], "doc_id long, toxic int")
    got = score_toxicity(table, train_toxicity(table, known)).collect()
    assert len(got) == len(docs)
    truth = dict(labels)
    held_out = [r for r in got if r["doc_id"] in truth and r["doc_id"] % 5 == 0]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held_out) >= 0.98 * len(held_out)
    for r in got:
        assert 0 <= r["score"] <= 1
        if r["doc_id"] >= 5000:
            assert r["predicted"] == 0
        elif r["predicted"] and truth[r["doc_id"]]:
            assert "zwarg" in r["worst_sentence"] or "krutz" in r["worst_sentence"]


def test_sentences_combine_by_noisy_or():
    model = ToxicityModel({"x": -BIAS, "y": -BIAS - 1}, BIAS)
    half, third = 0.5, 1 / (1 + 2.718281828459045)
    assert abs(judge("X. x! y", model)[0] - (1 - (1 - half) ** 2 * (1 - third))) < 1e-9


def test_long_clean_text_stays_clean():
    model = ToxicityModel({"x": -BIAS + 3, "mild": 0.5}, BIAS)
    kind, mild = (judge(f"{word} words\n" * 100_000, model)[0] for word in ("kind", "mild"))
    assert judge("", model)[0] == 0 < kind < mild < 0.001      # told apart, but no closer to toxic than one such line
    assert kind == judge("kind words", model)[0] and mild == judge("mild words", model)[0]
    assert judge("kind words\n" * 100_000 + "x", model)[0] > 0.9


def test_lists_every_toxic_sentence(spark):
    model = ToxicityModel({"x": -BIAS + 3, "y": -BIAS + 1, "z": -BIAS - 1}, BIAS)
    docs = spark.createDataFrame([(1, "An x. Fine. Some y! A z", None), (2, "Fine.", None)], SCHEMA)
    first, second = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [(s["sentence"], round(s["score"], 2)) for s in first["toxic_sentences"]] == [("an x", 0.95), ("some y", 0.73)]
    assert second["toxic_sentences"] is None


def test_no_labels_or_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(empty, model).count() == 0
    assert score_toxicity(spark.createDataFrame([(1, "fine", None)], SCHEMA), model).first()["predicted"] == 0
