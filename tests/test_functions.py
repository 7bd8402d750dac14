from pyspark.sql import functions as F

from quanta.functions.scalar import cyclical_encode, dynamic_price, map_values, risk_category, risk_score
from quanta.functions.text import classify_keywords, classify_regex, clean_tokens, extract_keywords, recency_bucket


def test_role_rules_first_match_wins(spark):
    df = spark.createDataFrame([("Senior Data Analyst",), ("ML Engineer",), ("Research Scientist",),
                                ("Software Engineer",), ("Data Engineer",), ("Barista",), (None,)], "t string")
    got = [r[0] for r in df.select(classify_keywords(F.col("t"))).collect()]
    assert got == ["Data Analyst", "Machine Learning", "Data Scientist", "Software Developer", "Data Engineer",
                   "Rest", "Rest"]


def test_degree_rules_whole_words(spark):
    df = spark.createDataFrame([("A Bachelor's degree",), ("masters only",), ("Master or PhD",), ("PhD wanted",),
                                ("undergraduate",), (None,)], "d string")
    got = [r[0] for r in df.select(classify_regex(F.col("d"))).collect()]
    assert got == ["Bachelor", "Not mentioned", "Master", "Phd", "Bachelor", "Not mentioned"]


def test_skills_are_substrings_in_vocabulary_order(spark):
    df = spark.createDataFrame([("Docker, Python and NoSQL",), (None,), ("nothing",)], "d string")
    got = [r[0] for r in df.select(extract_keywords(F.col("d"))).collect()]
    assert got == [["sql", "python", "nosql", "docker"], [], []]


def test_recency_buckets(spark):
    df = spark.createDataFrame([("New",), ("6 days ago",), ("1 week ago",), ("4 weeks ago",), ("1 month ago",),
                                (None,)], "d string")
    got = [r[0] for r in df.select(recency_bucket(F.col("d"))).collect()]
    assert got == ["last week", "last week", "last week", "last month", "later", "later"]


def test_clean_tokens(spark):
    df = spark.createDataFrame([("Nutty, a bit OFF-flavour and  2x cocoa",)], "t string")
    assert df.select(clean_tokens(F.col("t"))).first()[0] == ["nutty", "bit", "flavour", "2x", "cocoa"]


def test_map_values_is_simultaneous(spark):
    df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "v string")
    got = [r[0] for r in df.select(map_values(F.col("v"), {"a": "b", "b": "c"})).collect()]
    assert got == ["b", "c", "c", None]


def test_risk_score_and_bands(spark):
    df = spark.createDataFrame([(0.2, 4.0), (0.9, 3.0), (None, 1.0), (2.0, 4.0)], "f double, s double")
    rows = df.select(risk_score(F.col("f"), F.col("s"), 4).alias("r")).select(
        "r", risk_category(F.col("r")).alias("c")).collect()
    assert [round(r.r, 6) if r.r is not None else None for r in rows] == [0.6, 0.825, None, 1.0]
    assert [r.c for r in rows] == ["Medium Risk", "High Risk", "Unknown", "High Risk"]


def test_cyclical_encoding_unknown_codes(spark):
    df = spark.createDataFrame([(0,), (6,), (99,), (None,)], "h long")
    got = [r[0] for r in df.select(cyclical_encode(F.col("h"), 24, (99,))).collect()]
    assert abs(got[0] - 1.0) < 1e-12 and abs(got[1]) < 1e-12 and got[2] is None and got[3] is None


def test_dynamic_price_caps_at_full(spark):
    df = spark.createDataFrame([(0,), (250,), (900,)], "c long")
    rate, price = dynamic_price(F.col("c"))
    assert [tuple(r) for r in df.select(rate, price).collect()] == [(0.0, 2.0), (50.0, 12.0), (100.0, 22.0)]


def test_cosine_transformer_saves_and_loads(spark, tmp_path):
    from quanta.operators.features import CosineTransformer
    stage = CosineTransformer(["h"], [24], [99])
    stage.write().save(str(tmp_path / "cos"))
    loaded = CosineTransformer.load(str(tmp_path / "cos"))
    df = spark.createDataFrame([(6,), (99,)], "h long")
    got = [r.h_cos for r in loaded.transform(df).collect()]
    assert abs(got[0]) < 1e-12 and got[1] is None
