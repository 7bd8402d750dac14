import numpy as np
from pyspark.sql import functions as F

from quanta.operators.cluster import assign_segments, kmeans_fit
from quanta.operators.features import fit_yeo_johnson, undersample, yeo_johnson_scores
from quanta.operators.recipe import RecipeModel, fit_recipe, load_recipe, save_named


def test_kmeans_laws(spark):
    rng = np.random.default_rng(0)
    pts = np.concatenate([rng.normal(c, 1.0, size=(60, 2)) for c in [(0, 0), (10, 10), (0, 10)]])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, a double, b double")
    cost, centers = kmeans_fit(df, ["a", "b"], 3, restarts=3)
    seg = assign_segments(df, ["a", "b"], centers).toPandas()
    for s, c in enumerate(centers, start=1):
        members = seg[seg.segment == s]
        assert np.allclose(members[["a", "b"]].mean().to_numpy(), c, atol=1e-6)
    wcss = sum(((seg[["a", "b"]].to_numpy() - np.array(centers)[seg.segment - 1]) ** 2).sum(axis=1))
    assert abs(wcss - cost) < 1e-6 * max(1.0, cost)


def test_undersample_keeps_exact_counts(spark):
    df = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], "id long, label int")
    out = undersample(df, "label", ["id"], 0.8, seed=1)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts == {1: 200, 0: 250}
    assert out.select("id").distinct().count() == 450


def test_yeo_johnson_of_constant_columns(spark):
    df = spark.createDataFrame([(2.0, None, float(i * i)) for i in range(20)], "same double, none double, x double")
    got = {r["column_name"]: (r["lambda"], r["score"]) for r in fit_yeo_johnson(df, ["same", "none", "x"]).collect()}
    assert got["same"] == got["none"] == (1.0, None) and got["x"][0] < 1
    assert fit_yeo_johnson(df, ["same"]).collect() == [("same", 1.0, None)]


def test_yeo_johnson_grid_matches_numpy(spark):
    x = np.random.default_rng(5).lognormal(1, 0.7, 400) - 1.5
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    got = fit_yeo_johnson(df, ["x"]).first()

    def score(lam):
        pos = x >= 0
        t = np.empty_like(x)
        t[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
        t[~pos] = -np.log1p(-x[~pos]) if abs(lam - 2) < 1e-12 else -((1 - x[~pos]) ** (2 - lam) - 1) / (2 - lam)
        return -len(x) / 2 * np.log(t.var()) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))
    grid = [round(-3 + 0.01 * i, 10) for i in range(601)]
    best = max(grid, key=lambda lam: (score(lam), -lam))
    assert abs(got["lambda"] - best) < 1e-9


def test_yeo_johnson_makes_no_row_per_value_and_lambda(spark):
    plan = yeo_johnson_scores(spark.range(10).selectExpr("double(id) AS x"), ["x"], [0.0, 1.0])._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan


def test_recipe_replays_saved_statistics(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "a", 3.0), (4, None, 100.0)],
                               "id long, g string, v double")
    recipe = fit_recipe(df, [{"kind": "impute", "column": "v", "strategy": "median"},
                             {"kind": "label_codes", "column": "g", "output": "g_code"}])
    save_named(spark, recipe, str(tmp_path), "r")
    loaded = load_recipe(spark, str(tmp_path), "r")
    once = sorted(loaded.transform(df).collect())
    assert once == sorted(loaded.transform(df).collect())
    assert [r.v for r in once] == [1.0, 3.0, 3.0, 100.0]
    subset = loaded.transform(df.where(F.col("id") == 2).withColumn("g", F.lit("zzz"))).first()
    assert subset.v == 3.0 and subset.g_code == -1
    assert isinstance(loaded, RecipeModel)


def test_auto_train_algorithms(spark):
    from quanta.plans.severity import auto_train
    rng = np.random.default_rng(1)
    rows = []
    for i in range(300):
        x = float(rng.normal())
        cls = 0 if x < -0.5 else (1 if x < 0.5 else 2)
        rows.append((i, x, "a" if i % 2 else None, cls, 3.0 * x + float(rng.normal(0, 0.1))))
    df = spark.createDataFrame(rows, "case_id long, x double, t string, severity long, y double")
    for algorithm in ["boosted_trees", "logistic_regression", "decision_tree"]:
        model, is_cls = auto_train(df.drop("y"), "severity", trees=5, depth=3, algorithm=algorithm)
        pred = model.transform(df.withColumn("_target_text", F.col("severity").cast("string")))
        acc = pred.where(F.col("predicted_text").cast("long") == F.col("severity")).count() / 300
        assert is_cls and acc > 0.8, algorithm
    model, is_cls = auto_train(df.drop("severity"), "y", algorithm="linear_regression")
    err = model.transform(df).select(F.avg(F.abs(F.col("prediction") - F.col("y")))).first()[0]
    assert not is_cls and err < 0.2
