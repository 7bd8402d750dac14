"""Crash severity: automatic-task model training, saved-model scoring, dimension suggestions.

Preparation and model form one PipelineModel, fitted on the training split
and saved as a new version; scoring loads the newest version and never
refits.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression, OneVsRest
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.features import hash_fraction
from ..operators.forest import ForestClassifier
from ..operators.models import classification_report
from ..operators.recipe import RecipeModel, data_name, fit_recipe, latest_path, save_named
from ..session import job_dir
from .risk import distinct_crashes

TARGET = "severity"
SPLIT_SEED = 42
TEST_FRACTION = 0.2


def feature_columns(df: DataFrame, target: str = TARGET, exclude=("case_id",)):
    """(numeric, text) feature columns: every column except the target and ids."""
    numeric, text = [], []
    for f in df.schema.fields:
        if f.name == target or f.name in exclude:
            continue
        (numeric if isinstance(f.dataType, T.NumericType) else text).append(f.name)
    return numeric, text


def is_classification(df: DataFrame, target: str) -> bool:
    """Text targets and targets with fewer than 10 distinct values are classification tasks."""
    if not isinstance(df.schema[target].dataType, T.NumericType):
        return True
    return df.agg(F.count_distinct(target)).first()[0] < 10


def _classifier(algorithm: str, classes: int, trees: int, depth: int, key: str | None):
    common = {"labelCol": "label", "featuresCol": "features"}
    if algorithm == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=1e-3, **common)
    if algorithm == "decision_tree":
        return DecisionTreeClassifier(maxDepth=depth, seed=7, **common)
    if algorithm == "boosted_trees":
        gbt = GBTClassifier(maxIter=trees, maxDepth=min(depth, 5), seed=7, **common)
        return gbt if classes <= 2 else OneVsRest(classifier=gbt, **common)
    return ForestClassifier(trees, depth, seed=7, key=key)


def _regressor(algorithm: str, target: str, trees: int, depth: int):
    common = {"labelCol": target, "featuresCol": "features"}
    if algorithm == "linear_regression":
        return LinearRegression(solver="normal", **common)
    if algorithm == "decision_tree":
        return DecisionTreeRegressor(maxDepth=depth, seed=7, **common)
    if algorithm == "boosted_trees":
        return GBTRegressor(maxIter=trees, maxDepth=min(depth, 5), seed=7, **common)
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=7, **common)


def auto_train(train: DataFrame, target: str = TARGET, trees: int = 50, depth: int = 10,
               algorithm: str = "random_forest"):
    """Fit preparation and a model in one PipelineModel.

    ``algorithm`` is random_forest (default), decision_tree, boosted_trees
    (one-vs-rest for more than two classes), logistic_regression for
    classification or linear_regression for regression.

    Rows are first aligned to the training columns and their types.
    Numeric features: null -> train median, then standardised.  Text
    features: null -> 'missing', then one flag per training value (unseen
    values give all zeros).  Classification labels are indexed and decoded
    back to the original class values.
    """
    numeric, text = feature_columns(train, target)
    specs = [{"kind": "align", "columns": numeric + text}]
    specs += [{"kind": "impute", "column": c, "strategy": "median"} for c in numeric]
    specs += [{"kind": "standard_scale", "column": c, "suffix": ""} for c in numeric]
    recipe = fit_recipe(train, specs)
    fill_text = RecipeModel(_text_fill_steps(text))
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in text]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in text], outputCols=[f"{c}_vec" for c in text],
                            dropLast=True, handleInvalid="error")
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_vec" for c in text], outputCol="features")
    if is_classification(train, target):
        label = StringIndexer(inputCol="_target_text", outputCol="label", stringOrderType="alphabetAsc")
        classes = train.select(target).distinct().count()
        model = _classifier(algorithm, classes, trees, depth, "case_id" if "case_id" in train.columns else None)
        stages = [recipe, fill_text, *indexers, encoder, assembler, label, model]
        data = train.withColumn("_target_text", F.col(target).cast("string"))
        fitted = Pipeline(stages=stages).fit(data)
        decode = IndexToString(inputCol="prediction", outputCol="predicted_text",
                               labels=next(st for st in fitted.stages
                                           if getattr(st, "getOutputCol", None) and st.getOutputCol() == "label").labels)
        return PipelineModel(stages=fitted.stages + [decode]), True
    model = _regressor(algorithm, target, trees, depth)
    fitted = Pipeline(stages=[recipe, fill_text, *indexers, encoder, assembler, model]).fit(train)
    return fitted, False


def _text_fill_steps(text):
    return json.dumps([{"kind": "impute", "column": c, "strategy": "constant", "value": "missing"} for c in text])


MODEL_NAME = "crash_severity"


def _model_root(spark: SparkSession) -> str:
    return job_dir(spark, "models", fresh=False)


def saved_severity_model(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """The newest severity model that was trained on the tables of ``data_dir``."""
    path = latest_path(spark, _model_root(spark), data_name(MODEL_NAME, data_dir))
    return PipelineModel.load(path) if path else None


def crash_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the severity classifier on an 80/20 split and report hold-out metrics; save the model."""
    crashes = distinct_crashes(spark, data_dir)
    u = hash_fraction(["case_id"], SPLIT_SEED)
    train, test = crashes.where(u >= TEST_FRACTION), crashes.where(u < TEST_FRACTION)
    model, _ = auto_train(train)
    save_named(spark, model, _model_root(spark), data_name(MODEL_NAME, data_dir))
    pred = model.transform(test.withColumn("_target_text", F.col(TARGET).cast("string")))
    return classification_report(pred.select(F.col(TARGET).alias("y"), F.col("predicted_text").cast("bigint").alias("p")),
                                 "y", "p")


def score_severity(model: PipelineModel, crashes: DataFrame) -> DataFrame:
    """Predicted severity of each row; the model brings the rows into the form that it was trained on."""
    return model.transform(crashes).select("case_id", F.col("predicted_text").cast("bigint").alias("predicted_severity"))


def crash_severity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted severity of every distinct crash from the newest model that :func:`crash_severity_model` saved."""
    model = saved_severity_model(spark, data_dir)
    if model is None:
        raise FileNotFoundError(f"no severity model was saved for {data_dir}; run crash_severity_model first")
    return score_severity(model, distinct_crashes(spark, data_dir))


def crash_dimension_suggest(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The five crash columns most important to a severity forest, as grouping dimensions.

    Text columns become codes with null as its own code; numeric nulls
    become -1, a code outside the data.
    """
    crashes = distinct_crashes(spark, data_dir)
    numeric, text = feature_columns(crashes)
    filled = crashes.fillna(-1, subset=numeric)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_code", handleInvalid="keep") for c in text]
    assembler = VectorAssembler(inputCols=numeric + [f"{c}_code" for c in text], outputCol="features")
    data = filled.withColumn("label", F.col(TARGET).cast("double"))
    coded = Pipeline(stages=[*indexers, assembler]).fit(data)
    most_values = max(len(indexer.labels) for indexer in coded.stages[:-1]) + 1
    forest = ForestClassifier(trees=50, depth=8, seed=7, key="case_id", bins=min(255, max(128, most_values)))
    imp = forest.fit(coded.transform(data)).importances
    names = numeric + text
    ranked = sorted(zip(names, imp), key=lambda x: (-x[1], x[0]))[:top]
    rows = [(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def persons_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of persons involved on vehicles and pedestrians (normal equations, one pass)."""
    crashes = distinct_crashes(spark, data_dir,
                               F.col("total_per").isNotNull() & F.col("ve_total").isNotNull() & F.col("peds").isNotNull())
    data = VectorAssembler(inputCols=["ve_total", "peds"], outputCol="features").transform(
        crashes.select(F.col("total_per").cast("double").alias("y"), F.col("ve_total").cast("double"),
                       F.col("peds").cast("double")))
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0,
                             standardization=False, fitIntercept=True).fit(data)
    coef = model.coefficients.toArray()
    summary = model.summary
    return spark.createDataFrame([(float(model.intercept), float(coef[0]), float(coef[1]), int(summary.numInstances),
                                   float(summary.rootMeanSquaredError))],
                                 "intercept double, b_vehicles double, b_peds double, rows bigint, rmse double")


PERSONS_LINEAR_FIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes WHERE total_per IS NOT NULL AND ve_total IS NOT NULL AND peds IS NOT NULL),
m AS (SELECT avg(total_per) AS my, avg(ve_total) AS m1, avg(peds) AS m2,
             covar_pop(ve_total, ve_total) AS s11, covar_pop(peds, peds) AS s22, covar_pop(ve_total, peds) AS s12,
             covar_pop(ve_total, total_per) AS s1y, covar_pop(peds, total_per) AS s2y, count(*) AS n FROM d),
b AS (SELECT (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS bv, (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS bp,
             my, m1, m2, n FROM m),
c AS (SELECT my - bv * m1 - bp * m2 AS intercept, bv, bp, n FROM b)
SELECT intercept, bv AS b_vehicles, bp AS b_peds, n AS rows,
       sqrt((SELECT avg(pow(total_per - (intercept + bv * ve_total + bp * peds), 2)) FROM d)) AS rmse FROM c
"""
