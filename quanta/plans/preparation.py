"""Table preparation: replayable recipes, named dataset versions, profile-prepare-export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.profile import profile_columns
from ..operators.recipe import fit_recipe, load_recipe, save_named
from ..session import job_dir
from ..sources.csv import write_csv
from ..sources.snapshot import SnapshotStore
from ..sources.tables import read_table
from .clicks import VALUE_MAPPINGS
from .risk import distinct_crashes

# The impressions recipe: each step is fitted on the previous step's output.
IMPRESSIONS_RECIPE = [
    {"kind": "map_values", "column": "gender", "mapping": VALUE_MAPPINGS["gender"]},
    {"kind": "map_values", "column": "kind_pay", "mapping": VALUE_MAPPINGS["kind_pay"]},
    {"kind": "impute", "column": "money", "strategy": "median"},
    {"kind": "cap", "column": "delay_time", "factor": 1.5},
    {"kind": "label_codes", "column": "industry", "output": "industry_code"},
]


def recipe_replay(spark: SparkSession, data_dir: str, name: str = "impressions_recipe") -> DataFrame:
    """Fit the impressions recipe, save it by name, reload it and replay it on the rows."""
    df = read_table(spark, data_dir, "impressions")
    recipe = fit_recipe(df, IMPRESSIONS_RECIPE)
    root = job_dir(spark, "recipes")
    save_named(spark, recipe, root, name)
    replayed = load_recipe(spark, root, name).transform(df)
    return replayed.select("impression_id", "gender", "kind_pay", "money", "delay_time", "industry_code")


RECIPE_REPLAY_SQL = """
WITH m AS (SELECT impression_id,
                  CASE gender WHEN 'unkonwn' THEN 'unknown' WHEN '' THEN 'unknown' ELSE gender END AS gender,
                  CASE kind_pay WHEN 'Wallet' THEN 'wallet' WHEN 'CARD ' THEN 'card' ELSE kind_pay END AS kind_pay,
                  money, delay_time, industry FROM impressions),
s AS (SELECT quantile_cont(money, 0.5) AS med FROM m),
q AS (SELECT quantile_cont(delay_time, 0.25) AS q1, quantile_cont(delay_time, 0.75) AS q3 FROM m),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q),
c AS (SELECT industry, CAST(row_number() OVER (ORDER BY industry COLLATE C) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT industry FROM m WHERE industry IS NOT NULL))
SELECT impression_id, gender, kind_pay, coalesce(money, s.med) AS money,
       CASE WHEN delay_time IS NOT NULL THEN least(greatest(delay_time, f.lo), f.hi) END AS delay_time,
       c.code AS industry_code
FROM m CROSS JOIN s CROSS JOIN f LEFT JOIN c ON m.industry = c.industry
"""


# Fitted on past crashes and replayed on later deliveries.
CRASH_RECIPE = [
    {"kind": "drop_missing", "column": "weather"},
    {"kind": "impute", "column": "total_per_scaled", "strategy": "mean"},
    {"kind": "minmax_scale", "column": "total_per_scaled"},
    {"kind": "minmax_scale", "column": "ve_total", "suffix": "_scaled"},
    {"kind": "label_codes", "column": "weather", "output": "weather_code"},
]


def crash_recipe_new_rows(spark: SparkSession, data_dir: str, last_past_month: int = 9,
                          name: str = "crash_recipe") -> DataFrame:
    """Prepare new crashes by a recipe that was fitted on the past ones, saved and reloaded.

    New values don't change the recipe: numbers beyond the past range scale
    to below 0 or above 1, and unknown weather has code -1.
    """
    rows = distinct_crashes(spark, data_dir).withColumn("total_per_scaled", F.col("total_per").cast("double"))
    root = job_dir(spark, "recipes")
    save_named(spark, fit_recipe(rows.where(F.col("month").between(1, last_past_month)), CRASH_RECIPE), root, name)
    new = rows.where(F.col("month").between(last_past_month + 1, 12))
    return load_recipe(spark, root, name).transform(new).select("case_id", "total_per_scaled", "ve_total_scaled", "weather_code")


CRASH_RECIPE_NEW_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes WHERE weather IS NOT NULL), past AS (SELECT * FROM d WHERE month BETWEEN 1 AND 9),
m AS (SELECT avg(total_per) AS mean FROM past),
s AS (SELECT min(coalesce(total_per, mean)) AS p0, max(coalesce(total_per, mean)) AS p1, min(ve_total) AS v0, max(ve_total) AS v1
      FROM past, m),
c AS (SELECT weather, CAST(row_number() OVER (ORDER BY weather COLLATE C) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT weather FROM past))
SELECT case_id, CASE WHEN p1 = p0 THEN 0.0 ELSE (coalesce(total_per, mean) - p0) / (p1 - p0) END AS total_per_scaled,
       CASE WHEN ve_total IS NULL THEN NULL WHEN v1 = v0 THEN 0.0 ELSE (ve_total - v0) / (v1 - v0) END AS ve_total_scaled,
       coalesce(code, -1) AS weather_code
FROM d CROSS JOIN m CROSS JOIN s LEFT JOIN c ON d.weather = c.weather WHERE month BETWEEN 10 AND 12
"""


def dataset_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save, derive, drop and restore named versions of impressions; list what remains."""
    store = SnapshotStore(spark, job_dir(spark, "snapshots"))
    store.save(read_table(spark, data_dir, "impressions"), "original")
    store.save(store.restore("original").dropDuplicates(), "dedup")
    store.save(store.restore("dedup").where(F.col("money").isNotNull()), "no_missing_money")
    store.drop("dedup")
    store.restore("no_missing_money")
    return store.listing()


DATASET_SNAPSHOT_SQL = """
SELECT 'no_missing_money' AS version, count(*) AS rows FROM (SELECT DISTINCT * FROM impressions) WHERE money IS NOT NULL
UNION ALL SELECT 'original', count(*) FROM impressions
"""

# Steps a user might choose for each table in the preparation flow.
PREPARATION_STEPS = {"impressions": [
    {"kind": "map_values", "column": "gender", "mapping": VALUE_MAPPINGS["gender"]},
    {"kind": "map_values", "column": "kind_pay", "mapping": VALUE_MAPPINGS["kind_pay"]},
    {"kind": "impute", "column": "money", "strategy": "median"},
    {"kind": "impute", "column": "delay_time", "strategy": "mean"},
    {"kind": "impute", "column": "kind_card", "strategy": "mode"},
    {"kind": "cap", "column": "money", "factor": 1.5},
    {"kind": "label_codes", "column": "industry", "output": "industry_code"},
    {"kind": "one_hot", "column": "network"},
    {"kind": "standard_scale", "column": "delay_time", "suffix": "_scaled"},
    {"kind": "drop_duplicates"},
], "crashes": [
    {"kind": "drop_duplicates"},
    {"kind": "drop_missing", "column": "weather"},
    {"kind": "impute", "column": "total_per", "strategy": "median"},
    {"kind": "cap", "column": "ve_total", "factor": 1.5},
    {"kind": "label_codes", "column": "road_type", "output": "road_type_code"},
], "shoppers": [
    {"kind": "impute", "column": "gender", "strategy": "constant", "value": "unknown"},
    {"kind": "label_codes", "column": "gender", "output": "gender_code"},
    {"kind": "minmax_scale", "column": "annual_income_k", "suffix": "_scaled"},
    {"kind": "standard_scale", "column": "spending_score", "suffix": "_scaled"},
]}


def prepare_table(df: DataFrame, steps, export_path: str, recipe_root: str, name: str):
    """Profile, fit and log the chosen steps as a recipe, export the result as CSV, profile again.

    Returns (before profile, prepared rows, after profile).
    """
    before = profile_columns(df)
    recipe = fit_recipe(df, steps)
    save_named(df.sparkSession, recipe, recipe_root, name)
    prepared = recipe.transform(df)
    write_csv(prepared, export_path)
    return before, prepared, profile_columns(prepared)


def table_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preparation flow on impressions, crashes and shoppers: every column's profile before and after it.

    The prepared rows of each table are exported as CSV, beside the recipe that made them.
    """
    base, profiles = job_dir(spark, "table_preparation"), []
    for name, steps in PREPARATION_STEPS.items():
        before, _, after = prepare_table(read_table(spark, data_dir, name), steps, f"{base}/{name}", f"{base}/recipes", name)
        profiles += [df.select(F.lit(name).alias("table_name"), F.lit(moment).alias("moment"), "*")
                     for moment, df in (("before", before), ("after", after))]
    return reduce(DataFrame.unionByName, profiles)
