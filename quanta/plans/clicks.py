"""Payment-app ad impressions: profiling, preparation steps and click summaries.

Rows equal in impression_id are delivered copies, so deduplication hashes
the id only.  One store holds about a tenth of all rows and users are
skewed: every per-key aggregate here is a partial (map-side) aggregation,
so a hot key costs one row per task in the shuffle, and AQE splits skewed
partitions in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import map_values as map_column
from ..operators.features import (fill_values, fit_yeo_johnson, impute_statistics, label_codes as code_table,
                                  one_hot_flags as flag_columns, standard_scale as scale_columns, undersample)
from ..operators.profile import profile_columns
from ..operators.relational import distinct_rows, global_index, iqr_fences, top_k, with_share
from ..sources.tables import SCHEMAS, read_table

TEXT_COLUMNS = ["kind_pay", "kind_card", "network", "industry", "gender"]
OUTLIER_COLUMNS = ["money", "delay_time", "n_views", "view_day_of_week"]
# Placeholder and variant spellings found in the raw impressions, and their replacements.
VALUE_MAPPINGS = {
    "gender": {"unkonwn": "unknown", "": "unknown"},
    "kind_pay": {"Wallet": "wallet", "CARD ": "card"},
}


def impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions")


def distinct_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_rows(impressions(spark, data_dir), ["impression_id"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null, null and zero counts of every impressions column, in one pass."""
    return profile_columns(impressions(spark, data_dir))


def _profile_sql() -> str:
    parts = []
    for i, spec in enumerate(SCHEMAS["impressions"].split(","), start=1):
        name, typ = spec.split()
        zeros = f"count(*) FILTER (WHERE {name} = 0)" if typ in ("bigint", "int", "double") else "CAST(NULL AS BIGINT)"
        parts.append(f"SELECT {i} AS ordinal, '{name}' AS column_name, '{typ}' AS data_type, count(*) AS rows, "
                     f"count({name}) AS non_null, count(*) - count({name}) AS nulls, {zeros} AS zeros, "
                     f"count(*) - count({name}) > 0 AS has_nulls FROM impressions")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows (all columns, nulls equal) and rows repeating an earlier one."""
    df = impressions(spark, data_dir)
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


DUPLICATE_ROW_COUNT_SQL = """
SELECT count(*) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM impressions)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM impressions)) AS duplicates FROM impressions
"""


def outlier_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns with values outside their 1.5 IQR fences, with exact quartiles."""
    df = impressions(spark, data_dir)
    fences = iqr_fences(df, OUTLIER_COLUMNS)
    counts = []
    for c in OUTLIER_COLUMNS:
        q1, q3, lo, hi = fences[c]
        x = F.col(c).cast("double")
        out = F.count_if((x < F.lit(lo)) | (x > F.lit(hi))) if lo is not None else F.lit(0).cast("bigint")
        counts.append(F.struct(F.lit(c).alias("column_name"), F.lit(q1).cast("double").alias("q1"),
                               F.lit(q3).cast("double").alias("q3"), F.lit(lo).cast("double").alias("lower_fence"),
                               F.lit(hi).cast("double").alias("upper_fence"), out.alias("outliers")))
    return (df.agg(F.array(*counts).alias("a")).select(F.inline("a"))
              .withColumn("has_outliers", F.col("outliers") > 0))


def _fence_cte(cols):
    rows = []
    for c in cols:
        rows.append(f"SELECT '{c}' AS column_name, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 "
                    f"FROM impressions WHERE {c} IS NOT NULL")
    return " UNION ALL ".join(rows)


def _outliers_sql(cols, with_flag=True):
    counts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} < f.lower_fence OR {c} > f.upper_fence) AS outliers "
        f"FROM impressions, f WHERE f.column_name = '{c}'" for c in cols)
    flag = ", outliers > 0 AS has_outliers" if with_flag else ""
    return f"""
WITH q AS ({_fence_cte(cols)}),
f AS (SELECT column_name, CAST(q1 AS DOUBLE) AS q1, CAST(q3 AS DOUBLE) AS q3, q1 - 1.5 * (q3 - q1) AS lower_fence,
             q3 + 1.5 * (q3 - q1) AS upper_fence FROM q),
o AS ({counts})
SELECT f.column_name, q1, q3, lower_fence, upper_fence, outliers{flag} FROM f JOIN o USING (column_name)
"""


OUTLIER_COLUMNS_SQL = _outliers_sql(OUTLIER_COLUMNS)


def impute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """money by median, delay_time by mean, kind_card by most frequent value."""
    df = impressions(spark, data_dir)
    stats = impute_statistics(df, {"money": "median", "delay_time": "mean", "kind_card": "mode"})
    return fill_values(df, stats).select("impression_id", "money", "delay_time", "kind_card")


IMPUTE_COLUMNS_SQL = """
WITH s AS (SELECT quantile_cont(money, 0.5) AS med, avg(delay_time) AS mean FROM impressions),
m AS (SELECT kind_card FROM impressions WHERE kind_card IS NOT NULL GROUP BY kind_card
      ORDER BY count(*) DESC, kind_card COLLATE C LIMIT 1)
SELECT impression_id, coalesce(money, s.med) AS money, coalesce(delay_time, s.mean) AS delay_time,
       coalesce(impressions.kind_card, (SELECT kind_card FROM m)) AS kind_card
FROM impressions, s
"""


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """money and delay_time clipped to their 1.5 IQR fences, originals kept beside them."""
    df = impressions(spark, data_dir)
    fences = iqr_fences(df, ["money", "delay_time"])
    capped = df
    for c in ["money", "delay_time"]:
        lo, hi = fences[c][2], fences[c][3]
        x = F.col(c).cast("double")
        capped = capped.withColumn(f"{c}_capped", F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
                                   if lo is not None else x)
        capped = capped.withColumn(f"{c}_capped", F.when(x.isNull(), F.lit(None).cast("double"))
                                   .otherwise(F.col(f"{c}_capped")))
    return capped.select("impression_id", "money", "money_capped", "delay_time", "delay_time_capped")


CAP_OUTLIERS_SQL = f"""
WITH q AS ({_fence_cte(["money", "delay_time"])}),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT impression_id, money, CASE WHEN money IS NOT NULL THEN least(greatest(money, fm.lo), fm.hi) END AS money_capped,
       delay_time, CASE WHEN delay_time IS NOT NULL THEN least(greatest(delay_time, fd.lo), fd.hi) END AS delay_time_capped
FROM impressions, f fm, f fd WHERE fm.column_name = 'money' AND fd.column_name = 'delay_time'
"""


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based codes in code-point order for each text column's distinct values."""
    return code_table(impressions(spark, data_dir), TEXT_COLUMNS)


LABEL_CODES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, value, CAST(row_number() OVER (ORDER BY value COLLATE C) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM impressions WHERE {c} IS NOT NULL)" for c in TEXT_COLUMNS)


def one_hot_flags(spark: SparkSession, data_dir: str, column: str = "network") -> DataFrame:
    """One 0/1 column per distinct value of ``column`` (none dropped); null gives all zeros.

    The value list is fitted first (a distinct over one column, bounded by
    its domain) and fixes the output schema before the projection runs.
    """
    df = impressions(spark, data_dir)
    values = [r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column).collect()]
    return flag_columns(df.select("impression_id", column), column, values)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """money and delay_time standardised with the population standard deviation."""
    df = impressions(spark, data_dir)
    return scale_columns(df, ["money", "delay_time"]).select("impression_id", "money_scaled", "delay_time_scaled")


STANDARD_SCALE_SQL = """
WITH s AS (SELECT avg(money) AS mm, stddev_pop(money) AS sm, avg(delay_time) AS md, stddev_pop(delay_time) AS sd
           FROM impressions)
SELECT impression_id,
       CASE WHEN money IS NULL THEN NULL WHEN sm = 0 THEN 0.0 ELSE (money - mm) / sm END AS money_scaled,
       CASE WHEN delay_time IS NULL THEN NULL WHEN sd = 0 THEN 0.0 ELSE (delay_time - md) / sd END AS delay_time_scaled
FROM impressions, s
"""


def yeo_johnson_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood Yeo-Johnson lambda on the grid -3.00..3.00 for money and delay time."""
    return fit_yeo_johnson(impressions(spark, data_dir), ["money", "delay_time"])


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder and variant values replaced, every mapping applied once to the original value."""
    df = impressions(spark, data_dir)
    return df.select("impression_id", *[map_column(F.col(c), m).alias(c) for c, m in VALUE_MAPPINGS.items()])


MAP_VALUES_SQL = """
SELECT impression_id,
       CASE gender WHEN 'unkonwn' THEN 'unknown' WHEN '' THEN 'unknown' ELSE gender END AS gender,
       CASE kind_pay WHEN 'Wallet' THEN 'wallet' WHEN 'CARD ' THEN 'card' ELSE kind_pay END AS kind_pay
FROM impressions
"""


def approx_money_quantiles(spark: SparkSession, data_dir: str,
                           probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate quantiles of money (rank error at most 1e-4 n) from one streaming sketch."""
    df = impressions(spark, data_dir)
    q = F.percentile_approx("money", F.array(*[F.lit(p) for p in probs]), 10000)
    return df.agg(q.alias("q")).select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("value"))))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences for money and delay time from approximate quartiles, with outlier counts."""
    df = impressions(spark, data_dir)
    cols = ["money", "delay_time"]
    quart = df.agg(*[F.percentile_approx(c, F.array(F.lit(0.25), F.lit(0.75)), 10000).alias(c) for c in cols])
    rows = []
    for c in cols:
        q1, q3 = quart.select(F.col(c)[0]).scalar(), quart.select(F.col(c)[1]).scalar()
        rows.append((c, q1, q3))
    fenced = []
    for c, q1, q3 in rows:
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        x = F.col(c)
        fenced.append(F.struct(F.lit(c).alias("column_name"), q1.alias("q1"), q3.alias("q3"),
                               lo.alias("lower_fence"), hi.alias("upper_fence"),
                               F.count_if((x < lo) | (x > hi)).alias("outliers")))
    return df.agg(F.array(*fenced).alias("a")).select(F.inline("a"))


def global_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impressions numbered 0..n-1 by (viewed_at, impression_id) across the whole table."""
    df = distinct_impressions(spark, data_dir).select("impression_id", "viewed_at")
    indexed = global_index(df, ["viewed_at", "impression_id"], "row_number")
    return indexed.select("row_number", "impression_id", "viewed_at")


GLOBAL_ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY viewed_at, impression_id) - 1 AS row_number, impression_id, viewed_at
FROM (SELECT DISTINCT * FROM impressions)
"""


def _clicks_top(spark, data_dir, key):
    counts = distinct_impressions(spark, data_dir).groupBy(key).agg(
        F.sum("label").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("impressions"))
    return top_k(counts, [F.col("clicks").desc(), F.col(key).asc()], 10).select("rank", key, "clicks", "impressions")


def clicks_per_user_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most clicks."""
    return _clicks_top(spark, data_dir, "user_id")


def clicks_per_store_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stores with the most clicks."""
    return _clicks_top(spark, data_dir, "store_id")


def _clicks_top_sql(key):
    return f"""
SELECT CAST(row_number() OVER (ORDER BY sum(label) DESC, {key}) AS INTEGER) AS rank, {key},
       CAST(sum(label) AS BIGINT) AS clicks, count(*) AS impressions
FROM (SELECT DISTINCT * FROM impressions) GROUP BY {key} ORDER BY clicks DESC, {key} LIMIT 10
"""


CLICKS_PER_USER_TOP_SQL = _clicks_top_sql("user_id")
CLICKS_PER_STORE_TOP_SQL = _clicks_top_sql("store_id")


def click_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of clicked and not-clicked impressions."""
    counts = distinct_impressions(spark, data_dir).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return with_share(counts, "rows")


CLICK_CLASS_BALANCE_SQL = """
SELECT label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM impressions) GROUP BY label
"""


def ctr_undersample(spark: SparkSession, data_dir: str, ratio: float = 0.8, seed: int = 7) -> DataFrame:
    """Every click plus exactly floor(clicks / 0.8) seeded-random non-clicks (or all of them)."""
    df = distinct_impressions(spark, data_dir).select("impression_id", "label")
    return undersample(df, "label", ["impression_id"], ratio, seed)
