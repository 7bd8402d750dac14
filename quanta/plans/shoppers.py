"""Mall-customer segmentation: distributions, correlation and k-means segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cluster import kmeans_elbow, kmeans_segments
from ..operators.relational import with_share
from ..operators.summaries import (correlation_matrix, describe_categorical, describe_numeric, heatmap_2d,
                                   histogram, kernel_density, letter_values)
from ..sources.tables import read_table

NUMERIC = ["age", "annual_income_k", "spending_score"]


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def shopper_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of age, income and spending score."""
    return describe_numeric(shoppers(spark, data_dir), NUMERIC)


SHOPPER_NUMERIC_PROFILE_SQL = """
UNPIVOT (SELECT age, annual_income_k, spending_score FROM shoppers) ON age, annual_income_k, spending_score
INTO NAME column_name VALUE v
"""
SHOPPER_NUMERIC_PROFILE_SQL = f"""
WITH l AS ({SHOPPER_NUMERIC_PROFILE_SQL})
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, CAST(min(v) AS DOUBLE) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       CAST(max(v) AS DOUBLE) AS max
FROM l WHERE v IS NOT NULL GROUP BY column_name
"""


def shopper_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, distinct, top value and its frequency for gender (exact text)."""
    return describe_categorical(shoppers(spark, data_dir), "gender")


SHOPPER_GENDER_PROFILE_SQL = """
WITH c AS (SELECT gender, count(*) AS freq FROM shoppers WHERE gender IS NOT NULL GROUP BY gender),
t AS (SELECT gender, freq FROM c ORDER BY freq DESC, gender COLLATE C LIMIT 1)
SELECT 'gender' AS column_name, (SELECT sum(freq) FROM c) AS count, (SELECT count(*) FROM c) AS "distinct",
       (SELECT gender FROM t) AS top, (SELECT freq FROM t) AS freq
"""


def gender_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers per gender value and their share of shoppers with a gender."""
    counts = (shoppers(spark, data_dir).where(F.col("gender").isNotNull())
              .groupBy("gender").agg(F.count(F.lit(1)).alias("shoppers")))
    return with_share(counts, "shoppers")


GENDER_BALANCE_SQL = """
SELECT gender, count(*) AS shoppers, count(*) / sum(count(*)) OVER () AS share
FROM shoppers WHERE gender IS NOT NULL GROUP BY gender
"""


def shopper_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of age, income and spending score (nine ordered pairs)."""
    return correlation_matrix(shoppers(spark, data_dir), NUMERIC)


SHOPPER_CORRELATION_SQL = """
WITH c AS (SELECT unnest(['age', 'annual_income_k', 'spending_score']) AS n),
p AS (SELECT a.n AS x, b.n AS y FROM c a, c b),
v AS (SELECT CAST(age AS DOUBLE) AS age, CAST(annual_income_k AS DOUBLE) AS annual_income_k,
             CAST(spending_score AS DOUBLE) AS spending_score FROM shoppers)
SELECT x, y,
  CASE WHEN x = y THEN (CASE WHEN var_pop(CASE x WHEN 'age' THEN age WHEN 'annual_income_k' THEN annual_income_k ELSE spending_score END) > 0 THEN 1.0 END)
       ELSE (CASE WHEN regr_sxx(yv, xv) * regr_syy(yv, xv) > 0 THEN regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)) END)
  END AS correlation
FROM p, LATERAL (SELECT CASE p.x WHEN 'age' THEN age WHEN 'annual_income_k' THEN annual_income_k ELSE spending_score END AS xv,
                        CASE p.y WHEN 'age' THEN age WHEN 'annual_income_k' THEN annual_income_k ELSE spending_score END AS yv,
                        age, annual_income_k, spending_score FROM v)
GROUP BY x, y
"""


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers in ten equal-width age bins."""
    df = shoppers(spark, data_dir).where(F.col("age").isNotNull())
    return histogram(df, "age", 10, "shoppers")


AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS x FROM shoppers WHERE age IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS BIGINT) + 1, 10) END AS bin
           FROM v, b),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS lower, lo + g.bin * ((hi - lo) / 10) AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS shoppers
FROM grid g, b
"""


def income_spending_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers and mean age on a 10 x 10 income by spending-score grid."""
    df = shoppers(spark, data_dir).where(F.col("annual_income_k").isNotNull() & F.col("spending_score").isNotNull())
    return heatmap_2d(df, "annual_income_k", "spending_score", 10, [F.avg("age").alias("mean_age")],
                      "income_bin", "score_bin", "shoppers")


INCOME_SPENDING_HEATMAP_SQL = """
WITH v AS (SELECT CAST(annual_income_k AS DOUBLE) AS x, CAST(spending_score AS DOUBLE) AS y, age FROM shoppers
           WHERE annual_income_k IS NOT NULL AND spending_score IS NOT NULL),
b AS (SELECT min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi FROM v)
SELECT CAST(CASE WHEN xhi = xlo THEN 1 ELSE least(floor((x - xlo) / ((xhi - xlo) / 10)) + 1, 10) END AS INTEGER) AS income_bin,
       CAST(CASE WHEN yhi = ylo THEN 1 ELSE least(floor((y - ylo) / ((yhi - ylo) / 10)) + 1, 10) END AS INTEGER) AS score_bin,
       count(*) AS shoppers, avg(age) AS mean_age
FROM v, b GROUP BY ALL
"""


def spending_density_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of spending score per gender on the grid 1..100."""
    df = shoppers(spark, data_dir).where(F.col("gender").isNotNull())
    dens = kernel_density(df, "spending_score", [float(x) for x in range(1, 101)], ["gender"], min_rows=2)
    return dens.select("gender", "x", "density", "bandwidth")


SPENDING_DENSITY_BY_GENDER_SQL = """
WITH s AS (SELECT gender, CAST(spending_score AS DOUBLE) AS v FROM shoppers WHERE gender IS NOT NULL AND spending_score IS NOT NULL),
g AS (SELECT gender, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM s GROUP BY gender HAVING count(*) >= 2),
grid AS (SELECT CAST(i AS DOUBLE) AS x FROM range(1, 101) t(i))
SELECT g.gender, grid.x, sum(exp(-((grid.x - s.v) / h) * ((grid.x - s.v) / h) / 2) / (h * sqrt(2 * pi()))) / n AS density,
       h AS bandwidth
FROM g JOIN s ON g.gender = s.gender, grid WHERE h > 0 GROUP BY g.gender, grid.x, n, h
"""


def spending_letter_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter values of spending score per gender: a box plot that goes on into the tails."""
    return letter_values(shoppers(spark, data_dir).where(F.col("gender").isNotNull()), "spending_score", ["gender"])


SPENDING_LETTER_VALUES_SQL = """
WITH s AS (SELECT gender, CAST(spending_score AS DOUBLE) AS v FROM shoppers WHERE gender IS NOT NULL AND spending_score IS NOT NULL),
r AS (SELECT gender, v, row_number() OVER (PARTITION BY gender ORDER BY v) - 1 AS k, count(*) OVER (PARTITION BY gender) AS n FROM s),
g AS (SELECT gender, n, unnest(range(1, greatest(2, CAST(floor(log2(n)) AS BIGINT) - 2) + 1)) AS depth FROM (SELECT DISTINCT gender, n FROM r)),
p AS (SELECT *, pow(0.5, depth) * (n - 1) AS a, (1 - pow(0.5, depth)) * (n - 1) AS b FROM g),
q AS (SELECT p.gender, p.depth,
             max(v) FILTER (k = floor(a)) + (a - floor(a)) * (max(v) FILTER (k = ceil(a)) - max(v) FILTER (k = floor(a))) AS lower,
             max(v) FILTER (k = floor(b)) + (b - floor(b)) * (max(v) FILTER (k = ceil(b)) - max(v) FILTER (k = floor(b))) AS upper
      FROM p JOIN r ON p.gender = r.gender GROUP BY p.gender, p.depth, a, b)
SELECT q.gender, CAST(depth AS INTEGER) AS depth, lower, upper, count(*) FILTER (v < lower OR v > upper) AS outside
FROM q JOIN s ON q.gender = s.gender GROUP BY ALL
"""


def segment_income_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means segments by income and spending score, numbered by centroid income."""
    out = kmeans_segments(shoppers(spark, data_dir), ["annual_income_k", "spending_score"], 5,
                          ["centroid_income", "centroid_score"])
    return out.select("customer_id", F.col("segment").cast("int"), "centroid_income", "centroid_score")


def segment_age_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means segments by age and spending score, numbered by centroid age."""
    out = kmeans_segments(shoppers(spark, data_dir), ["age", "spending_score"], 4,
                          ["centroid_age", "centroid_score"])
    return out.select("customer_id", F.col("segment").cast("int"), "centroid_age", "centroid_score")


def segment_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 on income and spending score."""
    rows = kmeans_elbow(shoppers(spark, data_dir), ["annual_income_k", "spending_score"])
    return spark.createDataFrame(rows, "k int, wcss double")
