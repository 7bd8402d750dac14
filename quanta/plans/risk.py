"""Road-crash risk: chart tables, scaled scenario frequencies and risk bands.

Crash rows with the same case_id are copies of one crash, so jobs that count
crashes deduplicate on case_id (cheaper than whole-row distinct).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scalar import cyclical_encode, risk_category, risk_score
from ..operators.frequency import NATIONAL_CRASHES, combined_frequency
from ..operators.relational import distinct_rows, top_k, top_k_per_group
from ..operators.summaries import box_stats, eta_squared, group_mean_std, group_sum_share, histogram, pearson
from ..session import job_dir
from ..sources.csv import read_csv, write_csv
from ..sources.rates import RATE_MEASURES, lookup_rates, region_file
from ..sources.store import write_table
from ..sources.tables import SCHEMAS, read_table

TEXT_COLUMNS = ["state", "region", "light_condition", "weather", "road_type"]
NUMERIC_FEATURES = ["month", "hour", "minutename", "speed_limit", "peds", "ve_total", "total_per", "fatals"]
UNKNOWN_HOUR = 99          # code for an unknown hour or minute
UNKNOWN_SPEED = (98, 99)   # codes for an unknown speed limit
MAX_SEVERITY = 4


def crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crashes")


def distinct_crashes(spark: SparkSession, data_dir: str, condition=None) -> DataFrame:
    """One row per case_id.  Rows sharing a case_id are identical copies, so a
    row filter applied before deduplication gives the same result and reaches
    the parquet scan as a pushed filter."""
    df = crashes(spark, data_dir)
    if condition is not None:
        df = df.where(condition)
    return distinct_rows(df, ["case_id"])


def crash_hourly_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of persons per crash hour (bar chart with error bars)."""
    df = crashes(spark, data_dir).where(F.col("hour").isNotNull() & (F.col("hour") != UNKNOWN_HOUR))
    return group_mean_std(df, "hour", "total_per", "crashes", "mean_persons", "std_persons")


CRASH_HOURLY_PERSONS_SQL = """
SELECT hour, count(*) AS crashes, avg(total_per) AS mean_persons, stddev_samp(total_per) AS std_persons
FROM crashes WHERE hour IS NOT NULL AND hour <> 99 GROUP BY hour
"""


def fatalities_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatalities per weather condition and their share of all fatalities (pie chart)."""
    df = crashes(spark, data_dir).where(F.col("weather").isNotNull())
    return group_sum_share(df, "weather", "fatals", "fatalities", "share")


FATALITIES_BY_WEATHER_SQL = """
WITH g AS (SELECT weather, sum(fatals) AS fatalities FROM crashes WHERE weather IS NOT NULL GROUP BY weather)
SELECT weather, fatalities, fatalities / nullif((SELECT sum(fatalities) FROM g), 0) AS share FROM g
"""


def speed_limit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash counts in ten equal-width speed-limit bins, unknown codes left out."""
    df = crashes(spark, data_dir).where(F.col("speed_limit").isNotNull()
                                        & ~F.col("speed_limit").isin(*UNKNOWN_SPEED))
    return histogram(df, "speed_limit", 10, "crashes")


SPEED_LIMIT_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(speed_limit AS DOUBLE) AS x FROM crashes WHERE speed_limit IS NOT NULL AND speed_limit NOT IN (98, 99)),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS BIGINT) + 1, 10) END AS bin
           FROM v, b),
grid AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 11) t(i))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 10) AS lower, lo + g.bin * ((hi - lo) / 10) AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = g.bin) AS crashes
FROM grid g, b
"""


def crash_month_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes and fatalities per month and hour of day (heat map)."""
    df = distinct_crashes(spark, data_dir,
                          F.col("month").isNotNull() & F.col("hour").isNotNull() & (F.col("hour") != UNKNOWN_HOUR))
    return df.groupBy("month", "hour").agg(F.count(F.lit(1)).alias("crashes"), F.sum("fatals").alias("fatalities"))


CRASH_MONTH_HOUR_HEATMAP_SQL = """
SELECT month, hour, count(*) AS crashes, sum(fatals) AS fatalities
FROM (SELECT DISTINCT * FROM crashes) WHERE month IS NOT NULL AND hour IS NOT NULL AND hour <> 99
GROUP BY month, hour
"""


def persons_box_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of persons per crash for each region (null region is a group)."""
    df = distinct_crashes(spark, data_dir, F.col("total_per").isNotNull())
    return box_stats(df, "total_per", ["region"])


PERSONS_BOX_BY_REGION_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes), v AS (SELECT region, CAST(total_per AS DOUBLE) AS x FROM d WHERE total_per IS NOT NULL),
q AS (SELECT region, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY region),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.region, q1, median, q3,
       min(CASE WHEN x BETWEEN lo AND hi THEN x END) AS lower_whisker,
       max(CASE WHEN x BETWEEN lo AND hi THEN x END) AS upper_whisker,
       count(*) FILTER (WHERE x < lo OR x > hi) AS outliers
FROM v JOIN f ON v.region IS NOT DISTINCT FROM f.region
GROUP BY f.region, q1, median, q3
"""


def severity_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each crash column relates to severity: Pearson for numbers, eta squared for text."""
    df = distinct_crashes(spark, data_dir)
    sev = F.col("severity").cast("double")
    numeric = df.agg(*[pearson(F.col(c).cast("double"), sev).alias(c) for c in NUMERIC_FEATURES])
    numeric = numeric.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit("pearson").alias("measure"), F.col(c).alias("value"))
        for c in NUMERIC_FEATURES])))
    text = eta_squared(df, "severity", TEXT_COLUMNS).select(
        "feature", F.lit("eta_squared").alias("measure"), "value")
    return numeric.unionByName(text)


SEVERITY_ASSOCIATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes),
num AS (
  UNPIVOT (SELECT * EXCLUDE (case_id, state, region, light_condition, weather, road_type) FROM d)
  ON month, hour, minutename, speed_limit, peds, ve_total, total_per, fatals INTO NAME feature VALUE x),
p AS (SELECT feature, 'pearson' AS measure,
             CASE WHEN regr_sxx(severity, x) * regr_syy(severity, x) > 0
                  THEN regr_sxy(severity, x) / sqrt(regr_sxx(severity, x) * regr_syy(severity, x)) END AS value
      FROM num GROUP BY feature),
txt AS (
  SELECT 'state' AS feature, state AS v, severity FROM d UNION ALL
  SELECT 'region', region, severity FROM d UNION ALL
  SELECT 'light_condition', light_condition, severity FROM d UNION ALL
  SELECT 'weather', weather, severity FROM d UNION ALL
  SELECT 'road_type', road_type, severity FROM d),
o AS (SELECT avg(severity) AS m, var_pop(severity) * count(*) AS sst FROM d),
g AS (SELECT feature, v, count(*) AS n, avg(severity) AS mg FROM txt GROUP BY feature, v),
e AS (SELECT feature, 'eta_squared' AS measure,
             CASE WHEN sst > 0 THEN sum(n * (mg - m) * (mg - m)) / sst END AS value
      FROM g, o GROUP BY feature, sst)
SELECT * FROM p UNION ALL SELECT * FROM e
"""


def _scenario_samples(df: DataFrame):
    return df.agg(F.count(F.lit(1)).alias("_v")).scalar()


def scenario_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every light x weather scenario by scaled frequency and mean severity and band it.

    The whole plan is one lazy job: scan, dedup, partial aggregate, final
    aggregate, project; the scored scenarios are written as a table.
    """
    df = distinct_crashes(spark, data_dir)
    freq = combined_frequency(df, ["light_condition", "weather"], NATIONAL_CRASHES,
                              samples=_scenario_samples(df),
                              extra=[F.avg(F.col("severity").cast("double")).alias("severity")])
    score = risk_score(F.col("frequency"), F.col("severity"), MAX_SEVERITY, 0.5)
    scored = (freq.withColumn("risk_score", score)
                  .withColumn("risk_category", risk_category(F.col("risk_score")))
                  .select("light_condition", "weather", "n", "estimate", "frequency", "severity",
                          "risk_score", "risk_category"))
    return write_table(scored, "scenario_risk_bands")


SCENARIO_RISK_BANDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes), s AS (SELECT count(*) AS samples FROM d),
g AS (SELECT light_condition, weather, count(*) AS n, avg(CAST(severity AS DOUBLE)) AS severity
      FROM d WHERE light_condition IS NOT NULL AND weather IS NOT NULL GROUP BY light_condition, weather),
f AS (SELECT light_condition, weather, n, n * (5930000.0 / samples) AS estimate,
             n * (5930000.0 / samples) / 5930000.0 AS frequency, severity FROM g, s),
r AS (SELECT *, least(greatest(0.5 * frequency + 0.5 * severity / 4.0, 0.0), 1.0) AS risk_score FROM f)
SELECT *, CASE WHEN risk_score < 0.5 THEN 'Low Risk' WHEN risk_score < 0.7 THEN 'Medium Risk' ELSE 'High Risk' END
       AS risk_category FROM r
"""


def crash_scenario_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled national frequency of each state x weather combination."""
    df = distinct_crashes(spark, data_dir)
    return combined_frequency(df, ["state", "weather"], NATIONAL_CRASHES).select(
        "state", "weather", "n", "estimate", "frequency", "frequency_sum")


CRASH_SCENARIO_FREQUENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes), s AS (SELECT count(*) AS samples FROM d),
g AS (SELECT state, weather, count(*) AS n FROM d WHERE state IS NOT NULL AND weather IS NOT NULL GROUP BY ALL),
f AS (SELECT state, weather, n, n * (5930000.0 / samples) AS estimate, n * (5930000.0 / samples) / 5930000.0 AS frequency
      FROM g, s)
SELECT *, sum(frequency) OVER () AS frequency_sum FROM f
"""


def crash_specific_frequency(spark: SparkSession, data_dir: str,
                             conditions: dict | None = None) -> DataFrame:
    """Scaled frequency of state x weather scenarios restricted to rain or snow."""
    df = distinct_crashes(spark, data_dir)
    conditions = conditions if conditions is not None else {"weather": ["Rain", "Snow"]}
    return combined_frequency(df, ["state", "weather"], NATIONAL_CRASHES, conditions=conditions).select(
        "state", "weather", "n", "estimate", "frequency", "frequency_sum")


CRASH_SPECIFIC_FREQUENCY_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes), s AS (SELECT count(*) AS samples FROM d),
g AS (SELECT state, weather, count(*) AS n FROM d
      WHERE state IS NOT NULL AND weather IS NOT NULL AND weather IN ('Rain', 'Snow') GROUP BY ALL),
f AS (SELECT state, weather, n, n * (5930000.0 / samples) AS estimate, n * (5930000.0 / samples) / 5930000.0 AS frequency
      FROM g, s)
SELECT *, sum(frequency) OVER () AS frequency_sum FROM f
"""


def crash_distinct_values(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Sorted distinct values of each crash text column, first ``limit`` per column."""
    df = crashes(spark, data_dir)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_COLUMNS])).alias("e")
    ).select("e.*").where(F.col("value").isNotNull()).distinct()
    ranked = top_k_per_group(long, ["column_name"], [F.col("value").asc()], limit, "position")
    return ranked.select("column_name", "position", "value")


CRASH_DISTINCT_VALUES_SQL = """
WITH l AS (
  SELECT DISTINCT 'state' AS column_name, state AS value FROM crashes WHERE state IS NOT NULL UNION
  SELECT DISTINCT 'region', region FROM crashes WHERE region IS NOT NULL UNION
  SELECT DISTINCT 'light_condition', light_condition FROM crashes WHERE light_condition IS NOT NULL UNION
  SELECT DISTINCT 'weather', weather FROM crashes WHERE weather IS NOT NULL UNION
  SELECT DISTINCT 'road_type', road_type FROM crashes WHERE road_type IS NOT NULL),
r AS (SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE C) AS INTEGER) AS position,
             value FROM l)
SELECT * FROM r WHERE position <= 100
"""


def crash_top_categories(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Crash rows whose weather is among the ``n`` most frequent values.

    The top-n list is at most n rows, so broadcasting it for the semi join
    is size-bounded by construction.
    """
    df = crashes(spark, data_dir).where(F.col("weather").isNotNull())
    counts = df.groupBy("weather").agg(F.count(F.lit(1)).alias("_n"))
    top = top_k(counts, [F.col("_n").desc(), F.col("weather").asc()], n).select("weather")
    return df.join(F.broadcast(top), "weather", "left_semi").select(*df.columns)


CRASH_TOP_CATEGORIES_SQL = """
WITH c AS (SELECT weather, count(*) AS n FROM crashes WHERE weather IS NOT NULL GROUP BY weather),
t AS (SELECT weather FROM c ORDER BY n DESC, weather LIMIT 10)
SELECT * FROM crashes WHERE weather IN (SELECT weather FROM t)
"""


def crash_cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine encodings of hour, minute and month for each distinct crash."""
    df = distinct_crashes(spark, data_dir)
    return df.select(
        "case_id",
        cyclical_encode(F.col("hour"), 24, (UNKNOWN_HOUR,)).alias("hour_cos"),
        cyclical_encode(F.col("minutename"), 60, (UNKNOWN_HOUR,)).alias("minute_cos"),
        cyclical_encode(F.col("month"), 12).alias("month_cos"))


CRASH_CYCLICAL_FEATURES_SQL = """
SELECT case_id,
       CASE WHEN hour = 99 THEN NULL ELSE cos(hour * (2 * pi() / 24)) END AS hour_cos,
       CASE WHEN minutename = 99 THEN NULL ELSE cos(minutename * (2 * pi() / 60)) END AS minute_cos,
       cos(month * (2 * pi() / 12)) AS month_cos
FROM (SELECT DISTINCT * FROM crashes)
"""


def exposure_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash rate per 100 million miles for every location x month x measure of each rate file."""
    return lookup_rates(read_table(spark, data_dir, "exposure_rates"))


def scenario_exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per region, month, light and weather, with the crash rates per 100 million miles of that place and time.

    Scenarios that the regional rate file doesn't know stay, with null rates.
    """
    df = distinct_crashes(spark, data_dir)
    scenario = ["region", "month", "light_condition", "weather"]
    counted = combined_frequency(df, scenario, NATIONAL_CRASHES).select(*scenario, "n", "estimate")
    rate = lambda measure: F.max(F.when(F.col("measure") == measure, F.col("rate"))).alias(measure)
    rates = (lookup_rates(region_file(read_table(spark, data_dir, "exposure_rates"))).where("matched")
             .groupBy(F.col("location").alias("region"), F.col("month").cast("bigint").alias("month"))
             .agg(*[rate(m) for m in RATE_MEASURES], F.first("matched").alias("known")))
    light = (F.when(F.col("light_condition") == "Daylight", F.col("Daylight_Frequency"))
              .when(F.col("light_condition").startswith("Dark"), F.col("Dark_Frequency")))
    weather = F.coalesce(*[F.when(F.col("weather") == w, F.col(w)) for w in ("Clear", "Rain", "Snow")])
    return counted.join(rates, ["region", "month"], "left").select(
        *scenario, "n", "estimate", light.alias("light_rate"), weather.alias("weather_rate"),
        F.coalesce("known", F.lit(False)).alias("matched"))


SCENARIO_EXPOSURE_RATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM crashes),
g AS (SELECT region, month, light_condition, weather, count(*) AS n, count(*) * 5930000.0 / (SELECT count(*) FROM d) AS estimate
      FROM d WHERE region IS NOT NULL AND month IS NOT NULL AND light_condition IS NOT NULL AND weather IS NOT NULL GROUP BY ALL),
f AS (SELECT CAST(body AS JSON) AS b FROM exposure_rates WHERE json_exists(body, '$.Region') ORDER BY file_name LIMIT 1),
k AS (SELECT b, unnest(json_keys(b, '$.Region')) AS i FROM f),
e AS (SELECT CAST(i AS BIGINT) AS idx, b->'Region'->>i AS region, TRY_CAST(b->'Month'->>i AS BIGINT) AS month,
             round_even(CAST(b->'Daylight_Frequency'->>i AS DOUBLE), 0) AS day, round_even(CAST(b->'Dark_Frequency'->>i AS DOUBLE), 0) AS dark,
             round_even(CAST(b->'Clear'->>i AS DOUBLE), 0) AS clear, round_even(CAST(b->'Rain'->>i AS DOUBLE), 0) AS rain,
             round_even(CAST(b->'Snow'->>i AS DOUBLE), 0) AS snow FROM k),
r AS (SELECT DISTINCT ON (region, month) * FROM e ORDER BY region, month, idx)
SELECT g.*, CAST(CASE WHEN light_condition = 'Daylight' THEN day WHEN light_condition LIKE 'Dark%' THEN dark END AS BIGINT) AS light_rate,
       CAST(CASE weather WHEN 'Clear' THEN clear WHEN 'Rain' THEN rain WHEN 'Snow' THEN snow END AS BIGINT) AS weather_rate,
       r.idx IS NOT NULL AS matched
FROM g LEFT JOIN r ON g.region = r.region AND g.month = r.month
"""


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export crashes as header CSV (no index column) and read the folder back with the crash schema."""
    df = crashes(spark, data_dir)
    path = write_csv(df, job_dir(spark, "crash_csv_export"))
    return read_csv(spark, path, SCHEMAS["crashes"])


CSV_EXPORT_SQL = "SELECT * FROM crashes"
