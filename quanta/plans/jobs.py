"""Job postings: cards from stored search pages, curated postings and role reports.

Tagging rules (role category, degree, skills, recency) are native Column
expressions; only HTML parsing runs in Python, batched per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import MAIN_ROLES, SKILLS, classify_keywords, classify_regex, extract_keywords, recency_bucket
from ..operators.relational import top_k_per_group, with_group_share, with_share
from ..sources.csv import read_csv
from ..sources.html import extract_cards
from ..sources.store import write_table
from ..sources.tables import read_table

POSTING_COLUMNS = ["title", "company", "location", "date", "seniority_level", "description"]
# Schema of a postings CSV export: the index column, then the text columns.
EXPORT_SCHEMA = ("`Unnamed: 0` bigint, title string, company string, location string, date string, "
                 "salary string, seniority_level string, description string")


def cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_cards(read_table(spark, data_dir, "job_pages"))


def job_cards_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per complete job card of every stored page, written as a table."""
    return write_table(cards(spark, data_dir), "job_cards")


def job_card_details_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority and description for each search card, empty strings when no detail is known.

    Details come from the scraped postings of the same title, company and
    location (the first export row when several match).  The detail side
    is reduced to one row per key before the join, so repeated postings
    never multiply cards.
    """
    postings = read_table(spark, data_dir, "job_postings")
    key = ["title", "company", "location"]
    details = postings.groupBy(*key).agg(F.min_by(F.struct("seniority_level", "description"),
                                                  F.struct("source_file", "row_index")).alias("d"))
    joined = cards(spark, data_dir).join(details, key, "left")
    return joined.select("page_id", "position", *key, "date", "salary",
                         F.coalesce(F.col("d.seniority_level"), F.lit("")).alias("seniority_level"),
                         F.coalesce(F.col("d.description"), F.lit("")).alias("description"))


def curated_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings (nulls equal) tagged with category, degree, skills and recency."""
    postings = read_table(spark, data_dir, "job_postings").select(*POSTING_COLUMNS).dropDuplicates()
    return postings.select(
        *POSTING_COLUMNS,
        classify_keywords(F.col("title")).alias("category"),
        classify_regex(F.col("description")).alias("degree"),
        extract_keywords(F.col("description"), SKILLS).alias("skills"),
        recency_bucket(F.col("date")).alias("recency"))


def job_postings_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated postings written as a table."""
    return write_table(curated_postings(spark, data_dir), "job_postings_curated")


_SKILL_LIST = "[" + ", ".join(f"'{s}'" for s in SKILLS) + "]"
JOB_POSTINGS_CURATE_SQL = f"""
SELECT *,
  CASE WHEN contains(lower(title), 'anal') THEN 'Data Analyst' WHEN contains(lower(title), 'scien') THEN 'Data Scientist'
       WHEN contains(lower(title), 'ml') THEN 'Machine Learning' WHEN contains(lower(title), 'software') THEN 'Software Developer'
       WHEN contains(lower(title), 'engineer') THEN 'Data Engineer' ELSE 'Rest' END AS category,
  CASE WHEN regexp_matches(description, '(?i)\\b(bachelor|undergraduate)\\b') THEN 'Bachelor'
       WHEN regexp_matches(description, '(?i)\\bmaster\\b') THEN 'Master'
       WHEN regexp_matches(description, '(?i)\\bphd\\b') THEN 'Phd' ELSE 'Not mentioned' END AS degree,
  CASE WHEN description IS NULL THEN CAST([] AS VARCHAR[])
       ELSE list_filter({_SKILL_LIST}, lambda k: contains(lower(description), k)) END AS skills,
  CASE WHEN date IN ('New', '1 day ago', '2 days ago', '3 days ago', '4 days ago', '5 days ago', '6 days ago', '1 week ago')
       THEN 'last week' WHEN date IN ('2 weeks ago', '3 weeks ago', '4 weeks ago') THEN 'last month' ELSE 'later' END AS recency
FROM (SELECT DISTINCT title, company, location, date, seniority_level, description FROM job_postings)
"""
_CURATED = f"curated AS ({JOB_POSTINGS_CURATE_SQL})"
_MAIN = "('Data Analyst', 'Data Scientist', 'Data Engineer')"


def skill_demand_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings asking for each of the 28 skills within each main role, zeros included (84 rows)."""
    main = curated_postings(spark, data_dir).where(F.col("category").isin(*MAIN_ROLES))
    counts = main.select("category", F.explode("skills").alias("skill")).groupBy("category", "skill").agg(
        F.count(F.lit(1)).alias("postings"))
    grid = main.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in MAIN_ROLES])).alias("category")).select(
        "category", F.explode(F.array(*[F.lit(s) for s in SKILLS])).alias("skill"))
    return grid.join(counts, ["category", "skill"], "left").select(
        "category", "skill", F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"))


SKILL_DEMAND_BY_ROLE_SQL = f"""
WITH {_CURATED},
e AS (SELECT category, unnest(skills) AS skill FROM curated WHERE category IN {_MAIN}),
g AS (SELECT c.category, s.skill FROM (SELECT unnest(['Data Analyst', 'Data Scientist', 'Data Engineer']) AS category) c,
      (SELECT unnest({_SKILL_LIST}) AS skill) s)
SELECT g.category, g.skill, count(e.skill) AS postings FROM g LEFT JOIN e ON g.category = e.category AND g.skill = e.skill
GROUP BY g.category, g.skill
"""


def top_locations_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten locations with most postings per main role (ties by location)."""
    main = curated_postings(spark, data_dir).where(F.col("category").isin(*MAIN_ROLES))
    counts = main.groupBy("category", "location").agg(F.count(F.lit(1)).alias("postings"))
    ranked = top_k_per_group(counts, ["category"], [F.col("postings").desc(), F.col("location").asc()], 10)
    return ranked.select("category", "rank", "location", "postings")


TOP_LOCATIONS_BY_ROLE_SQL = f"""
WITH {_CURATED},
c AS (SELECT category, location, count(*) AS postings FROM curated WHERE category IN {_MAIN} GROUP BY ALL),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY postings DESC, location COLLATE C) AS INTEGER) AS rank,
             location, postings FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def degree_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each degree level within each main role, among postings with a description."""
    main = curated_postings(spark, data_dir).where(F.col("category").isin(*MAIN_ROLES)
                                                   & F.col("description").isNotNull())
    counts = main.groupBy("category", "degree").agg(F.count(F.lit(1)).alias("postings"))
    return with_group_share(counts, "postings", ["category"]).select("category", "degree", "postings", "share")


DEGREE_SHARE_BY_ROLE_SQL = f"""
WITH {_CURATED}
SELECT category, degree, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM curated WHERE category IN {_MAIN} AND description IS NOT NULL GROUP BY category, degree
"""


def seniority_share_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of seniority levels within each main role."""
    main = curated_postings(spark, data_dir).where(F.col("category").isin(*MAIN_ROLES)
                                                   & F.col("seniority_level").isNotNull())
    counts = main.groupBy("category", "seniority_level").agg(F.count(F.lit(1)).alias("postings"))
    return with_group_share(counts, "postings", ["category"]).select("category", "seniority_level", "postings", "share")


SENIORITY_SHARE_BY_ROLE_SQL = f"""
WITH {_CURATED}
SELECT category, seniority_level, count(*) AS postings, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM curated WHERE category IN {_MAIN} AND seniority_level IS NOT NULL GROUP BY category, seniority_level
"""


RECENCY_VALUES = ["last week", "last month", "later"]


def posting_recency_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per main role listed last week, last month or later (9 rows, zeros included)."""
    main = curated_postings(spark, data_dir).where(F.col("category").isin(*MAIN_ROLES))
    counts = main.groupBy("category", "recency").agg(F.count(F.lit(1)).alias("postings"))
    grid = main.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in MAIN_ROLES])).alias("category")).select(
        "category", F.explode(F.array(*[F.lit(r) for r in RECENCY_VALUES])).alias("recency"))
    return grid.join(counts, ["category", "recency"], "left").select(
        "category", "recency", F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"))


POSTING_RECENCY_BY_ROLE_SQL = f"""
WITH {_CURATED},
g AS (SELECT c.category, r.recency FROM (SELECT unnest(['Data Analyst', 'Data Scientist', 'Data Engineer']) AS category) c,
      (SELECT unnest(['last week', 'last month', 'later']) AS recency) r)
SELECT g.category, g.recency, count(curated.category) AS postings
FROM g LEFT JOIN curated ON g.category = curated.category AND g.recency = curated.recency GROUP BY g.category, g.recency
"""


def role_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of curated postings per role category, Rest included."""
    counts = curated_postings(spark, data_dir).groupBy("category").agg(F.count(F.lit(1)).alias("postings"))
    return with_share(counts, "postings")


ROLE_CATEGORY_COUNTS_SQL = f"""
WITH {_CURATED}
SELECT category, count(*) AS postings, count(*) / sum(count(*)) OVER () AS share FROM curated GROUP BY category
"""


AMOUNT = r"\$([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)"


def salary_range_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of the lowest and of the highest pay offered in each role category, per year and per hour apart.

    Pay in any other form than '$45,000.00/yr - $60,000.00/yr' is left out.
    """
    postings = read_table(spark, data_dir, "job_postings").select(*POSTING_COLUMNS, "salary").dropDuplicates()
    pay, form = F.trim("salary"), F.lit(f"^{AMOUNT}/(yr|hr) - {AMOUNT}/\\2$")
    dollars = lambda group: F.replace(F.regexp_extract(pay, f"^{AMOUNT}/(yr|hr) - {AMOUNT}", group), F.lit(",")).cast("double")
    offered = postings.where(F.regexp_like(pay, form)).select(
        classify_keywords(F.col("title")).alias("category"), F.substring(F.trim("salary"), -2, 2).alias("unit"),
        dollars(1).alias("low"), dollars(3).alias("high"))
    return offered.groupBy("category", "unit").agg(F.count(F.lit(1)).alias("postings"), F.median("low").alias("low"),
                                                   F.median("high").alias("high"))


SALARY_RANGE_BY_ROLE_SQL = r"""
WITH d AS (SELECT DISTINCT title, company, location, date, trim(salary) AS pay, salary, seniority_level, description FROM job_postings),
p AS (SELECT CASE WHEN contains(lower(title), 'anal') THEN 'Data Analyst' WHEN contains(lower(title), 'scien') THEN 'Data Scientist'
                  WHEN contains(lower(title), 'ml') THEN 'Machine Learning'
                  WHEN contains(lower(title), 'software') THEN 'Software Developer'
                  WHEN contains(lower(title), 'engineer') THEN 'Data Engineer' ELSE 'Rest' END AS category,
             right(pay, 2) AS unit, string_split(replace(replace(pay, ',', ''), '$', ''), ' - ') AS ends
      FROM d WHERE regexp_full_match(pay, '\$[\d,]+(\.\d+)?/yr - \$[\d,]+(\.\d+)?/yr')
                OR regexp_full_match(pay, '\$[\d,]+(\.\d+)?/hr - \$[\d,]+(\.\d+)?/hr'))
SELECT category, unit, count(*) AS postings, median(CAST(string_split(ends[1], '/')[1] AS DOUBLE)) AS low,
       median(CAST(string_split(ends[2], '/')[1] AS DOUBLE)) AS high
FROM p GROUP BY category, unit
"""


def read_posting_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of postings CSV exports with an explicit schema, one row per data row."""
    df = read_csv(spark, folder, EXPORT_SCHEMA, file_column="source_file", multiline=True)
    return df.select("source_file", F.col("`Unnamed: 0`").alias("row_index"), "title", "company", "location",
                     "date", "salary", "seniority_level", "description")
