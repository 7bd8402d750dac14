"""Rule-based text tagging as native Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role categories: the first word found in the lower-cased title decides.
ROLE_RULES = [
    ("anal", "Data Analyst"),
    ("scien", "Data Scientist"),
    ("ml", "Machine Learning"),
    ("software", "Software Developer"),
    ("engineer", "Data Engineer"),
]
ROLE_DEFAULT = "Rest"
MAIN_ROLES = ["Data Analyst", "Data Scientist", "Data Engineer"]

# Degree levels: first case-insensitive whole-word pattern that matches.
DEGREE_RULES = [
    (r"(?i)\b(bachelor|undergraduate)\b", "Bachelor"),
    (r"(?i)\bmaster\b", "Master"),
    (r"(?i)\bphd\b", "Phd"),
]
DEGREE_DEFAULT = "Not mentioned"

# Technical skills searched for in descriptions, in reporting order.
SKILLS = [
    "sql", "hadoop", "linux", "azure", "python", "pandas", "tableau", "oracle", "excel", "cloud",
    "aws", "databricks", "sap", "sas", "nlp", "tensorflow", "pytorch", "spark", "airflow",
    "snowflake", "gcp", "java", "redshift", "kafka", "nosql", "scala", "kubernetes", "docker",
]

# Relative listing dates grouped into recency buckets.
LAST_WEEK = ["New", "1 day ago", "2 days ago", "3 days ago", "4 days ago", "5 days ago",
             "6 days ago", "1 week ago"]
LAST_MONTH = ["2 weeks ago", "3 weeks ago", "4 weeks ago"]

# Stop words removed from tasting-note tokens.
NOTE_STOP_WORDS = ["a", "an", "and", "the", "of", "off", "with", "to", "in", "on", "or", "not"]


def classify_keywords(col: Column, rules: Sequence[tuple[str, str]] = ROLE_RULES,
                      default: str = ROLE_DEFAULT) -> Column:
    """First rule whose word is a substring of the lower-cased text wins."""
    low = F.lower(col)
    expr = F.lit(default)
    for word, label in reversed(list(rules)):
        expr = F.when(low.contains(word), F.lit(label)).otherwise(expr)
    return expr


def classify_regex(col: Column, rules: Sequence[tuple[str, str]] = DEGREE_RULES,
                   default: str = DEGREE_DEFAULT) -> Column:
    """First regular expression that matches wins; null text gives the default."""
    expr = F.lit(default)
    for pattern, label in reversed(list(rules)):
        expr = F.when(F.coalesce(col.rlike(pattern), F.lit(False)), F.lit(label)).otherwise(expr)
    return expr


def extract_keywords(col: Column, vocabulary: Sequence[str] = SKILLS) -> Column:
    """Vocabulary words that occur as substrings of the lower-cased text, in vocabulary order."""
    low = F.lower(col)
    found = F.filter(F.array(*[F.lit(w) for w in vocabulary]), lambda k: F.instr(low, k) > 0)
    return F.when(col.isNull(), F.array().cast("array<string>")).otherwise(found)


def recency_bucket(col: Column) -> Column:
    """'last week', 'last month' or 'later' from relative listing-date text."""
    return (F.when(col.isin(*LAST_WEEK), F.lit("last week"))
             .when(col.isin(*LAST_MONTH), F.lit("last month"))
             .otherwise(F.lit("later")))


def clean_tokens(col: Column, stop_words: Sequence[str] = NOTE_STOP_WORDS) -> Column:
    """Lower-case, split into runs of ASCII letters and digits, drop stop words and 1-char tokens."""
    tokens = F.regexp_extract_all(F.lower(col), F.lit("[a-z0-9]+"), 0)
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens, lambda t: (F.length(t) > 1) & ~F.array_contains(stops, t))
