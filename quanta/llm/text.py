"""Column expressions and tables shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import write_table

#: Characters that separate words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def text_key(text: Column) -> Column:
    """128 hash bits that stand for a text in shuffles; null counts as empty."""
    filled = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(filled).alias("a"), F.xxhash64(F.lit("second"), filled).alias("b"))


def write_summary(df: DataFrame, name: str) -> DataFrame:
    """Write a table with a row per site, source or group as one file, whose size tells Spark how to join it."""
    return write_table(df.repartition(1), name)
