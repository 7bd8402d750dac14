"""CSV export and ingest: header files, RFC 4180 quoting, tolerant line reading."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quoting that round-trips commas, quotes and newlines inside fields.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
               "mode": "PERMISSIVE"}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a folder of CSV files with a header and no index column."""
    df.write.mode("overwrite").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType, file_column: str | None = None,
             multiline: bool = False) -> DataFrame:
    """Read header CSV files with an explicit schema (no inference pass); empty fields become null.

    Files stay splittable unless ``multiline`` is set, which is needed only
    when quoted fields may contain line breaks (each file is then one task).
    With ``file_column`` the source file name (without folders) is added.
    """
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_name"))
    return df


def _field_count(line) -> F.Column:
    """Fields in a CSV line, counting commas outside double-quoted runs."""
    unquoted = F.regexp_replace(line, '"([^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def read_csv_tolerant(spark: SparkSession, path: str, schema: str | T.StructType):
    """Read CSV lines, skipping lines with more fields than the header and padding short ones.

    Returns (rows, skipped) where ``skipped`` is a one-row DataFrame with the
    number of over-long lines.  Each line is one record, read as text and
    parsed with ``from_csv``; header lines are recognised by their text.
    """
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    header = ",".join(f.name for f in struct.fields)
    width = len(struct.fields)
    lines = spark.read.text(path).where(F.col("value") != header)
    lines = lines.where(F.length(F.trim("value")) > 0).withColumn("_fields", _field_count(F.col("value")))
    kept = lines.where(F.col("_fields") <= width)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)
    rows = kept.select(F.from_csv("value", ddl, {"quote": '"', "escape": '"', "nullValue": ""}).alias("r")).select("r.*")
    skipped = lines.agg(F.count_if(F.col("_fields") > width).alias("skipped_lines"))
    return rows, skipped


def header_text(columns) -> str:
    return ",".join(columns)


def safe_name(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", text)
