"""Whole-table profiles computed in a single aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column, in table order: type, rows, non-null, null and zero counts, has_nulls.

    One aggregate over the table serves every column, so the number of
    passes does not grow with the number of columns.
    """
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"nn_{i}"))
        if c in numeric:
            aggs.append(F.count_if(F.col(f"`{c}`") == 0).alias(f"z_{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, f in enumerate(df.schema.fields):
        nn = F.col(f"nn_{i}")
        entries.append(F.struct(
            F.lit(i + 1).alias("ordinal"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows"),
            nn.alias("non_null"), (F.col("_rows") - nn).alias("nulls"),
            (F.col(f"z_{i}") if f.name in numeric else F.lit(None).cast("bigint")).alias("zeros"),
            ((F.col("_rows") - nn) > 0).alias("has_nulls")))
    return wide.select(F.inline(F.array(*entries)))
