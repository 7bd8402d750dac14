"""Writing result tables under the shared folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import job_dir


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                path: str | None = None) -> DataFrame:
    """Write ``df`` as a parquet table and return a DataFrame reading it back.

    Without ``path`` the table lands in a fresh folder of the shared
    directory, so concurrent or repeated runs never clobber each other.
    """
    spark: SparkSession = df.sparkSession
    target = path or job_dir(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    out = spark.read.parquet(target)
    return out.select(*df.columns)
