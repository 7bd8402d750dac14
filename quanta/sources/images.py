"""Stored frames as image rows (Spark's image source: height, width, channels, BGR bytes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_images(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Decode every image file under ``path``; undecodable files keep a row with no pixels.

    Keeping bad files (instead of dropping them) lets inference report an
    error per frame rather than silently losing it.
    """
    images = (spark.read.format("image").option("dropInvalid", "false").option("pathGlobFilter", glob)
              .load(path))
    return images.select(F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
                         F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"),
                         F.col("image.mode").alias("mode"), F.col("image.data").alias("data"))
