"""Column-oriented JSON rate files: {column: {"0": value, "1": value, ...}}."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_MEASURES = ["Daylight_Frequency", "Dark_Frequency", "Clear", "Rain", "Snow"]
BODY_SCHEMA = "map<string, map<string, string>>"


def _as_int(text) -> F.Column:
    """Integer from JSON text: digit strings and integral numbers; anything else null."""
    num = F.trim(text).try_cast("double")
    return F.when(num == F.floor(num), num.cast("int"))


def rate_entries(files: DataFrame, measures: Sequence[str] = RATE_MEASURES) -> DataFrame:
    """One row per index entry of each file: (file_name, idx, location, month, measure values).

    The location column is Region when the file has one, else State.  Bodies
    are parsed with an explicit map schema; numbers arrive as their JSON text.
    """
    parsed = files.select("file_name", F.from_json("body", BODY_SCHEMA).alias("m"))
    parsed = parsed.withColumn("loc", F.when(F.map_contains_key("m", "Region"), F.lit("Region")).otherwise("State"))
    exploded = parsed.select("file_name", "m", F.explode(F.element_at("m", F.col("loc"))).alias("idx", "location"))
    def cell(col):
        return F.element_at(F.element_at(F.col("m"), F.lit(col)), F.col("idx"))

    return exploded.select(
        "file_name", F.col("idx").try_cast("bigint").alias("idx"), "location",
        _as_int(cell("Month")).alias("month"), *[cell(m).alias(m) for m in measures])


def region_file(files: DataFrame) -> DataFrame:
    """The first rate file, by name, that lists regions."""
    lists_regions = F.map_contains_key(F.from_json("body", BODY_SCHEMA), "Region")
    return files.where(lists_regions).orderBy("file_name").limit(1)


def lookup_rates(files: DataFrame, months: Sequence[int] = range(1, 13),
                 measures: Sequence[str] = RATE_MEASURES) -> DataFrame:
    """Rate per (file, location, month, measure): the entry with the smallest index wins.

    Requests are every distinct location of a file x months x measures;
    rates are rounded half to even; unmatched requests get matched = false.
    """
    entries = rate_entries(files, measures)
    first = (entries.where(F.col("month").isNotNull())
                    .groupBy("file_name", "location", "month")
                    .agg(F.min_by(F.struct(*measures), "idx").alias("r")))
    locations = entries.where(F.col("location").isNotNull()).select("file_name", "location").distinct()
    requests = locations.select("file_name", "location", F.explode(F.array(*[F.lit(int(m)) for m in months])).alias("month"))
    joined = requests.join(first, ["file_name", "location", "month"], "left")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col("r")[m].alias("v")) for m in measures])
    out = joined.select("file_name", "location", "month", F.col("r").isNotNull().alias("matched"),
                        F.explode(pairs).alias("p"))
    rate = F.bround(F.col("p.v").try_cast("double"), 0).cast("bigint")
    return out.select("file_name", "location", F.col("month").cast("int"), F.col("p.measure").alias("measure"),
                      F.when(F.col("matched"), rate).alias("rate"), "matched")
