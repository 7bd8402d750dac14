"""Boilerplate lines: those that a large part of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import BLANKS, text_key, write_summary


def _has_words(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) != ""


def drop_site_boilerplate(pages: DataFrame, site: Column, id_col: str = "doc_id", text_col: str = "text",
                          max_share: float = 0.05, min_pages: int = 5) -> DataFrame:
    """``(id, site, n_lines, n_dropped, text)`` per row, without the lines its site repeats.

    A line goes when more than ``max_share`` of the site's pages, and at
    least ``min_pages`` of them, hold it.  Lines are compared without outer
    blanks; a repeat within one page counts once, and every copy goes.  Blank
    lines are neither counted nor dropped, null texts stay null, and rows
    without a site form a site of their own.

    Only hashes of lines are shuffled, counted per task first.  A site has
    fewer than ``lines per page / max_share`` lines above the limit, so they
    fit one array, which returns to the site's pages.
    """
    site_key = F.coalesce(F.concat(F.lit("="), site.cast("string")), F.lit(""))
    lines = F.split(F.col(text_col), "\n")
    rows = pages.select(F.col(id_col).alias("id"), site.alias("site_name"), site_key.alias("site_key"),
                        F.col(text_col).alias("text"), lines.alias("lines"))
    key = lambda line: text_key(F.btrim(line, F.lit(BLANKS)))
    seen = rows.select("site_key", F.explode(F.array_distinct(F.transform(F.filter("lines", _has_words), key)))
                                    .alias("line"))
    holding = seen.groupBy("site_key", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    totals = write_summary(rows.groupBy("site_key").agg(F.count(F.lit(1)).alias("pages")), "site-pages")
    repeated = write_summary(holding.join(totals, "site_key").where(F.col("n") > max_share * F.col("pages"))
                                  .groupBy("site_key").agg(F.collect_list("line").alias("repeated")), "site-lines")
    joined = rows.join(repeated, "site_key", "left")
    kept = F.when(F.col("repeated").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~(_has_words(line) & F.array_contains("repeated", key(line)))))
    return (joined.withColumn("kept", kept)
                  .select(F.col("id").alias(id_col), F.col("site_name").alias("site"),
                          F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                          F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_dropped"),
                          F.array_join("kept", "\n").alias("text")))
