"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import write_table


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``: the smallest node it is connected to.

    Every round points each node at its smallest neighbour, follows those
    pointers one step further, and replaces the ends of all links by what
    they point at.  A finished component has no links left, so a component
    with very many nodes leaves the work early.  Rounds are written as tables:
    a lost executor costs a re-read, and joins on a much-referenced node read
    their inputs through plain exchanges that Spark can split.
    """
    links = write_table(links.where("a <> b").select("a", "b").distinct(), "links")
    found = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        smallest = write_table(smallest, "links-smallest")
        onward = smallest.select(F.col("a").alias("to"), F.col("to").alias("far"))
        pointers = write_table(smallest.join(onward, "to").select("a", F.col("far").alias("to")), "links-pointers")
        ends = pointers.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = write_table(links.join(pointers, "a").join(ends, "b").where("to <> to_b")
                                 .select(F.col("to").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        found.append(pointers)
    if not found:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = found[0].select(F.col("a").alias("node"), F.col("to").alias("component"))
    for pointers in found[1:]:
        result = (result.join(pointers, result["component"] == pointers["a"], "left")
                        .select("node", F.coalesce("to", "component").alias("component")))
    return result
