"""Connected components of a graph held as a table of links.

Alternates two steps until nothing changes: every node ties its larger
neighbours to its smallest one, then its smaller neighbours and itself.  Each
step is a minimum per node and a join, so no node's links are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saaslens.llm.storage import stored


def _tied(links: DataFrame, own: str) -> DataFrame:
    """Links (u, v) with the smallest v of each u, or u itself if smaller, as m."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias(own), F.least("u", "m").alias("m"))
    return links.join(least, links["u"] == least[own])


def _is_settled(links: DataFrame) -> bool:
    """Whether every u has one v, and no v is itself tied to another node."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("ties"), F.lit(0).alias("holds")).union(
        links.select("v", F.lit(0), F.lit(1))
    )
    per_node = ends.groupBy("node").agg(F.sum("ties").alias("ties"), F.max("holds").alias("holds"))
    return per_node.filter("ties + holds > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, label) for every node of the links (a, b); the label is the smallest node it reaches."""
    current = stored(
        links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while not _is_settled(current):
        both = current.union(current.select("v", "u"))
        larger = _tied(both, "own").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smaller = _tied(larger, "own").select(
            F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")
        )
        current = stored(smaller.select("e.u", "e.v").filter("u != v").distinct(), "links")
    return current.select(F.col("u").alias("node"), F.col("v").alias("label")).union(current.select("v", "v").distinct())
