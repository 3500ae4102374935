"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacetrail.llm.text import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Edges (high, low) with the least ``low`` of each ``high`` beside them."""
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return edges.join(least, F.col("high") == F.col("node"))


def _is_flat(links: DataFrame) -> bool:
    """Whether each node is either linked to one lesser node or is such a node, but not both."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b, integers); component is its least node.

    Two steps alternate until every node is linked to the least of its component alone: each
    node's larger neighbours, then its smaller ones, are linked to the least node in sight.
    Every edge stays one row and minima are combined before the shuffle, so a node with very
    many neighbours is no burden.  Edges with a null and edges from a node to itself are ignored.
    """
    pairs = edges.where(F.col("a") != F.col("b"))
    links = stored(pairs.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    while not _is_flat(links):
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = _to_least(both).where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.least("least", "node").alias("low")).distinct()
        found = _to_least(large)
        small = found.where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(small.unionByName(found.select("high", F.col("least").alias("low"))).distinct(), "components")
    roots = links.select("low").distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        roots.select(F.col("low").alias("node"), F.col("low").alias("component")))
