"""Connected components of a large graph, as rounds of joins on stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.rows import SMALL_ROWS
from paymart.session import materialize


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours b of each a to the smallest node among a and them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    near = edges.join(least, "a").withColumn("least", F.least("a", "least"))
    if larger_only:
        return near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(near.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the links (a, b): node and root, the smallest node it can reach.

    Neighbours are linked to the smallest node in sight, in turn over all and
    over smaller neighbours, until every component is a star. The number of
    rounds grows with the logarithm of the graph. Links of a node to itself
    are dropped, with nodes that have no other; no links give no rows. A graph
    of few links is one partition, so its rounds need no shuffles.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, label="links"), None
    small = edges.count() <= SMALL_ROWS
    dealt = lambda rows: rows.coalesce(1) if small else rows
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                dealt(edges.select("b", "b")).distinct()
            )
        before = state
        both = dealt(edges.union(edges.select("b", "a")))
        edges = dealt(_to_smallest(dealt(_to_smallest(both, True)), False).where("a <> b")).distinct()
        edges = materialize(edges, label="links")
