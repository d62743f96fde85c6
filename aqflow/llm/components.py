"""Connected components of a large graph: distributed union-find on edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqflow.llm.tables import written


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    """Smallest end reachable over one edge, for every first end (itself included)."""
    return pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Root of every linked node but the roots: (id, root), with the smallest id as root.

    ``edges`` has two columns of ids.  Each round hangs the larger neighbours of
    every node below its smallest neighbour, then does the same for the smaller
    ones; paths halve at least, and the edges end as one star per component.
    Only minima are gathered per node, so a node with very many edges costs no
    task more than its share.  Every round's edges are written to the shared
    folder.  Loops and repeated edges are allowed; no edges give no rows.
    """
    first, second = edges.columns
    links = written(edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct(), "edges")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest_neighbour(both), "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        below = _smallest_neighbour(large)
        small = large.join(below, "a").select(
            F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where(
            "a != b").distinct()
        links = written(small, "edges")
        # Stars: nobody hangs below two nodes, or below a node that itself hangs.
        tops = links.select(F.col("b").alias("a")).distinct()
        if not links.groupBy("a").count().where("count > 1").limit(1).count() and not links.join(
                tops, "a", "left_semi").limit(1).count():
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
