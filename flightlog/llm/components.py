"""Connected components of a graph too large for one machine.

Edges are rewritten until every node points straight at the smallest node of
its component (the large-star and small-star steps of Kiveris et al., 2014).
Each round is a few grouped joins over the edges; the number of rounds grows
with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlog.session import checkpoint_root


def _point_at_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: neighbours of each node (its larger, or its smaller ones) are linked to the smallest.

    The smallest neighbour comes from a partial aggregation and is joined back,
    so a node with very many neighbours is never gathered in one place.
    """
    if larger:
        both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    linked = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return linked.unionAll(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` that is not its component's smallest.

    ``edges`` has two bigint columns, a and b; direction, repeats and loops do
    not matter.  Rounds are checkpointed in the session's shared folder, so
    lost executors cost only the round at hand.
    """
    checkpoint_root(edges.sparkSession)

    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        kept = df.where("a != b").distinct().checkpoint(eager=True)
        mark = kept.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return kept, tuple(mark)

    # every edge from its larger to its smaller end
    current, mark = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        spread = _point_at_smallest(current, larger=True).where("a != b").distinct()
        current, now = settled(_point_at_smallest(spread, larger=False))
        if now == mark:
            break
        mark = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
