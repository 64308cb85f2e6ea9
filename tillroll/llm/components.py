"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b); component is the smallest reachable node.

    Each round ties every node's larger neighbours to its smallest neighbour,
    then its smaller ones, until nothing moves. Rounds grow with the logarithm
    of the longest chain. Self-loops and repeated edges do no harm; an empty
    table gives an empty result.
    """
    edges = reliable_checkpoint(edges.where("a <> b")
                                .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _tie(both, "b > a")
        edges = reliable_checkpoint(_tie(large, "b < a").distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row.n, row.h


def _tie(edges: DataFrame, moved: str) -> DataFrame:
    """Tie the neighbours of each node for which ``moved`` holds, and the node itself, to its smallest neighbour."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = edges.where(moved).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (tied.union(least.select("a", F.col("m").alias("b"))).where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
