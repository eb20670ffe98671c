"""Connected components of a link table by randomised contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import attach, stage


def rank(node: str, turn: int = 0) -> Column:
    """A node's rank in a round. Links to the lowest-ranked node of a group join it in the first round."""
    return F.xxhash64(F.lit(turn), node)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (x, y); the component is its
    smallest node.

    Each round ranks the nodes afresh by a hash, lets every node move to the
    lowest-ranked of itself and its neighbours, and links the places moved to.
    The graph shrinks by a constant factor a round whatever its shape, so chains
    need no more rounds than stars. Self-links and repeated links do no harm;
    links with a null end are ignored. Without links the result is empty.
    """
    links = links.where("x is not null and y is not null and x <> y").select("x", "y")
    edges = stage(links.unionByName(links.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct(), "edges")
    moves = []
    while not edges.isEmpty():
        turn = len(moves)
        best = F.min(F.struct(rank("y", turn).alias("rank"), F.col("y").alias("to")))
        own = F.struct(rank("x", turn).alias("rank"), F.col("x").alias("to"))
        moved = stage(edges.groupBy("x").agg(best.alias("best"))
                      .select(F.col("x").alias("node"), F.least("best", own)["to"].alias("to")), "moves")
        moves.append(moved)
        edges = stage(edges.join(moved.select(F.col("node").alias("x"), F.col("to").alias("a")), "x")
                      .join(moved.select(F.col("node").alias("y"), F.col("to").alias("b")), "y")
                      .where("a <> b").select(F.col("a").alias("x"), F.col("b").alias("y")).distinct(), "edges")
    if not moves:
        return edges.select(F.col("x").alias("node"), F.col("x").alias("component"))
    labels = moves.pop()
    while moves:  # from the smallest graph back to the whole one
        later = labels.select(F.col("node").alias("to"), F.col("to").alias("last"))
        labels = moves.pop().join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    labels = stage(labels, "labels")
    smallest = stage(labels.groupBy("to").agg(F.min("node").alias("component"), F.count("*").alias("copies")), "roots")
    return attach(labels, smallest, "to").select("node", "component")
