"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import landed


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of `edges` (a, b), one node of its component: columns node and root.

    Each step lets every node join the neighbour that comes first in an order
    drawn anew by hashing, and goes on with the edges between the groups.  The
    graph shrinks by a constant factor a step, long chains too, and no group is
    ever held in one task.  All joins are by shuffle, since every table grows
    with the graph and the driver would have to gather those that it sends out.
    """
    members = landed(edges.select(F.col("a").alias("node")).unionAll(edges.select("b")).distinct()
                     .withColumn("root", F.col("node")), "graph-members")
    step = 0
    while not edges.isEmpty():
        rank = lambda node: F.struct(F.xxhash64(F.lit(step), node), F.col(node).alias("node"))
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = landed(ends.groupBy("a").agg(F.min(rank("b")).alias("best")).select(
            F.col("a").alias("root"), F.least(rank("a"), "best")["node"].alias("next")), "graph-joins")
        # Followed twice, since the neighbour may itself have joined another node.
        moves = landed(joins.join(joins.toDF("next", "last").hint("merge"), "next").select("root", F.col("last").alias("to")), "graph-moves")
        members = landed(members.join(moves.hint("merge"), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "graph-members")
        edges = landed(edges.join(moves.toDF("a", "x").hint("merge"), "a").join(moves.toDF("b", "y").hint("merge"), "b").filter("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "graph-edges")
        step += 1
    return members
