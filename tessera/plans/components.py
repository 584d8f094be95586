"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.build import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the links ``a, b``; connected nodes share one root.

    Randomised contraction: in each pass every node moves to the neighbour (or
    itself) that comes first in a fresh random order, and links between moved
    nodes remain. A constant share of the nodes vanishes in each pass, whatever
    the graph looks like, so long chains take a logarithmic number of passes.
    Nodes and links stay distributed; links that touch no other node are
    dropped, and an empty table gives an empty result.
    """
    links = stage(links.select("a", "b").where("a <> b").distinct())
    roots = None
    turn = 0
    while not links.isEmpty():
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("near"))
        )
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("rank"), F.col(c).alias("to"))
        moves = stage(
            both.groupBy("node").agg(F.min(order("near")).alias("first"))
            .select("node", F.least("first", order("node"))["to"].alias("to"))
        )
        if roots is None:
            roots = moves.withColumnRenamed("to", "root")
        else:
            roots = stage(
                roots.join(moves.withColumnRenamed("node", "root"), "root", "left")
                .select("node", F.coalesce("to", "root").alias("root"))
            )
        moved = links.join(moves.select(F.col("node").alias("a"), F.col("to").alias("to_a")), "a").join(
            moves.select(F.col("node").alias("b"), F.col("to").alias("to_b")), "b"
        )
        links = stage(
            moved.where("to_a <> to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
        turn += 1
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
