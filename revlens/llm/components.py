"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import stage, work_dir

_ORDERS = (0, 0x5DEECE66D, 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51, 0x27D4EB2F165667C5)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    In each round every node joins its first neighbour (itself included) and the
    edges are redrawn between the joined nodes, until none is left.  The order of
    the nodes changes from round to round, so a long chain halves each time.  Each
    round is written to the working folder, which keeps the lineage short, and only
    row counts reach the driver.  Edges with a null end and loops are ignored; an empty
    table gives an empty result.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    left = stage(
        edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        f"{folder}/edges-0",
    )
    members = None
    turn = 0
    while not left.isEmpty():
        order = F.lit(_ORDERS[turn % len(_ORDERS)]).cast("long")
        ends = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(left.select("b", "a"))
        heads = ends.groupBy("node").agg(F.min(F.col("other").bitwiseXOR(order)).alias("best"))
        heads = stage(
            heads.select("node", F.least("best", F.col("node").bitwiseXOR(order)).bitwiseXOR(order).alias("head")),
            f"{folder}/heads-{turn}",
        )
        if members is None:
            members = heads.withColumnRenamed("head", "component")
        else:
            moved = members.join(heads, members["component"] == heads["node"], "left")
            moved = moved.select(members["node"], F.coalesce("head", "component").alias("component"))
            members = stage(moved, f"{folder}/members-{turn}")
        turn += 1
        drawn = left.join(heads.toDF("a", "x"), "a").join(heads.toDF("b", "y"), "b").where("x <> y")
        left = stage(
            drawn.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            f"{folder}/edges-{turn}",
        )
    if members is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = stage(members.groupBy("component").agg(F.min("node").alias("smallest")), f"{folder}/names")
    return members.join(names, "component").select("node", F.col("smallest").alias("component"))
