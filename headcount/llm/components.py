"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.session import stage


def _hook(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours at the smallest node around each node.

    With ``larger_only`` every node's larger neighbours are moved to its
    smallest neighbour; otherwise its smaller neighbours and itself are.
    The minimum comes from an aggregation and a join back, so a node with
    very many neighbours never has to fit one task.
    """
    if larger_only:
        around = edges.union(edges.select("b", "a")).toDF("node", "other")
    else:
        around = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    low = around.groupBy("node").agg(F.min("other").alias("least_other"))
    joined = around.join(low, "node").withColumn("root", F.least("node", "least_other"))
    if larger_only:
        moved = joined.filter("other > node").select(F.col("other").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("root").alias("b")).union(
            low.select(F.col("node").alias("a"), F.col("least_other").alias("b"))
        )
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every linked node.

    ``links`` has two columns of node ids; their order, repeats and links of
    a node with itself do not matter, and links with a null end are ignored.
    No links give an empty result.  Each round hooks nodes to the smallest
    node nearby, in alternating directions, until every node hangs on the
    smallest one of its component; the number of rounds grows with the
    logarithm of the component's size.  Every round's edges are written to
    the shared folder, so a lost executor costs no earlier round.
    """
    a, b = links.columns
    edges = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b")
    edges = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        edges = stage(_hook(_hook(edges, True), False), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select("b", F.col("b").alias("component")).distinct()
            return edges.union(roots).toDF("node", "component")
        before = state
