"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmart.llm.common import stored


def _to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest id around the node.

    Either the larger neighbours are moved (seen from every node), or the smaller
    ones with the node itself. Edges run from node to a smaller root.
    """
    around = edges.select("node", F.col("root").alias("other"))
    if not smaller_only:
        around = around.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
    least = around.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = around if smaller_only else around.filter("other > node")
    linked = moved.join(stored(least, "smallest"), "node").select(F.col("other").alias("node"), F.col("least").alias("root"))
    if smaller_only:
        linked = linked.unionAll(least.select("node", F.col("least").alias("root")))
    return linked.filter("node > root").distinct()


def _unfinished(edges: DataFrame) -> DataFrame:
    """Nodes with several roots, and roots that have a root themselves."""
    ends = edges.select(F.col("node").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        edges.select(F.col("root").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).filter("up + least(down, 1) > 1")


def components(edges: DataFrame) -> DataFrame:
    """node and root, the smallest node it is connected to, for all nodes but the roots.

    edges has node and root with root < node. Every round keeps the components and
    makes them flatter; the loop ends when each is a star, which takes a number of
    rounds logarithmic in the longest path.
    """
    edges = stored(edges.distinct(), "edges")
    while not _unfinished(edges).isEmpty():
        edges = stored(_to_smallest(stored(_to_smallest(edges, False), "edges"), True), "edges")
    return edges
