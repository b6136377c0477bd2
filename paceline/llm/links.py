"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.sources.storage import materialize


def _above(forest: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """``nodes`` with ``above``: what ``forest`` has as component of the node in ``column``, or null."""
    return nodes.join(forest.select(F.col("node").alias(column), F.col("component").alias("above")), column, "left")


def _flat(forest: DataFrame) -> DataFrame:
    """Let every node name the root of its tree instead of any smaller node there.

    Each pass cuts the height of a tree to a third, and one pass is enough for a height of two.
    """
    while True:
        higher = _above(forest, forest, "component").select("node", F.coalesce("above", "component").alias("component"))
        higher = _above(forest, higher, "component").select("node", F.coalesce("above", "component").alias("component"), F.col("above").isNotNull().alias("deep"))
        higher = materialize(higher)
        forest = higher.select("node", "component")
        if not higher.where("deep").take(1):
            return forest


def components(links: DataFrame, centres: bool = True, known: DataFrame | None = None) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Every node is hung below its smallest neighbour; the trees that arise are made flat, and
    links that still lead from one tree to another are links between their roots from then on.
    Mostly one round is enough; the number of rounds and passes grows with the logarithm of the
    number of nodes at most.  Links are read several times, so store them first if they are costly.

    Without ``centres``, the smallest node of each group, which is its own component, has no
    row.  Such a result can be given as ``known``, to be joined further by new links.
    """
    forest = known
    while True:
        ends = links.select("a", "b")
        if forest is not None:
            for end, other in (("a", "b"), ("b", "a")):
                ends = _above(forest, ends, end).select(F.coalesce("above", end).alias(end), other)
        ends = ends.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("smaller"))
        hung = materialize(ends.groupBy("node").agg(F.min("smaller").alias("component"), F.max("smaller").alias("most")))
        # Null without links; otherwise whether some node has further neighbours to be joined.
        further = hung.agg(F.max(F.col("component") < F.col("most"))).first()[0]
        hung = hung.select("node", "component")
        forest = hung if forest is None else forest.unionByName(hung)
        if further is not None:
            forest = _flat(forest)
        if not further:
            break
    return forest.unionByName(forest.select(F.col("component").alias("node"), "component").distinct()) if centres else forest
