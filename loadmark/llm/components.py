"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from loadmark.sources.storage import WorkFolder


def connected_components(edges: DataFrame, work_folder: WorkFolder) -> DataFrame:
    """Return each ``node`` with the smallest node in its component as ``parent``.

    That root node has no row of its own. Each iteration points a node at its minimum parent's
    minimum parent (pointer jumping) and links its other parents to the minimum one. This halves
    path lengths and never increases the edge count. Each iteration is written to ``work_folder``
    to truncate the lineage.

    Args:
        edges: DataFrame with ``node`` and ``parent`` columns, where ``parent < node``.
    """
    edges = work_folder.keep(edges.select("node", "parent"))
    while True:
        min_parents = work_folder.keep(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        grandparents = min_parents.toDF("parent", "above")
        is_min_parent = col("parent") == col("lowest")
        updated = (
            edges.join(min_parents, "node")
            .join(grandparents, "parent", "left")
            .select(
                when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
                coalesce(when(is_min_parent, col("above")), "lowest").alias("parent"),
                (~is_min_parent | col("above").isNotNull()).alias("moved"),
            )
        )
        updated = work_folder.keep(
            updated.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
        )
        edges = updated.drop("moved")
        if not updated.filter("moved").count():
            return edges
