"""Distributed connected components for graphs that need not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendloom.operators.grouping import summarize
from lendloom.operators.joins import lookup_join
from lendloom.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no output row. Each iteration points every node to its smallest neighbour, moves both
    endpoints of its other edges one step towards their roots, and halves all paths. The edge count
    never grows, and a chain converges in O(log n) iterations, each materialized before the next.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.where("node <> root").distinct())
    while True:
        parents = materialize(summarize(edges, "node", parent=F.min("root")))
        joined = lookup_join(edges, parents, "node", "inner")
        joined = lookup_join(joined, parents.toDF("root", "beyond"), "root")
        is_parent_edge = F.col("root") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        dst = F.coalesce("beyond", "root")
        next_edges = joined.select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("root"),
            (~is_parent_edge | F.isnotnull("beyond")).alias("moved"),
        ).where("node <> root")
        next_edges = materialize(
            summarize(next_edges, ["node", "root"], moved=F.max("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.where("moved").count() == 0:
            return edges
