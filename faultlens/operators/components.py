"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.operators.hot_keys import with_group_aggregates
from faultlens.sources.scratch import IterationCheckpointer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is its component's smallest node.

    ``edge_list`` has two columns of numeric node IDs. The number of iterations is logarithmic in the length
    of the longest path, and a node's neighbours are never collected in a single task.
    """
    src_col, dst_col = edge_list.columns
    oriented = edge_list.select(
        F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    ).toDF("node", "other")
    checkpointer = IterationCheckpointer(edge_list.sparkSession)
    edges = checkpointer.save(oriented.filter("node != other").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.save(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node of its neighbourhood."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "other", least=F.min(F.least("node", "other"))
    )
    return (
        edges_with_min.filter("other > node")
        .select("other", "least")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_aggregates(edges, "node", "other", least=F.min("other"))
    src_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges_with_min.select(src_node, "least").toDF("node", "other").distinct()
