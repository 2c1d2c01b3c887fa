"""Cluster requests into families: the connected components of their embedding similarity graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.vectors import to_unit_matrix
from faultlens.operators.cells import build_index, within
from faultlens.operators.components import connected_components
from faultlens.operators.search import select_valid_embeddings
from faultlens.operators.tiles import (
    TILE_ROWS,
    iter_batch_slices,
    map_tiles,
    quantize_scores,
    compute_tile_grid,
)
from faultlens.sources.scratch import materialize


def cluster_requests(
    requests: DataFrame,
    dimensions: int,
    min_similarity: float = 0.95,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each request with its family's minimum ID, size and earliest time. No similar pair is missed."""
    dedup_keys = ["collection_name", "embedding"]
    vectors = select_valid_embeddings(
        requests, dimensions, "collection_name", "request_id"
    )
    # Deduplicate embeddings so that each is compared once, represented by its minimum request ID.
    distinct_vectors = materialize(
        vectors.groupBy(*dedup_keys).agg(F.min("request_id").alias("node"))
    )
    roots = connected_components(
        _find_spanning_edges(distinct_vectors, min_similarity, tile_rows)
    )
    request_roots = vectors.join(
        distinct_vectors.join(roots, "node", "left"), dedup_keys
    ).select("request_id", F.coalesce("root", "node").alias("root"))
    members = materialize(
        requests.join(request_roots, "request_id", "left").select(
            "request_id",
            "raised_at",
            F.coalesce("root", "request_id").alias("family_id"),
        )
    )
    families = members.groupBy("family_id").agg(
        F.count("*").alias("family_size"), F.min("raised_at").alias("first_raised_at")
    )
    return members.join(families, "family_id").select(
        "request_id", "family_id", "family_size", "first_raised_at"
    )


def _find_spanning_edges(
    vectors: DataFrame, min_similarity: float, tile_rows: int
) -> DataFrame:
    """Return edges that preserve the similarity graph's components, at most one per row and tile.

    Collections are compared cell by cell. An edge's midpoint lies in some cell, and both endpoints are
    within half the maximum edge length of it, so replicating vectors that far across cell boundaries
    finds every edge.
    """
    threshold = (quantize_scores(min_similarity) - 0.5) / 1e6
    index, _ = build_index(vectors, "node", ["collection_name"])
    routed = index.route(vectors, within(math.sqrt(2 - 2 * threshold) / 2)).drop(
        "distance"
    )

    def build_forest(left: pa.Table, right: pa.Table) -> pa.Table:
        return _build_tile_forest(left, right, threshold)

    grid = compute_tile_grid(routed, routed, ["collection_name", "cell"], tile_rows)
    return map_tiles(routed, None, grid, build_forest, "node bigint, parent bigint")


def _build_tile_forest(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    """Run union-find within a tile, mapping each non-root node to the smallest node of its component."""
    ids = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    nodes, node_idx = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    if len(left) and len(right):
        left_matrix = to_unit_matrix(left["embedding"])
        right_matrix = to_unit_matrix(right["embedding"])
        for batch in iter_batch_slices(len(left), len(right)):
            row_idx, col_idx = np.divmod(
                np.flatnonzero(left_matrix[batch] @ right_matrix.T >= threshold),
                len(right),
            )
            edges = node_idx[np.stack([row_idx + batch.start, col_idx + len(left)])]
            while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
                np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
    has_parent = nodes[root] != nodes
    return pa.table({"node": nodes[has_parent], "parent": nodes[root][has_parent]})
