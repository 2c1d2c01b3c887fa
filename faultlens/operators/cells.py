"""Partition the embedding space into cells to avoid most pairwise comparisons.

The index has two levels, regions and their cells, each trained with k-means over all rows. The fan-out of
both grows with the cube root of the row count. Centroids stay in DataFrames and are compared with the rows
tile by tile; nothing is collected to the driver.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from faultlens.functions.vectors import from_matrix, to_unit_matrix
from faultlens.operators.ranking import top_n_per_key
from faultlens.operators.search import select_valid_embeddings, find_vector_matches
from faultlens.operators.tiles import TILE_ROWS, iter_batch_slices, map_tiles
from faultlens.rule import CONTEXT_CHUNKS
from faultlens.sources.scratch import materialize

# Each level splits n rows into (n / _ROWS_AT_ONE_CELL) ** exponent clusters.
_LEVEL_EXPONENTS = (1 / 3, 1 / 2)
_ROWS_AT_ONE_CELL = 27
_K_MEANS_ITERATIONS = 2
_CHILD_BITS = 24
_ASSIGNMENT_COLUMNS = ("cell", "distance")

# Takes point-to-centroid cosine similarities and the centroids; returns a mask of the selected cells.
CellSelector = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CellIndex:
    """Hierarchical index with one table of child centroids per level: ``(*keys, cell, child, embedding)``."""

    keys: Sequence[str]
    levels: Sequence[DataFrame]

    def route(self, df: DataFrame, selector: CellSelector) -> DataFrame:
        """Replicate each row to every ``cell`` that ``selector`` picks, with the centroid's ``distance``."""
        routed = _assign_root_cell(df)
        for centroids in self.levels:
            routed = _assign_child_cells(
                routed,
                centroids,
                _build_grid(_count_rows_per_cell(routed, self.keys)),
                selector,
            )
        return routed

    def probe(self, df: DataFrame, id_col: str, count: int, reach: float) -> DataFrame:
        """Return each row's ``count`` nearest cells, plus any cell with a nearby boundary.

        A boundary is nearby if it is within ``reach`` times the row's distance to its nearest centroid.
        """
        routed = self.route(df, _multi_probe_selector(count, reach))
        by_distance = Window.partitionBy(id_col).orderBy("distance", "cell")
        # The distance to a boundary is at least half the difference of the distances to its two centroids.
        is_close = F.col("distance") <= (1 + 2 * reach) * F.first("distance").over(
            by_distance
        )
        should_probe = is_close | (F.row_number().over(by_distance) <= count)
        return materialize(
            routed.withColumn("wanted", should_probe).where("wanted").drop("wanted")
        )


def build_index(
    df: DataFrame, id_col: str, keys: Sequence[str] = ()
) -> tuple[CellIndex, DataFrame]:
    """Build an index with no empty cells per ``keys`` group. Return it and the rows with their ``cell``."""
    assigned, levels = _assign_root_cell(df), []
    group_cols = [*keys, "cell"]
    row_hash = F.xxhash64(id_col, "cell")
    for exponent in _LEVEL_EXPONENTS:
        cell_sizes = _count_rows_per_cell(assigned, keys)
        num_clusters = F.ceil(F.pow(F.col("count") / _ROWS_AT_ONE_CELL, exponent))
        child_id = (
            F.shiftleft("cell", _CHILD_BITS) + F.pmod(row_hash, num_clusters)
        ).alias("child")
        seed_groups = assigned.join(cell_sizes, group_cols).groupBy(
            *group_cols, child_id
        )
        centroids = seed_groups.agg(F.min_by("embedding", row_hash).alias("embedding"))
        for _ in range(_K_MEANS_ITERATIONS):
            centroids = _update_centroids(
                assigned.select(*group_cols, "embedding"),
                centroids,
                _build_grid(cell_sizes),
            )
        centroids = materialize(centroids)
        assigned = _assign_child_cells(
            assigned, centroids, _build_grid(cell_sizes), _nearest_cell_selector(1)
        )
        non_empty_cells = assigned.select(
            *keys, F.col("cell").alias("child")
        ).distinct()
        levels.append(centroids.join(non_empty_cells, [*keys, "child"], "left_semi"))
    return CellIndex(keys, levels), assigned


def _assign_root_cell(df: DataFrame) -> DataFrame:
    return df.withColumns({"cell": F.lit(0).cast("bigint"), "distance": F.lit(0.0)})


def _count_rows_per_cell(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(df.groupBy(*keys, "cell").count())


def _build_grid(cell_sizes: DataFrame) -> DataFrame:
    """Build a tile grid that pairs each slice of a cell's rows with all of the cell's centroids."""
    slice_counts = {
        "left_slices": F.ceil(F.col("count") / TILE_ROWS),
        "right_slices": F.lit(1).cast("bigint"),
    }
    return cell_sizes.withColumns(slice_counts).drop("count")


def _update_centroids(
    df: DataFrame, centroids: DataFrame, grid: DataFrame
) -> DataFrame:
    """Run one k-means iteration. A centroid is the sum of its rows' unit vectors; only direction matters."""
    key_cols = centroids.drop("embedding").columns
    schema = centroids.select(
        *key_cols, F.col("embedding").cast("array<double>")
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_partial_sums(members: pa.Table, tile_centroids: pa.Table) -> pa.Table:
        if not len(members):
            return arrow_schema.empty_table()
        sorted_centroids = tile_centroids.sort_by("child")
        points = to_unit_matrix(members["embedding"])
        centroid_matrix = to_unit_matrix(sorted_centroids["embedding"])
        totals = np.zeros_like(centroid_matrix)
        for batch in iter_batch_slices(len(points), len(centroid_matrix)):
            np.add.at(
                totals,
                (points[batch] @ centroid_matrix.T).argmax(axis=1),
                points[batch],
            )
        return pa.table(
            [*sorted_centroids.select(key_cols).columns, from_matrix(totals)],
            schema=arrow_schema,
        )

    partial_sums = map_tiles(df, centroids, grid, compute_partial_sums, schema).select(
        *key_cols, F.posexplode("embedding")
    )
    summed = partial_sums.groupBy(*key_cols, "pos").agg(F.sum("col").alias("total"))
    vector = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    return summed.groupBy(*key_cols).agg(vector.alias("embedding"))


def _assign_child_cells(
    df: DataFrame, centroids: DataFrame, grid: DataFrame, selector: CellSelector
) -> DataFrame:
    """Assign rows to child cells. Python returns each row once with a list of cells, which Spark explodes."""
    passthrough_cols = df.drop(*_ASSIGNMENT_COLUMNS).columns
    assignments_col = (
        F.lit(None).cast("array<struct<cell: bigint, distance: double>>").alias("steps")
    )
    schema = df.select(*passthrough_cols, assignments_col).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def assign_cells(members: pa.Table, tile_centroids: pa.Table) -> pa.Table:
        if not len(members) or not len(tile_centroids):
            return arrow_schema.empty_table()
        sorted_centroids = tile_centroids.sort_by("child")
        arrays = []
        child_ids = sorted_centroids["child"].to_numpy()
        centroid_matrix = to_unit_matrix(sorted_centroids["embedding"])
        for batch in iter_batch_slices(len(members), sum(centroid_matrix.shape)):
            cosines = to_unit_matrix(members["embedding"][batch]) @ centroid_matrix.T
            row_idx, centroid_idx = np.nonzero(selector(cosines, centroid_matrix))
            fields = child_ids[centroid_idx], _cosine_to_distance(
                cosines[row_idx, centroid_idx]
            )
            offsets = np.searchsorted(row_idx, np.arange(len(cosines) + 1))
            arrays.append(
                pa.ListArray.from_arrays(
                    offsets, pa.StructArray.from_arrays(fields, _ASSIGNMENT_COLUMNS)
                )
            )
        return (
            members.select(passthrough_cols)
            .append_column("steps", pa.chunked_array(arrays))
            .cast(arrow_schema)
        )

    assigned = map_tiles(df, centroids, grid, assign_cells, schema)
    return materialize(
        assigned.select(*passthrough_cols, F.inline("steps")).select(*df.columns)
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * cosines))


def _boundary_distances(cosines: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return each point's distance to the hyperplane between its nearest centroid and each other one."""
    margins = cosines.max(axis=1, keepdims=True) - cosines
    nearest = centroids[cosines.argmax(axis=1)]
    squared_norms = (centroids**2).sum(axis=1)
    centroid_distances = np.sqrt(
        np.maximum(
            1e-12,
            (nearest**2).sum(axis=1, keepdims=True)
            + squared_norms
            - 2 * nearest @ centroids.T,
        )
    )
    return (margins - 1e-9) / centroid_distances


def _nearest_cell_selector(count: int) -> CellSelector:
    def select_cells(cosines: np.ndarray, _: np.ndarray) -> np.ndarray:
        selected = np.zeros(cosines.shape, bool)
        for _ in range(count):
            selected[
                np.arange(len(cosines)),
                np.where(selected, -np.inf, cosines).argmax(axis=1),
            ] = True
        return selected

    return select_cells


def within(distance: float) -> CellSelector:
    """Return a selector for all cells that may hold a point within ``distance`` of the normalized embedding."""
    return (
        lambda cosines, centroids: _boundary_distances(cosines, centroids) <= distance
    )


def _multi_probe_selector(count: int, reach: float) -> CellSelector:
    def select_cells(cosines: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        is_close = (
            _boundary_distances(cosines, centroids)
            <= reach * _cosine_to_distance(cosines.max(axis=1))[:, None]
        )
        return is_close | _nearest_cell_selector(count)(cosines, centroids)

    return select_cells


def find_approximate_matches(
    requests: DataFrame,
    chunks: DataFrame,
    dimensions: int,
    count: int = CONTEXT_CHUNKS,
    num_stddevs: float = 1.5,
) -> DataFrame:
    """Find approximate nearest chunks across all collections by probing only the cells near each request.

    A neighbour is about as far away as the nearest centroid, and a displacement of length r in d dimensions
    rarely extends more than ``num_stddevs`` times r / sqrt(d) towards any one boundary.
    """
    index, indexed_chunks = build_index(
        select_valid_embeddings(chunks, dimensions, "chunk_id"), "chunk_id"
    )
    queries = select_valid_embeddings(requests, dimensions, "request_id")
    probes = index.probe(
        queries, "request_id", count, reach=num_stddevs / math.sqrt(dimensions)
    )
    cell_matches = find_vector_matches(
        probes, indexed_chunks, dimensions, count, within=["cell"]
    )
    return top_n_per_key(
        cell_matches,
        ["request_id"],
        [F.desc("similarity"), "chunk_id"],
        count,
        "chunk_rank",
    )
