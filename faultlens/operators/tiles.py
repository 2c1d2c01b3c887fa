"""Exact top-k search between two DataFrames, computed in tiles of bounded size.

Within each group, both sides are split into slices of about ``TILE_ROWS`` rows. A task scores a tile
(one slice from each side) as a matrix and emits only the top matches. The cross product is never
materialized as rows, and a heavily skewed group just produces more tiles.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlens.functions.portions import get_row_batch_slices
from faultlens.operators.ranking import top_n_per_key
from faultlens.sources.scratch import materialize

TILE_ROWS = 8_192

# Tiles are scored in batches of about this many pairs, so that each batch fits in the CPU cache.
_MAX_PAIRS_PER_BATCH = 1 << 18

_CONTENT_HASH_COLUMN = "_tile_content"

TileFunction = Callable[[pa.Table, pa.Table], pa.Table]
Scorer = Callable[[pa.Table, pa.Table], Callable[[slice], np.ndarray]]


def quantize_scores(scores: np.ndarray | float) -> np.ndarray:
    """Scale scores by 1e6 and round, so that floating-point summation order does not affect comparisons."""
    return np.floor(scores * 1e6 + 0.5)


def iter_batch_slices(num_rows: int, num_cols: int) -> Iterator[slice]:
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // num_cols)
    return (
        slice(start, min(start + batch_size, num_rows))
        for start in range(0, num_rows, batch_size)
    )


def compute_tile_grid(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int
) -> DataFrame:
    """Compute each group's number of slices per side, as ``left_slices`` and ``right_slices``."""
    sides = {"left": left, "right": right}
    is_presliced = "slice" in left.columns
    columns = [*keys, "slice"] if is_presliced else keys

    def count_slices(side: str) -> Column:
        is_on_side = F.col("side") == side
        if is_presliced:
            return F.max(F.when(is_on_side, F.col("slice") + 1).otherwise(0))
        return F.ceil(F.count_if(is_on_side) / tile_rows)

    left_tagged, right_tagged = (
        df.select(*columns, F.lit(side).alias("side")) for side, df in sides.items()
    )
    slice_counts = [count_slices(side).alias(f"{side}_slices") for side in sides]
    return materialize(
        left_tagged.unionByName(right_tagged).groupBy(*keys).agg(*slice_counts)
    )


def map_tiles(
    left: DataFrame,
    right: DataFrame | None,
    grid: DataFrame,
    work: TileFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``work`` to each tile, covering every left-right row pair of a ``grid`` group exactly once.

    If ``right`` is None, ``left`` is paired with itself and symmetric tiles are skipped. Rows are
    hash-partitioned into slices unless both sides have a ``slice`` column, in which case a left row
    is only paired with the same or earlier slices.
    """
    sides = {"left": left, "right": left if right is None else right}
    keys = grid.drop("left_slices", "right_slices").columns
    is_presliced = "slice" in left.columns
    if keys:
        sides_with_counts = {side: df.join(grid, keys) for side, df in sides.items()}
    else:
        slice_counts = {
            name: F.lit(count).cast("bigint")
            for name, count in grid.first().asDict().items()
        }
        sides_with_counts = {
            side: df.withColumns(slice_counts) for side, df in sides.items()
        }

    def group_by_tile(side: str, other_side: str) -> GroupedData:
        columns = sides[side].columns
        slice_id = (
            F.col("slice")
            if is_presliced
            else F.pmod(F.xxhash64(*columns), F.col(f"{side}_slices"))
        )
        other_slice_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)
        )
        replicated = (
            sides_with_counts[side]
            .where(F.least("left_slices", "right_slices") > 0)
            .select(
                *columns,
                slice_id.alias(f"{side}_slice"),
                other_slice_ids.alias(f"{other_side}_slice"),
            )
        )
        if right is None or is_presliced:
            replicated = replicated.where(F.col("left_slice") >= F.col("right_slice"))
        # toDF assigns new attribute IDs, avoiding ambiguous columns when both sides share a source.
        return replicated.toDF(*replicated.columns).groupBy(
            *keys, "left_slice", "right_slice"
        )

    return (
        group_by_tile("left", "right")
        .cogroup(group_by_tile("right", "left"))
        .applyInArrow(work, schema)
    )


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    *,
    within: Sequence[str],
    query_ids: Sequence[str],
    item_ids: Sequence[str],
    scorer: Scorer,
    count: int,
    carry: Sequence[str] = (),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top ``count`` items in each query's group, as query and item IDs, ``score`` and ``rank``.

    ``scorer(queries, items)`` prepares a tile and returns a function that scores a slice of its
    queries against all items, using ``-inf`` for ineligible items. Scores are compared to 6 decimal
    places, with ties broken by ascending ``item_ids``. ``carry`` lists additional item columns
    to return.
    """
    query_values = queries.drop(*[name for name in query_ids if name not in within])
    query_hash = _content_hash(query_values).alias(_CONTENT_HASH_COLUMN)
    fields = [
        *queries.select(query_hash).schema,
        *items.select(*item_ids, *carry).schema,
    ]
    schema = (
        StructType(fields).add("score", "double").add("rounded", "double").toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def search_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        if not len(tile_queries) or not len(tile_items):
            return arrow_schema.empty_table()
        item_order = pc.sort_indices(
            tile_items, [(name, "ascending") for name in item_ids]
        ).to_numpy()
        query_batches = (
            tile_queries[batch_slice]
            for batch_slice in get_row_batch_slices(tile_queries)
        )
        results = [
            _top_k_items(batch, tile_items, item_order, scorer, count)
            for batch in query_batches
        ]
        indices, scores = map(np.concatenate, zip(*results))
        is_match = scores > -np.inf
        matched_queries = tile_queries.select([_CONTENT_HASH_COLUMN]).take(
            np.nonzero(is_match)[0]
        )
        matched_items = tile_items.select([*item_ids, *carry]).take(
            item_order[indices[is_match]]
        )
        columns = [
            *matched_queries.columns,
            *matched_items.columns,
            scores[is_match],
            quantize_scores(scores[is_match]),
        ]
        return pa.table(columns, schema=arrow_schema)

    # Deduplicate before scoring: only the first ``count`` identical items can rank, and identical queries share results.
    hashed = items.withColumn(
        _CONTENT_HASH_COLUMN, _content_hash(items.drop(*item_ids, *carry))
    )
    candidates = top_n_per_key(
        hashed, [_CONTENT_HASH_COLUMN], item_ids, count, "copy"
    ).drop(_CONTENT_HASH_COLUMN, "copy")
    unique_queries = query_values.select("*", query_hash).dropDuplicates(
        [*within, _CONTENT_HASH_COLUMN]
    )
    matches = map_tiles(
        unique_queries,
        candidates,
        compute_tile_grid(unique_queries, candidates, within, tile_rows),
        search_tile,
        schema,
    )

    ranked = top_n_per_key(
        matches, [_CONTENT_HASH_COLUMN], [F.desc("rounded"), *item_ids], count, "rank"
    )
    return (
        queries.select(*query_ids, query_hash)
        .join(ranked, _CONTENT_HASH_COLUMN)
        .drop(_CONTENT_HASH_COLUMN, "rounded")
    )


def _content_hash(df: DataFrame) -> Column:
    """Return a 128-bit hash of each row's values, to avoid sorting or joining on vectors."""
    return F.struct(
        *[F.xxhash64(F.lit(half), *df.columns).alias(half) for half in ("high", "low")]
    )


def _top_k_items(
    queries: pa.Table, items: pa.Table, item_order: np.ndarray, scorer: Scorer, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` items as indices into ``item_order``, with their scores.

    Ties go to the lowest index. Items are copied and prepared for scoring one batch at a time.
    """
    indices = np.empty((len(queries), 0), np.int64)
    scores = np.empty((len(queries), 0))
    for item_slice in get_row_batch_slices(items):
        candidates = items.take(item_order[item_slice])
        score_fn, batch_k = scorer(queries, candidates), min(k, len(candidates))
        results = [
            _top_k_columns(score_fn(batch), batch_k)
            for batch in iter_batch_slices(len(queries), len(candidates))
        ]
        new_indices, new_scores = map(np.concatenate, zip(*results))
        indices = np.hstack([indices, new_indices + item_slice.start])
        scores = np.hstack([scores, new_scores])
        top_order = np.lexsort((indices, -quantize_scores(scores)))[:, :k]
        indices = np.take_along_axis(indices, top_order, axis=1)
        scores = np.take_along_axis(scores, top_order, axis=1)
    return indices, scores


def _top_k_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` column indices and scores. Ties at 6 decimals go to the lowest index."""
    indices = _top_k_indices(scores, min(k + 1, scores.shape[1]))
    # Quantizing costs more than the search, so only quantize full rows that have a tie at the top-k cutoff.
    cutoff_scores = quantize_scores(
        np.take_along_axis(scores, indices[:, [k - 1, -1]], axis=1)
    )
    is_tied = cutoff_scores[:, 0] == cutoff_scores[:, 1]
    indices = indices[:, :k]
    indices[is_tied] = _top_k_indices(quantize_scores(scores[is_tied]), k)
    return indices, np.where(
        indices < 0, -np.inf, np.take_along_axis(scores, indices, axis=1)
    )


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` largest values, or -1 once only ``-inf`` remains."""
    row_indices, selected = np.arange(len(values)), []
    for _ in range(k):
        max_indices = values.argmax(axis=1)
        selected.append((max_indices, values[row_indices, max_indices]))
        values[row_indices, max_indices] = -np.inf
    for max_indices, max_values in reversed(selected):
        values[row_indices, max_indices] = max_values
    return np.column_stack(
        [
            np.where(max_values > -np.inf, max_indices, -1)
            for max_indices, max_values in selected
        ]
    )
