"""Exact top-k search by inner product on a bit-sliced index (Rinfret, O'Neil and O'Neil, SIGMOD 2001).

A slice is a bitmap holding one bit of one dimension for every row in a block. Scores are accumulated
slice by slice with AND, OR and XOR, 64 rows per machine word, and only the top-k scores are decoded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlens.llm.corpus import checkpoint_to_storage

_BLOCK_VALUES = 1 << 21
_BLOCK_SCHEMA = pa.schema(
    {
        "ids": pa.binary(),
        "floors": pa.binary(),
        "width": pa.int32(),
        "slices": pa.binary(),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index with one row per block of vectors. Each component x is quantised to ``floor(scale * x)``."""

    blocks: DataFrame
    scale: float


def build_index(vectors: DataFrame, scale: float = 1024) -> BitSlicedIndex:
    """Build an index from ``(vec_id, embedding)`` rows without a shuffle. Other columns are ignored.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors,
    including empty ones, are zero-padded. Duplicate rows are indexed as separate candidates.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_dims = batch["embedding"].value_lengths().to_numpy().max(initial=1)
            rows_per_block = max(1, _BLOCK_VALUES // int(max_dims))
            for start in range(0, batch.num_rows, rows_per_block):
                rows = batch.slice(start, rows_per_block).sort_by("vec_id")
                block = _encode_block(
                    rows["vec_id"].to_numpy(), _quantise(rows["embedding"], scale)
                )
                yield pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)

    return BitSlicedIndex(
        checkpoint_to_storage(
            _filter_valid_vectors(vectors).mapInArrow(
                encode_batches, from_arrow_schema(_BLOCK_SCHEMA)
            )
        ),
        scale,
    )


def search(
    index: BitSlicedIndex, queries: DataFrame, k: int = 10, batch_queries: int = 512
) -> DataFrame:
    """Return up to k ``(query_id, rank, vec_id, score)`` rows per query, by highest integer inner product.

    Queries are ``(vec_id, embedding)`` rows, handled as in ``build_index`` but deduplicated.
    Rows with the query's own id are excluded. Ties are broken by ascending id, and ranks start at 1.
    Each query batch is cogrouped with each block, and each pair emits at most k rows per query. The
    result is empty if there are no queries or no blocks. A top-k score that overflows 64 bits raises
    an error.
    """
    queries = checkpoint_to_storage(_filter_valid_vectors(queries).distinct())
    scale = index.scale
    num_buckets = {
        "batch": queries.count() // batch_queries + 1,
        "stripe": max(1, index.blocks.count()),
    }

    def group_by_tile(
        df: DataFrame, hash_col: str, bucket_col: str, replica_col: str
    ) -> GroupedData:
        df = df.withColumn(
            bucket_col,
            F.pmod(F.xxhash64(hash_col), F.lit(num_buckets[bucket_col])).cast("int"),
        )
        df = df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_buckets[replica_col] - 1))),
        )
        return df.groupBy("batch", "stripe")

    def search_tile(query_batch: pa.Table, blocks: pa.Table) -> pa.Table:
        hits = []
        query_vectors = _quantise(query_batch["embedding"].combine_chunks(), scale)
        for i in range(blocks.num_rows):
            block = _Block(
                **blocks.select(_BLOCK_SCHEMA.names).slice(i, 1).to_pylist()[0]
            )
            for query_id, vector in zip(
                query_batch["vec_id"].to_pylist(), query_vectors
            ):
                hits += block.best(query_id, vector, k)
        return pa.Table.from_pylist(hits, _HIT_SCHEMA)

    tiles = group_by_tile(queries, "vec_id", "batch", "stripe").cogroup(
        group_by_tile(index.blocks, "ids", "stripe", "batch")
    )
    hits = tiles.applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return df.where(F.col("vec_id").isNotNull() & is_finite)


def _quantise(vectors: pa.ListArray, scale: float) -> np.ndarray:
    values = np.floor(vectors.flatten().to_numpy() * scale)
    if np.abs(values).max(initial=0) >= 2**61:
        raise OverflowError(
            "a component is too large for 64-bit arithmetic at this scale"
        )
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def _bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _encode_block(ids: np.ndarray, matrix: np.ndarray) -> dict:
    """Bit-slice a block as offsets from each dimension's minimum, so no sign bit is needed."""
    min_values = matrix.min(axis=0)
    offsets = (matrix - min_values).T
    width = max(1, int(offsets.max()).bit_length())
    slices = np.stack(
        [_pack_bitmap((offsets >> bit) & 1) for bit in range(width)], axis=1
    )
    return {
        "ids": ids.tobytes(),
        "floors": min_values.tobytes(),
        "width": width,
        "slices": slices.tobytes(),
    }


class _Block:
    """A single index block, with rows sorted by id."""

    def __init__(self, ids: bytes, floors: bytes, width: int, slices: bytes) -> None:
        self.ids = np.frombuffer(ids, "<i8")
        self.floors = np.frombuffer(floors, "<i8")
        self.width = width
        bitmaps = np.frombuffer(slices, "<u8").reshape(len(self.floors), width, -1)
        self.slices = np.stack([bitmaps, ~bitmaps])

    def best(self, query_id: int, query: np.ndarray, k: int) -> list[dict]:
        weights = query[: len(self.floors)]
        score_slices = self._weighted_sum(weights)
        top_rows = _select_top_k_rows(
            score_slices, _pack_bitmap(self.ids != query_id), k
        )
        # Negative weights use the complement, which is the offset from the maximum representable value.
        base_values = self.floors[: len(weights)] + (weights < 0) * (2**self.width - 1)
        base_score = sum(map(mul, weights.tolist(), base_values.tolist()))
        score_bits = (
            score_slices[:, top_rows // 64] >> (top_rows % 64).astype(np.uint64)
        ) & 1
        packed_scores = np.packbits(
            score_bits.T.astype(bool), axis=1, bitorder="little"
        )
        return [
            {
                "query_id": query_id,
                "vec_id": vec_id,
                "score": base_score + int.from_bytes(score_bytes, "little"),
            }
            for vec_id, score_bytes in zip(
                self.ids[top_rows].tolist(), packed_scores.tolist()
            )
        ]

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Compute the score slices, least significant first, by shift-and-add over each weight's set bits."""
        dims, shifts = np.nonzero((np.abs(weights)[:, None] >> np.arange(62)) & 1)
        signs = (weights[dims] < 0).astype(int)
        score_slices = []
        carries = []
        min_width = shifts.max(initial=0) + self.width
        while len(score_slices) < min_width or carries:
            bit_positions = len(score_slices) - shifts
            in_range = (bit_positions >= 0) & (bit_positions < self.width)
            addends = np.concatenate(
                [
                    self.slices[
                        signs[in_range], dims[in_range], bit_positions[in_range]
                    ],
                    *carries,
                ]
            )
            sum_bitmap, carries = _add_bitmaps(addends)
            score_slices.append(sum_bitmap)
        return np.stack(score_slices)


def _add_bitmaps(addends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps at one bit position with a tree of full adders. Return the sum bitmap and carries.

    Modifies ``addends`` in place.
    """
    carries = []
    while num_adders := len(addends) // 3:
        a = addends[:num_adders]
        b = addends[num_adders : 2 * num_adders]
        c = addends[2 * num_adders : 3 * num_adders]
        partial_sum = a ^ b
        carries.append((a & b) | (partial_sum & c))
        c ^= partial_sum
        addends = addends[2 * num_adders :]
    if len(addends) == 2:
        carries.append(addends[:1] & addends[1:])
    return np.bitwise_xor.reduce(addends, axis=0), carries


def _select_top_k_rows(
    score_slices: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the k highest-scoring candidate rows.

    Scans from the most significant slice, tracking confirmed top-k rows and rows tied at the cutoff.
    """
    confirmed = np.zeros_like(candidates)
    tied = candidates
    for bitmap in score_slices[::-1]:
        tentative = confirmed | (tied & bitmap)
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bitmap
        else:
            confirmed, tied = tentative, tied & ~bitmap
    # The remaining tied rows have equal scores. Rows are sorted by id, so the smallest ids come first.
    return np.concatenate([_bitmap_to_indices(confirmed), _bitmap_to_indices(tied)])[:k]
