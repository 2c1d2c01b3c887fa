"""Build word shingle sets, ordered globally by document frequency with the rarest shingles first.

Every shingle of every document is counted. Each block of documents shuffles its partial counts, packed as
arrays, to hash partitions (the ``shelf`` column) and receives a one-byte rarity score per shingle. A shingle
that occurs in only one document cannot match, so it is dropped and only counts towards the set size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from faultlens.llm.corpus import (
    document_key,
    partition_into_blocks,
    checkpoint_to_storage,
)

PARITY_WORDS = 8

_COUNT_SCHEMA = pa.schema(
    {
        "shelf": pa.int32(),
        "asker": pa.int32(),
        "slots": pa.binary(),
        "counts": pa.binary(),
    }
)
_RARITY_SCHEMA = pa.schema(
    {"asker": pa.int32(), "shelf": pa.int32(), "rarities": pa.binary()}
)
_PROFILE_SCHEMA = pa.schema(
    {
        "document": pa.struct({"doc_id": pa.int64(), "content": pa.int64()}),
        "size": pa.int64(),
        "node": pa.int64(),
        "fingerprint": pa.binary(),
        "n_shared": pa.int64(),
        "prefix": pa.list_(pa.int64()),
        "parity": pa.list_(pa.int64()),
        "shared": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle length in words and the minimum Jaccard similarity for two shingle sets to match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as ``(numerator, denominator)`` for exact integer comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def shared_prefix_length(size: int, n_shared: int, ratio: tuple[int, int]) -> int:
    """Return the prefix filter length: a similar set must contain one of this many leading shared shingles."""
    min_overlap = -(-size * ratio[0] // ratio[1])
    return max(0, n_shared - min_overlap + 1) if size else 0


def build_shingle_profiles(
    documents: DataFrame, config: SimilarityConfig, block_bytes: int = 8 << 20
) -> DataFrame:
    """Build and checkpoint one profile per input row, with its ``document`` key and shingle set ``size``.

    The remaining columns are null unless enough shingles occur in other documents for a match to be possible:
    a unique ``node`` id, the set's ``fingerprint``, the ``shared`` shingles as sorted 64-bit ranks, their
    count (``n_shared``) and ``prefix``, and a ``parity`` bitmap in which each shared shingle toggles one bit.
    """
    blocks, n_partitions = partition_into_blocks(
        documents, block_bytes, document_key().alias("document")
    )
    ratio = config.ratio()
    multipliers = np.array(
        [
            xxh3_64_intdigest(b"", position) | 1
            for position in range(config.shingle_words)
        ],
        "u8",
    )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        slots, counts = np.unique(
            _assign_counter_slots(_shingle_sets(block, multipliers), n_partitions),
            return_counts=True,
        )
        partition_ids, lengths = np.unique(slots >> 32, return_counts=True)
        packed_columns = (
            _cut(values.astype("<u4"), lengths) for values in (slots, counts)
        )
        block_ids = pa.repeat(block["block"][0], len(partition_ids))
        return pa.table(
            [partition_ids.astype("i4"), block_ids, *packed_columns],
            schema=_COUNT_SCHEMA,
        )

    def build_block_profiles(block: pa.Table, block_rarities: pa.Table) -> pa.Table:
        shingle_sets = _shingle_sets(block, multipliers)
        _, slot_indices = np.unique(
            _assign_counter_slots(shingle_sets, n_partitions), return_inverse=True
        )
        rarities = np.frombuffer(
            b"".join(block_rarities.sort_by("shelf")["rarities"].to_pylist()), np.uint8
        )
        rarities_per_set = np.split(
            rarities[slot_indices],
            np.cumsum([len(shingles) for shingles in shingle_sets]),
        )
        node_ids = count(block["block"][0].as_py() << 32)
        rows = [
            {"document": document, **_build_profile(node_id, shingles, rarity, ratio)}
            for document, node_id, shingles, rarity in zip(
                block["document"].to_pylist(), node_ids, shingle_sets, rarities_per_set
            )
        ]
        return pa.Table.from_pylist(rows, _PROFILE_SCHEMA)

    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block_shingles, from_arrow_schema(_COUNT_SCHEMA)
    )
    rarity_scores = partial_counts.groupBy("shelf").applyInArrow(
        _compute_rarities, from_arrow_schema(_RARITY_SCHEMA)
    )
    cogrouped = blocks.groupBy("block").cogroup(rarity_scores.groupBy("asker"))
    return checkpoint_to_storage(
        cogrouped.applyInArrow(build_block_profiles, from_arrow_schema(_PROFILE_SCHEMA))
    )


def _shingle_sets(block: pa.Table, multipliers: np.ndarray) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    shingle_sets = []
    for text in block["text"]:
        words = text.as_py().lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        if words:
            hashes = np.sort(np.convolve(hashes, multipliers[: len(words)], "valid"))
            hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
        shingle_sets.append(hashes)
    return shingle_sets


def _assign_counter_slots(
    shingle_sets: list[np.ndarray], n_partitions: int
) -> np.ndarray:
    """Map each shingle to a counter key: its partition in the upper 32 bits and its slot in the lower 32.

    The partition count scales with the corpus, so collisions are rare. A collision overestimates a shingle's
    frequency equally for all documents, so it causes no false negatives.
    """
    shingles = np.concatenate(shingle_sets)
    return (((shingles >> 32) % n_partitions) << 32) | (shingles & 0xFFFFFFFF)


def _cut(values: np.ndarray, lengths: Sequence[int]) -> list[bytes]:
    return [chunk.tobytes() for chunk in np.split(values, np.cumsum(lengths))[:-1]]


def _compute_rarities(parcels: pa.Table) -> pa.Table:
    """Sum one partition's partial counts into rarity scores: 0 for a single document, plus 3 per doubling."""
    slots = parcels["slots"].to_pylist()
    counts = parcels["counts"].to_pylist()
    _, slot_indices = np.unique(
        np.frombuffer(b"".join(slots), "<u4"), return_inverse=True
    )
    doc_frequencies = np.bincount(slot_indices, np.frombuffer(b"".join(counts), "<u4"))
    rarities = np.minimum(np.ceil(3 * np.log2(doc_frequencies)), 127).astype(np.uint8)[
        slot_indices
    ]
    packed_rarities = _cut(rarities, [len(chunk) // 4 for chunk in slots])
    return pa.table(
        [parcels["asker"], parcels["shelf"], packed_rarities], schema=_RARITY_SCHEMA
    )


def _build_profile(
    node_id: int, shingles: np.ndarray, rarities: np.ndarray, ratio: tuple[int, int]
) -> dict:
    prefix_length = shared_prefix_length(
        len(shingles), np.count_nonzero(rarities), ratio
    )
    if not prefix_length:
        return {"size": len(shingles)}
    ranks = (rarities.astype(np.uint64) << 56) | (shingles >> 8)
    shared = np.sort(ranks[rarities > 0].astype("<i8"))
    bit_counts = np.bincount(shared % (64 * PARITY_WORDS), minlength=64 * PARITY_WORDS)
    return {
        "size": len(shingles),
        "node": node_id,
        "fingerprint": xxh3_128_digest(shingles.tobytes()),
        "n_shared": len(shared),
        "prefix": shared[:prefix_length],
        "parity": np.packbits(bit_counts & 1).view(np.int64),
        "shared": shared.tobytes(),
    }
