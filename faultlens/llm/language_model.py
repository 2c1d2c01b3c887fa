"""Text scoring using prediction by partial matching (PPM; Cleary and Witten 1984, Moffat 1990).

Text is normalized by lowercasing A-Z, joining words with single spaces and appending an end marker. Each
byte is predicted from the longest context seen in training. If the byte never followed that context, the
model escapes to the next shorter one and excludes the bytes it has just ruled out. Escape probabilities
are estimated with method C, and shorter contexts are counted with update exclusion.

The trie is stored as a DataFrame. A node's key is a sentinel 1 bit followed by the bytes of its n-gram, so
dropping the low byte gives the parent's key. Words are counted in the same pass for a unigram baseline,
using their 63-bit hashes as negative keys. Neither table is capped in size or collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from faultlens.llm.corpus import (
    partition_into_blocks,
    checkpoint_to_storage,
    text_or_empty,
)
from faultlens.operators.hot_keys import salted_join

_ALPHABET_SIZE = 256
# Words never contain whitespace, so these two bytes are safe to use as start padding and the end marker.
_START, _END = b"\t", b"\n"
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_KEYS_PER_STEP = 1 << 21
_KEYS_PER_TALLY = 1 << 20
_ROW_OVERHEAD = 16
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "n_bytes": pa.int64(),
        "score": pa.float64(),
    }
)

# Distinct keys in ascending order, and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model with a unigram baseline. All logarithms are base 10.

    ``trie`` has columns ``(key, log_p, log_escape)``: the probability of the n-gram's last byte given the
    preceding bytes, and the backoff weight for bytes never seen after the full n-gram. ``words`` has
    columns ``(key, count)``.
    """

    order: int
    trie: DataFrame
    words: DataFrame
    n_tokens: int
    n_distinct: int


def train_language_model(documents: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model on ``text`` by counting each word, and each byte in contexts of up to ``order`` bytes.

    Null text is treated as empty, and duplicate rows are counted each time. Empty input produces a model
    with a uniform distribution over bytes.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be between 0 and 6")

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _iter_key_counts(
            (text for batch in batches for text in batch["text"]), order
        ):
            yield from pa.table({"key": keys, "count": counts}).to_batches(1 << 16)

    texts = documents.select(text_or_empty().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_keys, "key long, count long")
    counts = checkpoint_to_storage(
        partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    )
    word_counts = counts.where("key < 0")
    n_tokens, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
    return LanguageModel(
        order,
        _build_trie(counts.where("key > 0"), order),
        word_counts,
        n_tokens or 0,
        n_distinct,
    )


def _suffix(key: Column, length: Column) -> Column:
    """Return the key for the last ``length`` bytes of an n-gram."""
    sentinel_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return sentinel_bit + key.bitwiseAND(sentinel_bit - 1)


def _build_trie(highest_order_counts: DataFrame, order: int) -> DataFrame:
    """Build the probability trie from the highest-order n-gram counts. At most 256 rows share any join key."""
    key, length = F.col("key"), F.col("length")
    levels = [highest_order_counts.withColumn("length", F.lit(order + 1))]
    for _ in range(order):
        # Update exclusion: a shorter context counts a byte once per longer context that escaped on it.
        suffixes = (
            levels[-1]
            .select(_suffix(key, length - 1), length - 1)
            .toDF("key", "length")
        )
        levels.append(suffixes.groupBy("key", "length").count())
    ngrams = checkpoint_to_storage(
        reduce(lambda acc, level: acc.unionByName(level), levels)
    )
    ngrams = ngrams.withColumns(
        {"context": F.shiftright(key, 8), "vine": _suffix(key, length - 1)}
    )

    suffix_counts = ngrams.select(
        key.alias("vine"), F.col("count").alias("count_below")
    )
    contexts = ngrams.join(suffix_counts, "vine", "left").groupBy(
        "context", (length - 1).alias("length")
    )
    contexts = checkpoint_to_storage(
        contexts.agg(
            F.count("*").alias("escapes"),
            (F.sum("count") + F.count("*")).alias("mass"),
            F.sum(F.coalesce("count_below", F.lit(1))).alias("excluded"),
        )
    )
    # Any byte seen after a context was also seen after its suffix ("vine" is the suffix link). Excluding
    # those bytes from the suffix rescales all other outcomes by the same factor, which is included in the
    # escape weight. Escaping from the root falls back to a count of 1 for every byte.
    suffix_masses = contexts.select(
        F.col("context").alias("vine"), F.col("mass").alias("mass_below")
    )
    suffix_link = F.when(length > 0, _suffix(F.col("context"), length - 1))
    suffix_mass = F.coalesce("mass_below", F.lit(_ALPHABET_SIZE))
    escape_weight = (
        F.col("escapes")
        / F.col("mass")
        * suffix_mass
        / (suffix_mass - F.col("excluded"))
    )
    escapes = contexts.withColumn("vine", suffix_link).join(
        suffix_masses, "vine", "left"
    )
    escapes = escapes.select(
        F.col("context").alias("key"), F.log10(escape_weight).alias("log_escape")
    )
    log_probs = ngrams.join(contexts.select("context", "mass"), "context")
    log_probs = log_probs.select(
        "key", F.log10(F.col("count") / F.col("mass")).alias("log_p")
    )
    return checkpoint_to_storage(log_probs.join(escapes, "key", "full"))


def score_documents(
    documents: DataFrame, model: LanguageModel, block_bytes: int = 32 << 20
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, n_bytes, score)`` for each document's full text.

    ``score`` is the log10 probability of the ``n_bytes`` encoded bytes, including the end marker; its
    negative is the code length. Tokens are the words plus one end marker, ``n_known`` of which occurred in
    training. ``base_score`` is their unigram log10 probability with additive smoothing of 0.5.

    Each block of documents looks up each distinct key once, so frequent words do not become hot keys.
    Null text is treated as empty. Every row is scored on its text only, including duplicates and rows
    with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    order = model.order
    smoothed_total = model.n_tokens + 0.5 * (model.n_distinct + 1)
    oov_log_prob = math.log10(0.5 / smoothed_total)

    def extract_block_keys(block: pa.Table) -> pa.Table:
        keys, _ = _merge_key_counts(_iter_key_counts(block["text"], order))
        return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def score_block(block: pa.Table, lookup_table: pa.Table) -> pa.Table:
        find_indices = _build_key_lookup(lookup_table["key"].to_numpy())
        # Missing keys get index -1, which selects the out-of-vocabulary log probability appended here.
        log_probs = np.append(lookup_table["log_p"].to_numpy(), oov_log_prob)
        batch_results = []
        for keys, lengths in _iter_key_batches(block["text"], order):
            indices = find_indices(keys)
            starts = np.cumsum(lengths) - lengths
            n_found = np.add.reduceat(indices >= 0, starts)
            log_p = np.add.reduceat(log_probs.take(indices), starts)
            (n_tokens, n_bytes), (base_score, score) = np.split(lengths, 2), np.split(
                log_p, 2
            )
            batch_results.append(
                (n_tokens, n_found[: len(n_tokens)], base_score, n_bytes, score)
            )
        return pa.table(
            [block["doc_id"], *map(np.concatenate, zip(*batch_results))],
            schema=_SCORE_SCHEMA,
        )

    blocks, _ = partition_into_blocks(
        documents, block_bytes, F.col("doc_id").cast("long")
    )
    block_keys = checkpoint_to_storage(
        blocks.groupBy("block").applyInArrow(extract_block_keys, "asker int, key long")
    )
    word_log_probs = model.words.select(
        "key", F.log10((F.col("count") + 0.5) / smoothed_total).alias("log_p")
    )
    byte_log_probs = checkpoint_to_storage(
        _compute_byte_log_probs(
            block_keys.where("key > 0").select("key").distinct(), model
        )
    )
    block_log_probs = block_keys.join(word_log_probs.unionByName(byte_log_probs), "key")
    cogrouped = blocks.groupBy("block").cogroup(block_log_probs.groupBy("asker"))
    return cogrouped.applyInArrow(score_block, from_arrow_schema(_SCORE_SCHEMA))


def _compute_byte_log_probs(ngrams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(key, log_p)`` for the last byte of each n-gram.

    Backs off to the longest context in which the byte was seen, adding the log escape weight at each step.
    """
    length = F.explode(F.sequence(F.lit(1), F.lit(model.order + 1))).alias("length")
    suffixes = ngrams.select(F.col("key").alias("path"), length)
    suffixes = suffixes.withColumn("key", _suffix(F.col("path"), F.col("length")))
    nodes = (
        suffixes.select("key")
        .distinct()
        .join(model.trie.select("key", "log_p"), "key", "left")
    )
    contexts = model.trie.select(F.col("key").alias("context"), "log_escape")
    nodes = nodes.withColumn("context", F.shiftright("key", 8)).join(
        contexts, "context", "left"
    )
    nodes_by_length = F.sort_array(
        F.collect_list(F.struct("length", "log_p", "log_escape"))
    )
    log_p = F.aggregate(
        nodes_by_length,
        F.lit(-math.log10(_ALPHABET_SIZE)),
        lambda acc, node: F.coalesce(node["log_p"], node["log_escape"] + acc, acc),
    )
    return (
        salted_join(suffixes, nodes, "key", "path")
        .groupBy("path")
        .agg(log_p)
        .toDF("key", "log_p")
    )


def _iter_key_batches(
    texts: Iterable[pa.BinaryScalar], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Normalize case and whitespace, then yield the result of ``_keys`` for each batch of texts."""
    batch, batch_bytes = [], 0
    for text in texts:
        normalized = text.as_py().translate(_NORMALIZATION_TABLE).strip()
        while b"  " in normalized:
            normalized = normalized.replace(b"  ", b" ")
        batch.append(normalized)
        batch_bytes += len(normalized) + _ROW_OVERHEAD
        if batch_bytes >= _KEYS_PER_STEP:
            yield _keys(batch, order)
            batch, batch_bytes = [], 0
    if batch:
        yield _keys(batch, order)


def _keys(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat key array and its segment lengths: each text's tokens, then each text's byte n-grams."""
    token_keys, n_tokens = _token_keys(texts)
    reversed_texts = (_END + text[::-1] + _START * 7 for text in texts)
    windows = list(map(_eight_byte_windows, reversed_texts))
    keys = np.concatenate([token_keys, *windows])
    sentinel_bit = 1 << 8 * (order + 1)
    ngram_keys = keys[len(token_keys) :]
    ngram_keys &= sentinel_bit - 1
    ngram_keys |= sentinel_bit
    return keys.view(np.int64), np.append(n_tokens, list(map(len, windows)))


def _token_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and end markers, and the token count of each text.

    A word of up to 16 bytes is identified by its length and its first and last eight bytes, so hashing
    can be vectorized. Only longer words are hashed individually.
    """
    buffer = b" ".join(
        [b"", *(part for text in texts for part in (text, _END) if part), bytes(8)]
    )
    byte_values = np.frombuffer(buffer, np.uint8)
    windows = _eight_byte_windows(buffer)
    space_offsets = np.flatnonzero(byte_values == ord(" "))
    starts = space_offsets[:-1] + 1
    stops = space_offsets[1:]
    lengths = (stops - starts).view(np.uint64)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    heads = windows[starts] << excess_bits
    tails = windows[np.maximum(starts, stops - 8)] << excess_bits
    hashes = pd.util.hash_array(
        pd.util.hash_array(heads) + tails + lengths * _GOLDEN_RATIO
    )
    long_word_indices = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_word_indices].tolist(), stops[long_word_indices].tolist())
    hashes[long_word_indices] = np.fromiter(
        (xxh3_64_intdigest(buffer[start:stop]) for start, stop in spans), np.uint64
    )
    return hashes | (1 << 63), np.diff(
        np.flatnonzero(byte_values[starts] == ord(_END)), prepend=-1
    )


def _eight_byte_windows(data: bytes) -> np.ndarray:
    """Return all sliding eight-byte windows as little-endian uint64 values."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _iter_key_counts(
    texts: Iterable[pa.BinaryScalar], order: int
) -> Iterator[KeyCounts]:
    """Yield partial key counts in chunks of bounded size. Sorting is faster here than hashing."""
    partial_counts = []
    for keys, _ in _iter_key_batches(texts, order):
        partial_counts.append(np.unique(keys, return_counts=True))
        if sum(len(keys) for keys, _ in partial_counts) >= 2 * _KEYS_PER_TALLY:
            partial_counts = [_merge_key_counts(partial_counts)]
            if len(partial_counts[0][0]) >= _KEYS_PER_TALLY:
                yield partial_counts.pop()
    if partial_counts:
        yield _merge_key_counts(partial_counts)


def _merge_key_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = keys.argsort(kind="stable")
    keys = keys[sort_indices]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts[sort_indices], starts)


def _build_key_lookup(known_keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps keys to their indices in ``known_keys``, or -1 if missing.

    A single probe of a sparse hash table resolves most keys. Collisions and misses fall back to a pandas index.
    """
    hash_bits = len(known_keys).bit_length() + 2
    fallback_index = pd.Index(known_keys)

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _GOLDEN_RATIO) >> (64 - hash_bits)).view(
            np.int64
        )

    hash_table = np.zeros(1 << hash_bits, np.int32)
    hash_table[hash_to_slots(known_keys)] = np.arange(len(known_keys))

    def find_indices(keys: np.ndarray) -> np.ndarray:
        indices = hash_table.take(hash_to_slots(keys))
        misses = np.flatnonzero(known_keys.take(indices) != keys)
        indices[misses] = fallback_index.get_indexer(keys[misses])
        return indices

    return find_indices
