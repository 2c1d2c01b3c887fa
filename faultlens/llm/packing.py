"""Pack tokenized documents into as few training sequences as possible."""

import codecs
import json
import re
import string
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from faultlens.llm.corpus import checkpoint_to_storage, text_or_empty
from faultlens.llm.packing_plan import Pattern, plan_packing
from faultlens.llm.vocabularies import (
    RunCache,
    split_into_runs,
    cache_per_worker,
    iter_batch_slices,
)
from faultlens.operators.hot_keys import with_exclusive_prefix_sum

_ID_BYTES = 4
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        "length first_rank end_rank repeats sequence offset".split(), pa.int64()
    )
)
_RANK, _SLOT = "_packing_rank", "_packing_slot"
# Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into ``(doc_id, piece, start, length, ids)`` rows.

    Only documents longer than ``capacity`` are split, and only the first piece may be shorter than that.
    ``ids`` holds little-endian uint32 values. ``tokenizer_path`` points to a ``tokenizers`` JSON file.

    A null or empty text produces one piece containing only the EOS token. Every row is treated as a
    document, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: build_id_encoder(tokenizer_json)
    )
    eos_bytes = eos_id.to_bytes(_ID_BYTES, "little")

    def split_into_pieces(doc_id: int | None, ids: bytes) -> Iterator[dict]:
        n_tokens, start = len(ids) // _ID_BYTES, 0
        for piece, stop in enumerate(
            range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
        ):
            piece_ids = ids[start * _ID_BYTES : stop * _ID_BYTES]
            yield {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": stop - start,
                "ids": piece_ids,
            }
            start = stop

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                pieces, rows = [], batch[batch_slice].to_pydict()
                for doc_id, ids in zip(rows["doc_id"], get_encoder()(rows["text"])):
                    pieces += split_into_pieces(doc_id, ids + eos_bytes)
                yield pa.RecordBatch.from_pylist(pieces, _PIECE_SCHEMA)

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECE_SCHEMA))


def build_id_encoder(tokenizer_json: bytes) -> Callable[[list[str]], list[bytes]]:
    """Build a function that encodes texts as packed token ids, caching results per word where safe."""
    spec = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    if not _can_tokenize_per_word(spec):
        return lambda texts: list(map(encode, texts))
    special_tokens = [token["content"] for token in spec["added_tokens"]]
    has_special_token = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).search
    # The pre-tokenizer never splits a run of Latin letters, so pass those directly to the BPE model.
    is_single_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+").fullmatch
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize_word = tokenizer.model.tokenize

    def encode_run(run: str) -> bytes:
        if is_single_word(run):
            tokens = tokenize_word(
                codecs.charmap_decode(run.encode(), "strict", _BYTE_SYMBOLS)[0]
            )
        elif has_special_token(run):
            return encode(run)
        else:
            tokens = [
                token for word, _ in pre_tokenize(run) for token in tokenize_word(word)
            ]
        return array("I", [token.id for token in tokens]).tobytes()

    boundary_table = _build_word_boundary_table(special_tokens)
    cache = RunCache(encode_run)

    def encode_batch(texts: list[str]) -> list[bytes]:
        runs = split_into_runs(texts, boundary_table)
        ids = pa.array(map(cache.__getitem__, runs.distinct), pa.large_binary()).take(
            runs.numbers
        )
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(runs.borders, ids), pa.scalar(b"", ids.type)
        )
        return joined.to_pylist()

    return encode_batch


def _build_word_boundary_table(special_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer splits in any context."""
    whitespace_last_bytes = {
        chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
    }
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[
        np.ix_(
            [byte for byte in range(256) if byte not in whitespace_last_bytes],
            list(b" \t\r\n"),
        )
    ] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in special_tokens:
        for pair in pairwise(token.encode()):
            is_boundary[pair] = False
    return is_boundary


def _can_tokenize_per_word(spec: dict) -> bool:
    """Check that the tokenizer splits only on the byte-level regex and its special tokens need no context."""
    token_checks = (
        not (
            token["rstrip"]
            or token["single_word"]
            or re.search(r"\s|^\w+$", token["content"])
        )
        for token in spec["added_tokens"]
    )
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token_checks)
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Packing is global across the corpus. Only the length histogram (at most ``capacity`` rows) is collected
    to the driver; the resulting plan has a few patterns per length and is broadcast. Each piece is then
    assigned a position based on its rank among pieces of the same length. The result is deterministic.

    Sequences are numbered from 0 and have no gaps. Duplicate rows are packed separately, and empty input
    gives empty output. Other columns pass through; existing ``sequence_id`` and ``offset`` are replaced.
    """
    pieces = checkpoint_to_storage(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    ranked = with_exclusive_prefix_sum(
        pieces, _RANK, "length", F.struct("doc_id", "piece"), F.lit(1)
    )
    slots = _build_slots(pieces.sparkSession, plan_packing(counts, capacity))
    rank, slot = F.col(_RANK), F.col(_SLOT)
    join_condition = (F.col("length") == slot["length"]) & rank.between(
        slot["first_rank"], slot["end_rank"] - 1
    )
    # Assign ranks to sequences round-robin to keep copies of the same document apart.
    rank_in_slot = rank - slot["first_rank"]
    return ranked.join(F.broadcast(slots), join_condition).select(
        *(f"`{name}`" for name in pieces.columns),
        (slot["sequence"] + rank_in_slot % slot["repeats"]).alias("sequence_id"),
        (
            slot["offset"] + F.floor(rank_in_slot / slot["repeats"]) * slot["length"]
        ).alias("offset"),
    )


def _build_slots(spark: SparkSession, plan: list[Pattern]) -> DataFrame:
    """Build one row per pattern and length, with its piece rank range and its first sequence and offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pieces, repeats in plan:
        offset = 0
        for length, count in pieces.items():
            slot = (
                length,
                next_rank[length],
                next_rank[length] + count * repeats,
                repeats,
                sequence_id,
                offset,
            )
            slots.append(dict(zip(_SLOT_SCHEMA.names, slot)))
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return spark.createDataFrame(pa.Table.from_pylist(slots, _SLOT_SCHEMA)).select(
        F.struct("*").alias(_SLOT)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in offset order, returning ``(sequence_id, ids, doc_ids, offsets)``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    boundary_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), *boundary_columns)
