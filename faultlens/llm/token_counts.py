"""Count BPE tokens without materializing token ids."""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultlens.llm.corpus import text_bytes, text_or_empty
from faultlens.llm.vocabularies import RunCache, split_into_runs, iter_batch_slices


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full ``text``, without adding BOS or EOS tokens.

    The tokenizer must be a SentencePiece ``.model`` with byte fallback or a byte-level ``tokenizers``
    ``.json``. Counts match those of the corresponding library. No shuffle is required.

    Null text is treated as empty. Every row is counted, including duplicates and rows without an id,
    and empty input gives empty output. Existing ``n_bytes`` and ``n_tokens`` columns are overwritten;
    other columns pass through.
    """
    content = Path(tokenizer_path).read_bytes()
    build_counter = (
        _build_byte_level_counter
        if tokenizer_path.endswith(".json")
        else _build_sentence_piece_counter
    )
    build_counter(
        content
    )  # Fail fast on an unsupported tokenizer, before any job starts.

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = build_counter(content)
        for texts in batches:
            counts = [
                count
                for batch_slice in iter_batch_slices(texts)
                for count in counter(texts[batch_slice].to_pylist())
            ]
            yield pa.array(counts, pa.int64())

    n_tokens = count_tokens_udf(F.make_valid_utf8(text_or_empty()))
    return documents.withColumns({"n_bytes": text_bytes(), "n_tokens": n_tokens})


def count_merges(
    symbols: list[str], ranks: Mapping[str, float], separator: str = ""
) -> int:
    """Apply all possible BPE merges (lowest rank first, leftmost on ties) and return the merge count.

    A pair's rank is ``ranks[left + separator + right]``. A linked list of symbols and a heap of
    candidate pairs keep the cost at O(n log n) for n symbols. ``symbols`` is mutated in place.
    """
    get_rank, n_symbols = ranks.get, len(symbols)
    # Each symbol is stored at its start index. A heap entry holds the start indices of its two symbols
    # and of the next one; it becomes stale once a merge changes any of these boundaries.
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(n_symbols - 1)
        if (rank := get_rank(symbols[left] + separator + symbols[left + 1])) is not None
    ]
    heapify(heap)
    next_index = list(range(1, n_symbols + 1))
    prev_index = list(range(-1, n_symbols - 1))
    n_merges = 0
    while heap:
        _, left, right, after = heappop(heap)
        if next_index[left] != right or next_index[right] != after:
            continue
        n_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        next_index[left], next_index[right] = after, -1
        before = prev_index[left]
        if (
            before >= 0
            and (rank := get_rank(symbols[before] + separator + merged)) is not None
        ):
            heappush(heap, (rank, before, left, after))
        if after < n_symbols:
            prev_index[after] = left
            if (rank := get_rank(merged + separator + symbols[after])) is not None:
                heappush(heap, (rank, left, after, next_index[after]))
    return n_merges


def _build_sentence_piece_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    """Build a character-level BPE token counter. Out-of-vocabulary characters fall back to UTF-8 bytes."""
    model = SentencePieceProcessor(model_proto=content)
    piece_ids = range(model.get_piece_size())
    ranks = {
        model.id_to_piece(piece_id): -model.get_score(piece_id)
        for piece_id in piece_ids
        if not (
            model.is_byte(piece_id)
            or model.is_control(piece_id)
            or model.is_unknown(piece_id)
        )
    }
    # Unigram models score pieces by log probability, and all user-defined symbols score zero.
    is_plain_bpe = (
        all(map(float.is_integer, ranks.values()))
        and list(ranks.values()).count(0) <= 1
    )
    if not is_plain_bpe or not any(map(model.is_byte, piece_ids)):
        raise ValueError(
            "expected a BPE model with byte fallback and without user-defined symbols"
        )

    # Replace SentencePiece's whitespace marker, which shares its first byte with many punctuation marks.
    ranks = {piece.replace("▁", " "): rank for piece, rank in ranks.items()}
    # Splitting between two characters is safe if their adjacent bytes never occur together in a piece.
    split_table = np.ones((256, 256), bool)
    split_table[:, 0x80:0xC0] = False
    for pair in {pair for piece in ranks for pair in pairwise(piece.encode())}:
        split_table[pair] = False

    def count_run_tokens(run: str) -> int:
        initial_count = sum(
            [1 if char in ranks else len(char.encode()) for char in run]
        )
        return initial_count - count_merges(list(run), ranks)

    cache = RunCache(count_run_tokens)

    def count_batch_tokens(texts: list[str]) -> list[int]:
        runs = split_into_runs(
            [model.normalize(text).replace("▁", " ") for text in texts], split_table
        )
        counts = np.fromiter(map(cache.__getitem__, runs.distinct), np.int64)
        return np.diff(
            np.append(0, counts[runs.numbers].cumsum())[runs.borders]
        ).tolist()

    return count_batch_tokens


def _build_byte_level_counter(content: bytes) -> Callable[[list[str]], list[int]]:
    """Build a byte-level BPE token counter. Each special token in the text counts as one token."""
    config = json.loads(content)
    tokenizer = Tokenizer.from_buffer(content)
    model = config["model"]
    is_byte_level = "ByteLevel" in json.dumps(config["pre_tokenizer"])
    has_unsupported_options = model.get("continuing_subword_prefix") or model.get(
        "ignore_merges"
    )
    if model["type"] != "BPE" or not is_byte_level or has_unsupported_options:
        raise ValueError("expected a plain BPE model over bytes")
    pairs = (
        pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]
    )
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    word_suffix = model.get("end_of_word_suffix") or ""
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    split_on_special_tokens = re.compile(
        "|".join(map(re.escape, special_tokens)) or "(?!)"
    ).split
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    cache = RunCache(
        lambda word: len(word)
        - count_merges([*word[:-1], word[-1] + word_suffix], ranks, " ")
    )

    def count_text_tokens(text: str) -> int:
        parts = split_on_special_tokens(text)
        return (
            len(parts)
            - 1
            + sum(
                cache[word]
                for part in parts
                for word, _ in pre_tokenize(normalize(part))
            )
        )

    return lambda texts: list(map(count_text_tokens, texts))
