import bisect
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from faultlens.llm import queries
from faultlens.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    build_id_encoder,
    pack_pieces,
)
from faultlens.llm.packing_plan import plan_packing
from faultlens.llm.vocabularies import resolve_tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, edge_case_texts, documents
from tests.support import assert_same_rows, create_df, collect_sorted_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_COUNTS = strategies.integers(0, 10**12) | strategies.just(1)


def serialize_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def compute_expected_pieces(rows, capacity):
    """Return ``(doc_id, piece, start, length, ids)`` rows, split from the end so only the first piece can be short."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    pieces = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, end in enumerate(sorted(range(len(ids), 0, -capacity))):
            start = max(0, end - capacity)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    serialize_token_ids(ids[start:end]),
                )
            )
    return pieces


def validate_and_count_sequences(packed, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(bin_index)
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


@given(strategies.dictionaries(strategies.integers(1, 40), PIECE_COUNTS))
@settings(deadline=None, derandomize=True)
def test_plan_packs_every_piece_exactly_once(counts):
    packed_counts = Counter()
    for pattern, repeats in plan_packing(counts, 40):
        assert repeats > 0 and sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(counts)


def test_exact_complements_use_fewer_sequences_than_best_fit():
    counts = {44: 6, 28: 12, 32: 6, 34: 12}
    plan = plan_packing(counts, 100)
    assert all(sum(pattern.elements()) == 100 for pattern, _ in plan)
    assert (
        sum(repeats for _, repeats in plan)
        == 12
        < best_fit_decreasing(Counter(counts).elements(), 100)
    )


def test_complement_requires_enough_available_pieces():
    assert plan_packing({70: 1, 10: 3}, 100) == [({70: 1, 10: 3}, 1)]
    assert plan_packing({70: 1, 10: 2, 25: 1}, 100) == [
        ({70: 1, 25: 1}, 1),
        ({10: 2}, 1),
    ]


def test_short_pieces_are_packed_with_long_pieces_first():
    assert plan_packing({1500: 1000, 512: 1000}, 2048) == [({1500: 1, 512: 1}, 1000)]


@pytest.mark.parametrize("median", [20, 200, 700, 1500])
def test_plan_is_as_efficient_as_best_fit(median):
    rng = random.Random(median)
    lengths = [
        min(2048, 1 + int(median * rng.lognormvariate(0, 0.8))) for _ in range(5000)
    ]
    n_sequences = sum(repeats for _, repeats in plan_packing(Counter(lengths), 2048))
    assert n_sequences <= 1.001 * best_fit_decreasing(lengths, 2048)


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(name):
    encode = build_id_encoder(Path(resolve_tokenizer_path(name)).read_bytes())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))

    @given(strategies.lists(edge_case_texts, min_size=1, max_size=4))
    @settings(max_examples=400, deadline=None, derandomize=True)
    def check(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(texts) == list(map(serialize_token_ids, expected))

    check()


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        capacity=64,
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'extra' AS offset", "'extra' AS count"), capacity=64
    )
    assert_same_rows(
        collect_sorted_rows(packed_df, *pieces_df.columns),
        compute_expected_pieces(EDGE_CASE_ROWS, 64),
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    assert sorted(sequences) == list(range(validate_and_count_sequences(packed_df, 64)))
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_empty_table(spark):
    assert collect_sorted_rows(queries.packing_layout(documents(spark, []))) == []


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(
            create_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 9)]),
            capacity=8,
        )


def test_full_corpus_packs_near_lower_bound(spark, data_dir, corpus):
    packed = queries.packed_sequences(spark, data_dir).toArrow()
    expected = compute_expected_pieces(
        [(row["doc_id"], row["text"]) for row in corpus], 2048
    )
    assert_same_rows(
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32"),
        [(*piece, zlib.crc32(ids)) for *piece, ids in expected],
    )
    assert (
        validate_and_count_sequences(packed, 2048)
        <= sum(piece[3] for piece in expected) / 2048 + 2
    )
