from pathlib import Path

import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultlens.llm import queries, token_counts
from faultlens.llm.token_counts import count_merges, count_tokens
from faultlens.llm.vocabularies import RunCache, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    edge_case_texts,
    documents,
    get_physical_plan,
)
from tests.support import assert_same_rows, collect_sorted_rows

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]


def make_reference_token_counter(filename):
    if filename.endswith(".model"):
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(filename))
        return lambda text: len(model.encode(text or ""))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges(list("abc"), {"ab": 2, "bc": 1, "abc": 3}) == 2
    assert count_merges(list("abcd"), {"ab": 2, "bc": 1, "cd": 3}) == 1
    assert count_merges(list("aaab"), {"aa": 1, "ab": 2}) == 2
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_text_counts_match_reference_tokenizer(name):
    is_sentencepiece = name.endswith(".model")
    build_counter = (
        token_counts._build_sentence_piece_counter
        if is_sentencepiece
        else token_counts._build_byte_level_counter
    )
    counter = build_counter(Path(resolve_tokenizer_path(name)).read_bytes())
    reference_counter = make_reference_token_counter(name)

    @given(strategies.lists(edge_case_texts, min_size=1, max_size=4))
    @settings(max_examples=300, deadline=None, derandomize=True)
    def check(texts):
        assert counter(texts) == list(map(reference_counter, texts))

    check()


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_counts_tokens_in_edge_case_rows_without_shuffle(spark, name):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS), resolve_tokenizer_path(name)
    )
    reference_counter = make_reference_token_counter(name)
    assert_same_rows(
        collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens", "size"),
        [
            (doc_id, len((text or "").encode()), reference_counter(text), "extra")
            for doc_id, text, _ in EDGE_CASE_ROWS
        ],
    )
    assert "Exchange" not in get_physical_plan(counts_df)


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            count_tokens(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILES[0])
            )
        )
        == []
    )


def test_full_corpus_matches_reference_tokenizer(spark, data_dir, corpus):
    reference_counter = make_reference_token_counter(TOKENIZER_FILES[0])
    expected = [
        (row["doc_id"], len(row["text"].encode()), reference_counter(row["text"]))
        for row in corpus
    ]
    assert collect_sorted_rows(queries.token_counts(spark, data_dir)) == sorted(
        (*row, row[2] > 4096) for row in expected
    )


def test_cache_stays_bounded():
    cache = RunCache(len, most_runs=3, longest_run=4)
    assert [cache[run] for run in ["a", "bb", "longer", "ccc", "dddd"]] == [
        1,
        2,
        6,
        3,
        4,
    ]
    assert list(cache) == ["a", "bb", "dddd"]
