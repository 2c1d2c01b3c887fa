import math
import random
from operator import mul

import pytest

from faultlens.llm import bit_sliced_search, queries
from faultlens.llm.bit_sliced_search import build_index, search
from faultlens.llm.queries_sql import TOP_K_INNER_PRODUCTS_SQL
from tests.support import assert_dataframes_equal, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_search(rows, k):
    quantized = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and None not in vector
        and all(map(math.isfinite, vector))
    ]
    hits = []
    for query_id, query in set(quantized):
        scores = [
            (-sum(map(mul, query, candidate)), vec_id)
            for vec_id, candidate in quantized
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k]
    return sorted(hits)


def run_index_search(spark, rows, k):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "0 AS score", "0 AS rank", "0 AS batch", "0 AS ids"
    )
    return collect_sorted_rows(
        search(build_index(vectors_df), vectors_df, k, batch_queries=40)
    )


@pytest.mark.parametrize(
    "values", [[-1 / 1024, 0.0, 1 / 1024], [x / 977 - 0.5 for x in range(977)]]
)
def test_search_matches_brute_force_across_blocks_and_batches(
    spark, monkeypatch, values
):
    monkeypatch.setattr(bit_sliced_search, "_BLOCK_VALUES", 500)
    rng = random.Random(1)
    rows = [
        (vec_id, rng.choices(values, k=5))
        for vec_id in rng.sample(range(-500, 500), 230)
    ]
    assert run_index_search(spark, rows, 7) == brute_force_search(rows, 7)


def test_edge_case_vectors_match_brute_force(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [-math.inf, 1.0]]
    valid_vectors = [
        [],
        [0.0, 0.0],
        [0.5],
        [-1e-9, 0.25, 2.0],
        [1e6, -1e6],
        [-2e5, 3.0],
        [0.5, 0.5],
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (10, [0.5, 0.5]),
        (None, [1.0, 1.0]),
    ]
    assert run_index_search(spark, rows, 10) == brute_force_search(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, None)]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert run_index_search(spark, rows, 3) == []


def test_top_k_matches_duckdb_for_all_embeddings(spark, data_dir, corpus_duck):
    expected = corpus_duck.sql(TOP_K_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_dataframes_equal(queries.exact_top_k(spark, data_dir).toArrow(), expected)
