"""Tests that search results match a brute-force baseline regardless of how groups are tiled."""

import math
import re

import numpy as np
import pytest

from faultlens.operators import cells, families, keywords, search
from faultlens.operators.runbooks import audit_vectors
from faultlens.plans import retrieval
from faultlens.plans.retrieval_sql import (
    VALID_CHUNK_EMBEDDINGS,
    VALID_REQUEST_EMBEDDINGS,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_sorted_rows,
    normalize_vectors,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [0.0, -0.0, 0.0],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [1.0, -math.inf, 1.0],
]


def make_request(
    request_id, vector=None, collection="c", time=0, messages=None, blamed=None
):
    return request_id, collection, timestamp_at(time), messages, vector, blamed


def make_chunk(chunk_id, vector=None, collection="c", text=None, meta=None):
    return chunk_id, collection, text, vector, meta


def generate_quantized_vectors(count: int, seed: int) -> list[list[float]]:
    """Generate vectors on a small grid so that duplicates, scalar multiples and ties are common."""
    return (
        np.random.default_rng(seed).choice([-2.0, -1.0, 1.0, 2.0], (count, 3)).tolist()
    )


def cosine_similarity(a, b) -> float:
    return float(normalize_vectors([a, b]).prod(axis=0).sum())


def rank_top_k(scores: dict[int, float], k: int) -> list[tuple]:
    top_k = sorted(scores.items(), key=lambda item: (-round(item[1], 6), item[0]))[:k]
    return [(rank, *item) for rank, item in enumerate(top_k, 1)]


@pytest.fixture(params=[1_000, 3], ids=["one tile", "many tiles"])
def tile_rows(request):
    return request.param


def test_vector_matches_equal_brute_force(spark, tile_rows):
    collections = ["hot"] * 30 + ["Hot", "single", "nowhere"]
    requests = [
        make_request(n, v, name)
        for n, (v, name) in enumerate(
            zip(generate_quantized_vectors(33, 1), collections)
        )
    ]
    chunks = [
        make_chunk(-n, v, "hot" if n % 5 else "Hot")
        for n, v in enumerate(generate_quantized_vectors(60, 2))
    ]
    chunks.append(make_chunk(7, [3e38, 3e38, 1e-40], "single"))
    expected = [
        (req[0], *match)
        for req in requests
        for match in rank_top_k(
            {
                chunk[0]: cosine_similarity(req[4], chunk[3])
                for chunk in chunks
                if chunk[1] == req[1]
            },
            3,
        )
    ]
    requests += [
        make_request(100 + n, vector, "hot") for n, vector in enumerate(INVALID_VECTORS)
    ]
    chunks += [
        make_chunk(100 + n, vector, "hot") for n, vector in enumerate(INVALID_VECTORS)
    ]
    matches_df = search.find_vector_matches(
        create_df(spark, "explain_requests", requests),
        create_df(spark, "chunk_vectors", chunks),
        3,
        3,
        tile_rows=tile_rows,
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)


def test_earlier_matches_equal_brute_force(spark, tile_rows):
    rows = [
        make_request(n, v, time=n * 7 % 9, blamed=None if n % 2 else "till")
        for n, v in enumerate(generate_quantized_vectors(30, 3))
    ]
    expected = [
        (req[0], rank, match_id, rows[match_id][5], similarity)
        for req in rows
        for rank, match_id, similarity in rank_top_k(
            {r[0]: cosine_similarity(req[4], r[4]) for r in rows if r[2] < req[2]}, 2
        )
    ]
    matches_df = search.find_earlier_matches(
        create_df(spark, "explain_requests", rows), 3, tile_rows=tile_rows
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)


def test_keyword_matches_equal_brute_force(spark, tile_rows):
    rng = np.random.default_rng(4)

    def generate_sentence():
        return " ".join(
            rng.choice(
                ["Pool", "pool,", "lock", "n7", "disk", "größe"], rng.integers(6)
            )
        )

    def tokenize(text):
        return [word.lower() for word in re.findall("[A-Za-z0-9]+", text)]

    texts = [generate_sentence() for _ in range(25)]
    samples = [[generate_sentence(), None] for _ in range(12)] + [
        ["unheard"],
        ["…"],
        [],
        None,
    ]
    corpus = [tokenize(text) for text in texts]
    avg_doc_length = np.mean([len(doc) for doc in corpus])

    def compute_bm25(terms, text):
        doc_freqs = {term: sum(term in doc for doc in corpus) for term in terms}
        length_norm = 1.2 * (0.25 + 0.75 * len(text) / avg_doc_length)
        return sum(
            math.log(1 + (25 - doc_freq + 0.5) / (doc_freq + 0.5))
            * 2.2
            * text.count(term)
            / (text.count(term) + length_norm)
            for term, doc_freq in doc_freqs.items()
        )

    expected = []
    for request_id, messages in enumerate(samples):
        terms = set(tokenize(" ".join(filter(None, messages or []))))
        scores = {
            n: float(compute_bm25(terms, doc))
            for n, doc in enumerate(corpus)
            if terms & set(doc)
        }
        expected += [(request_id, *match) for match in rank_top_k(scores, 2)]
    requests_df = create_df(
        spark,
        "explain_requests",
        [make_request(n, messages=m) for n, m in enumerate(samples)],
    )
    chunks = [
        *[make_chunk(n, text=text) for n, text in enumerate(texts)],
        make_chunk(90),
        make_chunk(91, None, "other", "pool"),
    ]
    matches_df = keywords.find_keyword_matches(
        requests_df, create_df(spark, "chunk_vectors", chunks), tile_rows=tile_rows
    )
    assert_same_rows(collect_sorted_rows(matches_df), expected)


def test_finds_nearest_per_kind_even_when_other_kinds_are_closer(spark):
    # Synthetic metadata, most of it intentionally malformed.
    invalid_metadata = [
        None,
        "{",
        '{"kind": "Spec"}',
        '{"kind": ["spec"]}',
        '{"kind": "spec"} x',
        "{'kind': 'spec'}",
    ]
    chunks = [
        make_chunk(n, [1.0, 0.0], meta=meta) for n, meta in enumerate(invalid_metadata)
    ]
    chunks += [
        make_chunk(10 + n, [1.0, 0.0], meta='{"kind": "incident"}') for n in range(3)
    ]
    chunks += [make_chunk(20, [-1.0, 0.0], meta='{"kind": "spec"}')]
    requests_df = create_df(spark, "explain_requests", [make_request(1, [2.0, 0.0])])
    matches_df = search.find_nearest_per_kind(
        requests_df, create_df(spark, "chunk_vectors", chunks), 2
    )
    assert collect_sorted_rows(matches_df) == [
        (1, "incident", 10, 1.0),
        (1, "spec", 20, -1.0),
    ]


def test_rank_fusion_includes_vector_only_and_keyword_only_matches(spark):
    chunks_df = create_df(
        spark,
        "chunk_vectors",
        [make_chunk(1, [1.0, 0.0], text="disk"), make_chunk(2, text="lock")],
    )
    requests = [
        make_request(1, [1.0, 1.0]),
        make_request(2, messages=["lock"]),
        make_request(3, [1.0, 1.0], messages=["disk"]),
        make_request(4),
    ]
    assert_same_rows(
        collect_sorted_rows(
            search.find_hybrid_matches(
                create_df(spark, "explain_requests", requests), chunks_df, 2
            )
        ),
        [
            (1, 1, 1, 1, None, 1 / 61),
            (2, 1, 2, None, 1, 1 / 61),
            (3, 1, 1, 1, 1, 2 / 61),
        ],
    )


def test_hit_rates_count_unsearchable_requests_as_misses(spark):
    metadata = ['{"service": 7}', None, '{"service": "7"}']
    chunks = [
        make_chunk(n, [1.0, float(n)], meta=meta) for n, meta in enumerate(metadata)
    ]
    requests = [
        make_request(1, [1.0, 0.0], blamed="7"),
        make_request(2, blamed="7"),
        make_request(3, [1.0, 0.0]),
    ]
    rates_df = search.compute_hit_rates(
        create_df(spark, "explain_requests", requests),
        create_df(spark, "chunk_vectors", chunks),
        2,
    )
    assert_same_rows(collect_sorted_rows(rates_df), [("7", 2, 0, 1, 1 / 6)])


def test_audit_assigns_each_chunk_to_one_category(spark):
    chunks = [
        make_chunk(n, vector, text="same") for n, vector in enumerate(INVALID_VECTORS)
    ]
    chunks += [
        make_chunk(10, [3.0, 0.0, -4.0], text=""),
        make_chunk(11, [0.0, -2.0, 0.0]),
        make_chunk(12, text="Same"),
    ]
    audit_df = audit_vectors(
        create_df(spark, "chunk_vectors", [*chunks, make_chunk(13, None, "bare")]), 3
    )
    assert collect_sorted_rows(audit_df) == [
        ("bare", 1, 1, 0, 0, 0, 1, 0, None, None),
        ("c", 10, 2, 2, 4, 2, 2, 6, 2.0, 5.0),
    ]


def brute_force_connected_components(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency))
    while (
        (new_roots := np.where(adjacency, roots, len(adjacency)).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return roots


@pytest.mark.parametrize("tile_rows", [50, 5_000], ids=["many tiles", "one tile"])
def test_request_clusters_equal_brute_force(spark, tile_rows):
    rng = np.random.default_rng(5)
    chain = [
        [math.cos(step / 4), math.sin(step / 4), 0.0, 0.0, 0.0, 0.0]
        for step in range(20)
    ]
    vectors = rng.permutation([*rng.normal(size=(1_500, 6)), *chain, *[chain[3]] * 700])
    vectors = vectors.astype(np.float32).tolist()
    roots = brute_force_connected_components(
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T).round(6) >= 0.95
    )
    expected = [
        (
            request_id,
            root,
            int((roots == root).sum()),
            timestamp_at(-int(np.flatnonzero(roots == root)[-1])),
        )
        for request_id, root in enumerate(roots.tolist())
    ]
    rows = [
        make_request(request_id, vector, time=-request_id)
        for request_id, vector in enumerate(vectors)
    ]
    singletons = [
        make_request(-1, chain[3], "other"),
        make_request(-2),
        make_request(-3),
    ]
    clusters_df = families.cluster_requests(
        create_df(spark, "explain_requests", rows + singletons), 6, tile_rows=tile_rows
    )
    assert_same_rows(
        collect_sorted_rows(clusters_df),
        [*expected, *[(row[0], row[0], 1, timestamp_at(0)) for row in singletons]],
    )


def assert_high_recall(
    matches_df, request_ids, request_vectors, chunk_ids, chunk_vectors
):
    rows = collect_sorted_rows(matches_df)
    assert [row[:2] for row in rows] == [
        (request_id, rank) for request_id in request_ids for rank in (1, 2)
    ]
    exact_scores = (
        normalize_vectors(request_vectors) @ normalize_vectors(chunk_vectors).T
    )
    match_indices = np.searchsorted(chunk_ids, [row[2] for row in rows]).reshape(-1, 2)
    match_scores = np.take_along_axis(exact_scores, match_indices, axis=1)
    assert (match_indices[:, 0] != match_indices[:, 1]).all() and (
        match_scores[:, 0] >= match_scores[:, 1] - 1e-12
    ).all()
    assert [row[3] for row in rows] == pytest.approx(match_scores.ravel(), abs=1e-9)
    assert (
        match_scores >= np.sort(exact_scores, axis=1)[:, [-2]] - 1e-6
    ).mean() >= 0.90


def test_approximate_matches_meet_recall_target(spark, large_data_dir, large_duck):
    requests_pdf = large_duck.sql(VALID_REQUEST_EMBEDDINGS).df()
    chunks_pdf = large_duck.sql(VALID_CHUNK_EMBEDDINGS).df()
    matches_df = retrieval.approx_nearest_chunks(spark, large_data_dir)
    assert_high_recall(
        matches_df,
        requests_pdf.id,
        list(requests_pdf.embedding),
        chunks_pdf.id,
        list(chunks_pdf.embedding),
    )


def test_index_covers_all_rows_and_prunes_most_candidates(spark):
    rng = np.random.default_rng(8)
    vectors = (
        rng.normal(size=(30, 1, 16)) + rng.normal(0, 0.1, (30, 100, 16))
    ).reshape(-1, 16)
    df = create_df(
        spark, "id bigint, embedding array<float>", list(enumerate(vectors.tolist()))
    )
    index, assignments_df = cells.build_index(df, "id")
    assert collect_sorted_rows(assignments_df, "id") == collect_sorted_rows(df, "id")
    probes_df = index.probe(df, "id", 2, reach=0.5).join(
        assignments_df.groupBy("cell").count(), "cell"
    )
    assert (
        sum(size for (size,) in collect_sorted_rows(probes_df, "count"))
        < 0.3 * len(vectors) ** 2
    )


@pytest.mark.parametrize("distinct", [1_500, 1], ids=["no structure", "all copies"])
def test_approximate_matches_handle_unclustered_and_duplicate_vectors(spark, distinct):
    rng = np.random.default_rng(7)
    request_vectors = rng.normal(size=(300, 16)).astype(np.float32).tolist()
    chunk_vectors = rng.normal(size=(distinct, 16)).astype(np.float32).tolist() * (
        1_500 // distinct
    )
    matches_df = cells.find_approximate_matches(
        create_df(
            spark,
            "explain_requests",
            [make_request(n, v) for n, v in enumerate([*request_vectors, None])],
        ),
        create_df(
            spark,
            "chunk_vectors",
            [
                make_chunk(n, v, f"c{n}")
                for n, v in enumerate([*chunk_vectors, None, []])
            ],
        ),
        dimensions=16,
    )
    assert_high_recall(
        matches_df, range(300), request_vectors, range(1_500), chunk_vectors
    )


def test_routing_emits_each_row_from_python_once_regardless_of_cell_count(
    spark, monkeypatch
):
    vectors = np.random.default_rng(5).normal(size=(300, 8)).tolist()
    df = create_df(spark, "id bigint, embedding array<float>", list(enumerate(vectors)))
    index, assignments_df = cells.build_index(df, "id")
    original_map_tiles, outputs = cells.map_tiles, []

    def map_tiles_spy(*args):
        outputs.append(original_map_tiles(*args))
        return outputs[-1]

    monkeypatch.setattr(cells, "map_tiles", map_tiles_spy)
    routed_rows = collect_sorted_rows(index.route(df, cells.within(2.0)), "id", "cell")
    all_cells = collect_sorted_rows(assignments_df.select("cell").distinct())
    assert routed_rows == [
        (row_id, cell) for row_id in range(300) for (cell,) in all_cells
    ]
    assert outputs[0].count() == 300 < outputs[1].count() < len(routed_rows)
