import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, strategies

from faultlens.llm import jaccard_join, queries
from faultlens.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    compute_similarity_classes,
)
from faultlens.llm.shingles import SimilarityConfig
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    create_documents_from_texts,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    )


def brute_force_links(shingle_sets, threshold_percent):
    links = {}
    for a, b in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            links[a, b] = intersection_size / union_size
    return links


def brute_force_clusters(texts, width, threshold_percent):
    shingle_sets = {
        doc_id: frozenset(map(hash, build_shingles(text, width)))
        for doc_id, text in texts.items()
    }
    roots = {doc_id: doc_id for doc_id in shingle_sets}
    for a, b in brute_force_links(shingle_sets, threshold_percent):
        min_root, max_root = sorted([roots[a], roots[b]])
        if min_root != max_root:
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    )


def generate_near_duplicates(seed, count):
    """Generate texts by randomly editing earlier ones, so that many pairs lie close to any threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text((seed, length), length, vocabulary=60).split()
        for length in (6, 25, 60, 61, 150)
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = [
                f"w{rng.randrange(9)}"
            ] * rng.randrange(2)
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.fixture
def verified(monkeypatch):
    """Record the candidate node pairs that reach verification."""
    recorded_pairs = []
    original_verify = jaccard_join._verified

    def verify_spy(pairs_df, *args):
        recorded_pairs.extend(collect_sorted_rows(pairs_df, "a", "b"))
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return recorded_pairs


@given(*[strategies.sets(strategies.integers(0, 30))] * 2, strategies.integers(0, 6))
def test_suffix_filter_never_underestimates_overlap(a, b, depth):
    bound = jaccard_join.suffix_overlap_bound(
        np.array(sorted(a)), np.array(sorted(b)), depth
    )
    assert len(a & b) <= bound <= (len(a & b) if depth == 6 else min(len(a), len(b)))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (2, 60)])
def test_pairs_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 3)
    texts = generate_near_duplicates(width, 300)
    representative_ids = {}
    expected_membership = [
        (i, representative_ids.setdefault(build_shingles(text, width), i))
        for i, text in enumerate(texts)
    ]
    links = brute_force_links(
        {doc_id: shingles for shingles, doc_id in representative_ids.items()}, percent
    )
    pairs_df, membership_df = find_similar_pairs(
        create_documents_from_texts(spark, texts),
        SimilarityConfig(width, percent / 100),
    )
    assert_same_rows(
        collect_sorted_rows(pairs_df),
        [(*pair, jaccard) for pair, jaccard in links.items()],
    )
    assert collect_sorted_rows(membership_df) == expected_membership


def test_classes_match_brute_force_and_no_pair_is_verified_twice(
    spark, monkeypatch, verified
):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 3)
    texts = generate_near_duplicates(1, 600)
    expected = brute_force_clusters(dict(enumerate(texts)), 5, 80)
    assert (
        collect_sorted_rows(
            compute_similarity_classes(create_documents_from_texts(spark, texts))
        )
        == expected
    )
    assert len(verified) == len(set(verified))


def test_large_near_duplicate_cluster_needs_few_verifications(spark, verified):
    words = generate_text("crowd", 300).split()
    texts = [
        " ".join([*words[: i % 300], f"edit{i}", *words[i % 300 :]])
        for i in range(1500)
    ]
    component_ids = collect_sorted_rows(
        compute_similarity_classes(
            create_documents_from_texts(spark, texts + texts[:1] * 700)
        ),
        "component_id",
    )
    assert component_ids == [(0,)] * 2200
    assert len(verified) < 10 * len(texts)


def test_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(21)]
    texts = [" ".join(words[:length]) for length in (16, 17, 20)]
    pairs_df, _ = find_similar_pairs(
        create_documents_from_texts(spark, texts), SimilarityConfig(1, 0.85)
    )
    assert collect_sorted_rows(pairs_df, "left_id", "right_id") == [(0, 1), (1, 2)]


def test_clusters_and_deduplicates_edge_case_rows(spark):
    component_ids = [1, 2, 3, 4, 4, 6, 7, 8, 9, 9, 10, 10, 9, None, -(2**63), -(2**63)]
    assert_same_rows(
        collect_sorted_rows(
            compute_similarity_classes(documents(spark, EDGE_CASE_ROWS))
        ),
        [
            (doc_id, len(build_shingles(text, 5)), root)
            for (doc_id, text, _), root in zip(EDGE_CASE_ROWS, component_ids)
        ],
    )
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert deduplicated_df.columns == documents(spark, []).columns
    representatives = {
        row for row, root in zip(EDGE_CASE_ROWS, component_ids) if row[0] == root
    }
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "source"),
        list(representatives),
    )


def test_empty_table(spark):
    assert collect_sorted_rows(compute_similarity_classes(documents(spark, []))) == []


def test_full_corpus_matches_brute_force(spark, data_dir, corpus):
    expected = brute_force_clusters(
        {row["doc_id"]: row["text"] for row in corpus}, 4, 85
    )
    assert collect_sorted_rows(queries.jaccard_classes(spark, data_dir)) == expected
