from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from faultlens.llm import queries
from faultlens.llm.mixing import MixConfig, mix_sources, split_quotas
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, collect_sorted_rows

WEIGHTS_SCHEMA = "source string, weight double"


def compute_capped_targets(sizes, weights, scale, max_epochs):
    """Cap sources at ``max_epochs`` and redistribute the remaining budget by weight until none exceeds its cap."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        remaining_budget = scale * sum(sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        sources_over_cap = [
            source
            for source in uncapped_weights
            if allocations[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | allocations
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }


def assert_meets_targets(report, rows):
    """Assert that each source meets its target. ``rows`` are ``(doc_id, text, source)``, keyed by id and word count."""
    source_by_doc = {
        (doc_id, len((text or "").encode().split())): source
        for doc_id, text, source in rows
    }
    assert len(report) == len(source_by_doc)
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[source_by_doc[row.doc_id, row.size]].append(row)
    source_names = sorted(rows_by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in rows_by_source[source])
        for source in source_names
    }
    targets = compute_capped_targets(
        sizes, {name: [5, 2, 1][i % 3] for i, name in enumerate(source_names)}, 1.5, 2
    )
    for source, source_rows in rows_by_source.items():
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        repeat_counts = {row.taken / row.size for row in source_rows if row.size}
        assert repeat_counts <= {0, 1} or repeat_counts <= {1, 2}


def test_quota_split_is_exact_and_matches_global_shuffle_variance(spark):
    quotas = {1: 60_000, 2: 29_000, 3: 1_001, 4: 0}
    n_shards = 300
    ranges_df = split_quotas(
        create_df(spark, "source_no int, quota bigint", list(quotas.items())),
        n_shards,
        seed=1,
    )
    allocated = Counter()
    shard_quotas = np.zeros((n_shards, 5))
    for source, start, quota, shard in collect_sorted_rows(
        ranges_df, "source_no", "first", "quota", "shard"
    ):
        assert start == allocated[source]
        allocated[source] += quota
        shard_quotas[shard, source] = quota
    assert allocated == Counter(quotas)
    assert set(shard_quotas.sum(axis=1)) == {300, 301}
    assert shard_quotas[:, 1].var() == pytest.approx(300 * 2 / 3 / 3, rel=0.25)


def test_meets_targets_with_edge_case_rows_and_skewed_source(spark):
    skewed_rows = [
        (100 + i, generate_text(i, i % 50), ["hot", "hot", "Z", "é"][i % 4])
        for i in range(900)
    ]
    rows = [
        *EDGE_CASE_ROWS[:11],
        *EDGE_CASE_ROWS[12:],
        *skewed_rows,
        (99, None, "only blank"),
    ]
    df = documents(spark, rows)
    mix = queries.training_mix(df)
    report = mix.report().collect()
    assert_meets_targets(report, rows)
    mixed_df = mix.repeat(df)
    assert mixed_df.columns == df.columns
    sample_counts = Counter(
        (doc_id, len(text.encode().split()))
        for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text")
    )
    assert sample_counts == {
        (row.doc_id, row.size): row.taken // row.size for row in report if row.taken
    }


def test_shards_are_balanced_shuffled_and_deterministic_per_seed(spark):
    df = documents(
        spark, [(i, generate_text(i, 10), "abc"[i % 3]) for i in range(3000)]
    )
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0), ("c", 0.0), ("absent", 9.0)]
    )
    config = MixConfig(
        scale=1.0, max_epochs=3, block_words=20, shard_words=6000, min_shards=1
    )

    def collect_mixed_rows(input_df, config):
        mixed_df = mix_sources(input_df, weights_df, config).repeat(
            input_df, "shard", "position"
        )
        return collect_sorted_rows(mixed_df, "shard", "position", "source", "doc_id")

    sampled_rows = collect_mixed_rows(df, config)
    assert Counter(source for _, _, source, _ in sampled_rows) == {"a": 2250, "b": 750}
    for shard in range(6):
        shard_rows = [row for row in sampled_rows if row[0] == shard]
        assert [position for _, position, *_ in shard_rows] == list(range(500))
        assert 60 <= sum(source == "a" for _, _, source, _ in shard_rows[:100]) <= 90
    assert (
        collect_mixed_rows(df.repartition(5), config)
        == sampled_rows
        != collect_mixed_rows(df, replace(config, seed=1))
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_or_null_input_yields_no_samples(spark, rows):
    report_df = queries.training_mix(documents(spark, rows)).report()
    assert collect_sorted_rows(report_df) == [(1, 0, 0, 0.0, 0, "")] * len(rows)


def test_full_corpus_meets_targets(spark, data_dir, corpus):
    rows = [(row["doc_id"], row["text"], row["source"]) for row in corpus]
    report_df = queries.source_mix(spark, data_dir)
    assert_meets_targets(report_df.collect(), rows)
    source_totals = report_df.groupBy("source_size", "target").sum("taken").collect()
    assert all(
        sampled_words == pytest.approx(target, rel=0.02)
        for _, target, sampled_words in source_totals
    )
