"""Tests that the skew-handling helpers match the equivalent standard operations."""

from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from faultlens.operators.components import connected_components
from faultlens.operators.hot_keys import (
    salted_join,
    with_group_aggregates,
    with_exclusive_prefix_sum,
)
from tests.support import create_df, collect_sorted_rows

SKEWED_ROWS = [
    (row_id, row_id % 7 if row_id % 3 else 0, row_id % 5) for row_id in range(3_000)
]


def create_skewed_df(spark):
    return create_df(spark, "id bigint, key bigint, weight bigint", SKEWED_ROWS)


def test_salted_join_matches_regular_join(spark):
    names = {0: "hot", 1: "cold"}
    lookup_df = create_df(
        spark, "key bigint, name string", [*names.items(), (9, "unused")]
    )
    result = salted_join(create_skewed_df(spark), lookup_df, "key", "id", "left")
    assert collect_sorted_rows(result, "id", "name") == [
        (row_id, names.get(key)) for row_id, key, _ in SKEWED_ROWS
    ]


def test_group_aggregates_match_window_aggregates(spark):
    totals = {
        key: sum(weight for _, row_key, weight in SKEWED_ROWS if row_key == key)
        for key in range(7)
    }
    result = with_group_aggregates(
        create_skewed_df(spark), "key", "id", total=F.sum("weight")
    )
    assert collect_sorted_rows(result, "id", "total") == [
        (row_id, totals[key]) for row_id, key, _ in SKEWED_ROWS
    ]


def test_exclusive_prefix_sums_are_contiguous_per_key_and_independent_of_partitioning(
    spark,
):
    def collect_prefix_sums(df):
        prefix_sums = with_exclusive_prefix_sum(
            df, "before", "key", F.col("id"), F.col("weight")
        )
        return collect_sorted_rows(prefix_sums, "key", "before", "weight", "id")

    rows = collect_prefix_sums(create_skewed_df(spark))
    assert len(rows) == len(SKEWED_ROWS) and rows == collect_prefix_sums(
        create_skewed_df(spark).repartition(3)
    )
    for key in range(7):
        _, offsets, weights, _ = zip(*(row for row in rows if row[0] == key))
        assert list(offsets) == [0, *accumulate(weights)][:-1]


def test_connected_components_handles_long_shuffled_path_and_large_star(spark):
    path = np.random.default_rng(6).permutation(200).tolist()
    star_edges = [(2_000, leaf) for leaf in range(900, 3_000)]
    result = connected_components(
        create_df(spark, "a bigint, b bigint", [*zip(path, path[1:]), *star_edges])
    )
    assert collect_sorted_rows(result) == [(node, 0) for node in range(1, 200)] + [
        (leaf, 900) for _, leaf in star_edges[1:]
    ]
