"""Tests for the physical plan properties that keep jobs efficient on large inputs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlens.functions.times import DAY, period_number
from faultlens.jobs.knowledge_base import load_documents
from faultlens.models.offline import HASHING_EMBEDDER
from faultlens.operators.delivery import audit_lateness
from faultlens.operators.tiles import find_top_matches, map_tiles, compute_tile_grid
from faultlens.operators.timeline import RunningAggregate, with_running_aggregates
from faultlens.operators.triage import compute_user_impact
from faultlens.plans import dashboard, incidents, knowledge, logs, metrics, retrieval
from faultlens.sources.knowledge import KnowledgeBase
from tests.support import timestamp_at, make_error_burst, create_df, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    """Return a function that executes a DataFrame and returns its final AQE plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "query",
    [
        logs.decode_log_messages,
        logs.error_rate_by_window,
        logs.approx_affected_users,
        logs.approx_frequent_errors,
        incidents.incident_samples,
        incidents.arrival_vs_event_incidents,
        metrics.metric_rollups,
        metrics.error_budget_burn,
        dashboard.dashboard_status_series,
        dashboard.parse_insights,
        knowledge.runbook_sections,
        knowledge.vector_store_audit,
    ],
)
def test_query_scans_once_and_stays_in_the_jvm(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_filter_does_not_reparse_json(spark, data_dir, plan_of):
    decoded_df = logs.decode_log_messages(spark, data_dir)
    plan = plan_of(decoded_df.where("status_code = 500 AND NOT is_corrupt"))
    assert plan.count("from_json") == plan_of(decoded_df).count("from_json") > 0
    assert all("Generate" in line for line in plan.splitlines() if "from_json" in line)


def test_status_series_avoids_sort(spark, data_dir, plan_of):
    assert "Sort" not in plan_of(dashboard.dashboard_status_series(spark, data_dir))


def test_incident_samples_limit_before_shuffle_and_prune_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(incidents.incident_samples(spark, data_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert re.search(
        r"FileScan parquet \[event_time#\d+,status_code#\d+,error_message#\d+\]", plan
    )


def test_error_filter_is_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(logs.approx_frequent_errors(spark, data_dir))
    assert (
        re.search(r"PushedFilters: \[.*status_code,500", plan) and "user_id" not in plan
    )


def test_latest_alerts_avoid_global_sort(spark, data_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        dashboard.dashboard_latest_alerts(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        incidents.threshold_backtest,
        incidents.outage_detection_delay,
        dashboard.alert_metric_context,
        retrieval.filtered_nearest_chunks,
        retrieval.hybrid_search,
    ],
)
def test_range_and_similarity_joins_are_equi_joins(spark, data_dir, plan_of, query):
    assert not re.search("Cartesian|NestedLoop", plan_of(query(spark, data_dir)))


@pytest.mark.parametrize("operator", [audit_lateness, compute_user_impact])
def test_join_key_is_salted_for_error_burst(spark, plan_of, operator):
    plan = plan_of(
        operator(create_df(spark, "service_logs", make_error_burst(0, errors=300)))
    )
    assert "_hot_key_lane" in next(line for line in plan.splitlines() if "Join" in line)


def test_collection_read_prunes_partitions(spark, tmp_path, plan_of):
    kb = KnowledgeBase(spark, str(tmp_path))
    load_documents(
        kb,
        create_df(spark, "runbooks", [(1, "main", "1.md", timestamp_at(0), "text")]),
        HASHING_EMBEDDER,
    )
    assert re.search(
        r"PartitionFilters: \[.*StartsWith\(shelf#\d+, main-",
        plan_of(kb.collection("main")),
    )


def test_preassigned_slices_are_not_paired_with_later_slices(spark):
    def get_slice_ids(left, right):
        return left.from_pydict(
            {"left": left["slice"][:1], "right": right["slice"][:1]}
        )

    df = spark.range(40).select(
        (F.col("id") < 0).alias("key"), (F.col("id") % 4).alias("slice")
    )
    tiles_df = map_tiles(
        df,
        df,
        compute_tile_grid(df, df, ["key"], 10),
        get_slice_ids,
        "left bigint, right bigint",
    )
    assert collect_sorted_rows(tiles_df) == [
        (left, right) for left in range(4) for right in range(left + 1)
    ]


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_split_into_bounded_tiles_covering_all_pairs(spark, keys):
    def get_tile_sizes(left, right):
        return left.from_pydict({"left": [len(left)], "right": [len(right)]})

    left_df, right_df = (
        spark.range(num_rows).withColumn("key", F.col("id") < 0)
        for num_rows in (900, 1_500)
    )
    grid = compute_tile_grid(left_df, right_df, keys, tile_rows=200)
    tiles = map_tiles(
        left_df, right_df, grid, get_tile_sizes, "left bigint, right bigint"
    ).collect()
    assert sum(tile.left * tile.right for tile in tiles) == 900 * 1_500
    assert max(map(max, tiles)) < 300


def test_wide_tile_is_scored_in_batches_with_ties_broken_by_lowest_id(spark):
    def make_distance_scorer(queries, items):
        if max(queries.nbytes, items.nbytes) > 2_500_000:
            raise MemoryError("too much of the tile at once")
        query_values = queries["value"].to_numpy()
        item_values = items["value"].to_numpy()
        return lambda row_slice: -np.abs(
            query_values[row_slice, None] - item_values
        ).astype(float)

    columns = {
        "key": F.col("id") < 0,
        "value": F.col("id") % 2_500,
        "text": F.rpad("id", 1_000, " "),
    }
    df = spark.range(6_000).withColumns(columns)
    queries_df, items_df = (
        df.withColumnRenamed("id", name) for name in ("query", "item")
    )
    key_args = {"within": ["key"], "query_ids": ["query"], "item_ids": ["item"]}
    assert collect_sorted_rows(
        find_top_matches(
            queries_df, items_df, **key_args, scorer=make_distance_scorer, count=2
        )
    ) == [
        (query, query % 2_500 + 2_500 * i, 0.0, i + 1)
        for query in range(6_000)
        for i in (0, 1)
    ]


def test_duplicate_rows_are_scored_once(spark):
    def make_pair_count_scorer(queries, items):
        return lambda row_slice: np.full(
            (row_slice.stop - row_slice.start, len(items)),
            float(len(queries) * len(items)),
        )

    duplicates_df = spark.range(500).withColumns(
        {"key": F.col("id") < 0, "content": F.array(F.col("id") * 0)}
    )
    queries_df, items_df = (
        duplicates_df.withColumnRenamed("id", name) for name in ("query", "item")
    )
    key_args = {"within": ["key"], "query_ids": ["query"], "item_ids": ["item"]}
    matches_df = find_top_matches(
        queries_df,
        items_df,
        **key_args,
        scorer=make_pair_count_scorer,
        count=2,
        tile_rows=20,
    )
    assert collect_sorted_rows(matches_df) == [
        (query, item, 2.0, item + 1) for query in range(500) for item in (0, 1)
    ]


def test_single_key_running_sum_is_partitioned_by_block(spark, plan_of):
    series_df = spark.range(240).select("id", (F.col("id") < 0).alias("key"))
    day = period_number(F.timestamp_seconds(F.col("id") * 3_600), DAY)
    totals_df = with_running_aggregates(
        series_df,
        ["key"],
        ["id"],
        day,
        {"so_far": RunningAggregate(F.sum, F.col("id"))},
    )
    assert all(row.so_far == sum(range(row.id + 1)) for row in totals_df.collect())
    assert re.search(r"hashpartitioning\(key#\d+, _block#\d+", plan_of(totals_df))
