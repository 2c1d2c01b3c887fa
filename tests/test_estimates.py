"""Tests that sketch-based queries stay within their documented error bounds."""

import math

from faultlens.operators import traffic
from faultlens.plans import logs, logs_sql
from tests.support import timestamp_at, make_event, create_df, collect_sorted_rows


def test_user_estimates_are_within_five_percent(spark, large_data_dir, large_duck):
    exact = large_duck.sql(logs_sql.EXACT_USERS)
    estimates = collect_sorted_rows(logs.approx_affected_users(spark, large_data_dir))
    for estimate, exact_row in zip(
        estimates, collect_sorted_rows(exact.to_arrow_table()), strict=True
    ):
        assert estimate[:3] == exact_row[:3]
        assert all(
            abs(actual - expected) <= max(3, 0.05 * expected)
            for actual, expected in zip(estimate[3:], exact_row[3:])
        )


def test_user_estimates_are_zero_for_anonymous_events(spark):
    anonymous = create_df(
        spark,
        "service_logs",
        [make_event(0, 500, "down", user=""), make_event(0, user=None)],
    )
    assert collect_sorted_rows(traffic.estimate_users(anonymous)) == [
        ("day", timestamp_at(0), 2, 0, 0),
        ("hour", timestamp_at(0), 2, 0, 0),
    ]


def assert_heavy_hitters(
    reported: list[tuple], exact: dict[tuple, tuple[int, int]]
) -> None:
    estimates = {row[:2]: row[2:] for row in reported}
    assert estimates.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, day_errors) in estimates.items():
        count, total = exact[key]
        assert (
            day_errors == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_frequent_error_estimates_are_within_error_bounds(spark, data_dir, duck):
    exact = duck.sql(logs_sql.EXACT_DAILY_ERRORS).fetchall()
    assert_heavy_hitters(
        collect_sorted_rows(logs.approx_frequent_errors(spark, data_dir)),
        {r[:2]: r[2:] for r in exact},
    )


def test_finds_frequent_errors_when_cardinality_exceeds_sketch_capacity(spark):
    total = 300_000
    events = spark.range(total).selectExpr(
        "timestamp_seconds(1740960000) AS received_at",
        "500 AS status_code",
        """CASE WHEN id % 100 = 0 THEN '' WHEN id % 250 = 1 THEN 'rare' WHEN id % 4 = 3 THEN 'flood'
           ELSE string(id) END AS error_message""",
    )
    counts = {"": 3_000, "rare": 1_200, "flood": 74_400}
    exact = {
        (timestamp_at(0).date(), message): (count, total)
        for message, count in counts.items()
    }
    assert_heavy_hitters(
        collect_sorted_rows(traffic.estimate_frequent_errors(events)), exact
    )


def test_delay_percentiles_are_within_rank_error(spark, large_data_dir, large_duck):
    exact = large_duck.sql(logs_sql.SORTED_HOURLY_DELAYS).fetchall()
    estimates = collect_sorted_rows(
        logs.approx_delay_percentiles(spark, large_data_dir)
    )
    for estimate, (hour, delays) in zip(estimates, exact, strict=True):
        size = len(delays)
        assert estimate[:3] == (hour, size, sum(delay > 60e6 for delay in delays))
        for quantile, value in zip((0.50, 0.95, 0.99), estimate[3:]):
            lower_bound = delays[max(1, math.floor((quantile - 0.002) * size)) - 1]
            upper_bound = delays[
                min(size, math.ceil((quantile + 0.002) * size) + 1) - 1
            ]
            assert lower_bound / 1e6 <= value <= upper_bound / 1e6
