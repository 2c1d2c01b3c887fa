"""Test queries on stored metrics and alerts, especially when a time series is partitioned into blocks."""

import random
from datetime import timedelta

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from faultlens.operators import alerts, baselines, calibration, metrics
from faultlens.operators.recurrence import run_detector
from faultlens.plans import dashboard as dashboard_plans
from tests.support import timestamp_at, create_df, collect_sorted_rows


def generate_irregular_history() -> list[tuple]:
    """Generate metrics skewed toward one stream, with spikes, error-rate drift, long gaps, revisions and duplicates."""
    rng, rows = random.Random(1), []
    for stream_id, num_batches in [(1, 900), (2, 60), (3, 1)]:
        time, error_rate = -600, 0.05
        for batch_id in range(num_batches):
            time += rng.choices([30, 45, 300, 3_600, 200_000], [90, 3, 4, 2, 1])[0]
            error_rate = rng.choices([error_rate, 0.05, 0.16, 0.6], [80, 12, 5, 3])[0]
            total_count = rng.choice([0, 20, 100, 400])
            error_count = round(total_count * error_rate * rng.uniform(0.7, 1.3))
            rows += [
                (stream_id, batch_id + 1, timestamp_at(time), 500, error_count)
            ] * rng.choice([1, 2])
            rows += [
                (stream_id, batch_id, timestamp_at(time), 500, 999),
                (stream_id, batch_id + 1, timestamp_at(time), 500, error_count // 2),
            ]
            rows.append(
                (
                    stream_id,
                    batch_id,
                    timestamp_at(time),
                    rng.choice([200, 404, None]),
                    total_count - error_count,
                )
            )
    return rows


@pytest.fixture(scope="module")
def history(spark):
    return create_df(spark, "metric_history", generate_irregular_history())


def run_reference_query(history, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.register("metric_history", history.toArrow())
        return connection.sql(sql).to_arrow_table()


def lifecycle(history):
    return metrics.compute_incident_lifecycle(metrics.get_nonempty_windows(history))


@pytest.mark.parametrize(
    "detector", [baselines.MovingBaseline(), baselines.CusumDrift()], ids=type
)
def test_detector_output_is_identical_across_block_sizes(history, detector):
    windows_df = metrics.get_nonempty_windows(history)
    single_block_rows = collect_sorted_rows(
        run_detector(windows_df, detector, timedelta(days=100_000))
    )
    assert (
        single_block_rows
        and collect_sorted_rows(run_detector(windows_df, detector, timedelta(days=5)))
        == single_block_rows
    )


def test_non_decaying_state_propagates_across_all_blocks(spark):
    rows = [(1, step, timestamp_at(30 * step), 500, 9) for step in range(1, 60)]
    windows_df = metrics.get_nonempty_windows(create_df(spark, "metric_history", rows))
    result = run_detector(windows_df, baselines.Cooldown(), timedelta(minutes=7))
    assert set(collect_sorted_rows(result, "sent_at")) == {
        (timestamp_at(30 + 300 * i),) for i in range(6)
    }


def test_calibration_removes_outliers_iteratively(spark):
    error_counts = [10] * 40 + [20, 100, 1_000]
    rows = [
        (1, 0, timestamp_at(30 * i), status, count)
        for i, error_count in enumerate(error_counts)
        for status, count in [(500, error_count), (200, 1_000 - error_count)]
    ]
    result = calibration.calibrate(create_df(spark, "metric_history", rows))
    assert collect_sorted_rows(result) == [
        (1, 43, 40, 3, pytest.approx(0.01), pytest.approx(0.01))
    ]


def test_missing_alert_table_reads_as_empty_but_corrupt_table_raises(
    spark, data_dir, tmp_path
):
    empty_df = dashboard_plans.dashboard_latest_alerts(spark, str(tmp_path))
    assert empty_df.isEmpty()
    assert (
        empty_df.dtypes
        == dashboard_plans.dashboard_latest_alerts(spark, data_dir).dtypes
    )
    # Deliberately not a Parquet file.
    (tmp_path / "alert_history.parquet").write_text("damaged")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        dashboard_plans.dashboard_latest_alerts(spark, str(tmp_path)).collect()


def test_metrics_before_alerts_uses_inclusive_bounds(spark):
    history_df = create_df(
        spark,
        "metric_history",
        [(1, 0, timestamp_at(time), 500, 2) for time in (-30, 0, 600, 630)],
    )
    alerts_df = create_df(
        spark,
        "alert_history",
        [(1, 1, timestamp_at(600), None), (2, 2, timestamp_at(600), None)],
    )
    assert collect_sorted_rows(alerts.metrics_before_alerts(alerts_df, history_df)) == [
        (1, 1, 2, 4, 4, timestamp_at(600)),
        (2, 2, 0, 0, 0, None),
    ]


def test_split_insights_handles_markup_variations(spark):
    # Synthetic model responses.
    responses = {
        "1. **SUMMARY:** a*b \r\n2. hypothesis:\tb\nRecommendation:c\nSummary: again": (
            "a*b",
            "b",
            "c",
            True,
        ),
        "Hypothesis: b\nSummary: a\nRecommendation: c": ("a", "b", "c", False),
        "Summary: **\nlater\nHypothesis: b Recommendation: c": (
            None,
            "b Recommendation: c",
            "c",
            False,
        ),
        "ſummary: not the label": (None, None, None, False),
        None: (None, None, None, False),
    }
    parsed_df = alerts.split_insights(
        create_df(spark, "insight_text string", [(response,) for response in responses])
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(parsed_df)} == responses
