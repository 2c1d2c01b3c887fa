"""End-to-end tests for the monitor, through both the Python API and the CLI."""

import logging
import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from faultlens import cli
from faultlens.functions.prompts import PROMPT_SUFFIX, PROMPT_MIDDLE, PROMPT_PREFIX
from faultlens.models.base import Embedder, Writer
from faultlens.models.offline import generate_extractive_answer
from faultlens.plans import streams
from faultlens.plans.knowledge_sql import DEFAULT_RUNBOOKS
from faultlens.plans.streams_sql import (
    ALERTED_BATCHES,
    BATCH_ERROR_RATES,
    MONITORED_SLOTS,
    RUNNING_COUNT_BOUNDS,
)
from faultlens.sources.database import open_database
from faultlens.sources.tables import alerts_table, metrics_table
from faultlens.streaming import verdicts
from faultlens.streaming.monitor import (
    MonitorSettings,
    run_monitor,
    start_alerts,
    start_metrics,
)
from faultlens.streaming.runtime import StreamRun, supervise_queries
from tests.brute_force import find_nearest_runbook_chunks
from tests.support import (
    assert_dataframes_equal,
    timestamp_at,
    make_error_burst,
    list_parquet_files,
    create_df,
    message,
    collect_sorted_rows,
)

# A synthetic message with a truncated payload.
MALFORMED_MESSAGE = (0, 0, timestamp_at(31), b'{"timest')


@pytest.fixture(params=["-(unix_seconds(received_at) div 250000)", "partition_id % 3"])
def disorderly(request, spark):
    """Return an expression that splits messages into three or more micro-batches, ignoring arrival order."""
    return F.expr(request.param)


@pytest.fixture
def calls(tmp_path):
    """Return a directory in which the ``make_call_counting_writer`` model creates one file per call."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def make_call_counting_writer(calls_dir):
    return Writer(
        "counted", lambda: lambda _: str((calls_dir / uuid.uuid4().hex).touch())
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (streams.stream_batch_anomalies, BATCH_ERROR_RATES),
        (streams.monitor_restart, MONITORED_SLOTS),
    ],
    ids=["ratings", "restart"],
)
def test_all_messages_are_counted_regardless_of_batching(
    spark, data_dir, duck, disorderly, query, sql
):
    assert_dataframes_equal(
        query(spark, data_dir, cut_by=disorderly).toArrow(),
        duck.sql(sql).to_arrow_table(),
    )


def test_alerts_include_nearest_runbook_chunks_regardless_of_batching(
    spark, data_dir, duck, disorderly
):
    batches = duck.sql(ALERTED_BATCHES).fetchall()
    runbooks = duck.sql(DEFAULT_RUNBOOKS).fetchall()
    nearest_chunks = find_nearest_runbook_chunks(
        [batch[3] for batch in batches], runbooks, need_words=False
    )
    expected = []
    for batch in sorted(batches):
        context = "\n\n".join(match[3] for match in nearest_chunks[batch[3]])
        response = generate_extractive_answer(
            PROMPT_PREFIX + batch[3] + PROMPT_MIDDLE + context + PROMPT_SUFFIX
        )
        expected.append((*batch, context, response))
    assert (
        collect_sorted_rows(
            streams.monitor_log_stream(spark, data_dir, cut_by=disorderly)
        )
        == expected
    )


def test_stored_counts_omit_only_late_messages(spark, data_dir, duck):
    stored_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(streams.stream_metrics_to_table(spark, data_dir))
    }
    bounds = {row[:2]: row[2:] for row in duck.sql(RUNNING_COUNT_BOUNDS).fetchall()}
    assert stored_counts.keys() <= bounds.keys() and all(stored_counts.values())
    assert all(
        lower <= stored_counts.get(key, 0) <= upper
        for key, (lower, upper) in bounds.items()
    )


def test_counts_per_timestamp_are_updated_until_watermark_passes(spark, feed, tmp_path):
    source = feed("log_messages")
    table = metrics_table(spark, str(tmp_path / "metrics"))
    stream = source.deliver(
        [message(5), message(5), MALFORMED_MESSAGE],
        [message(5), message(300)],
        [message(301)],
        [message(5, received=302), message(270, None, received=302)],
    )
    query = start_metrics(stream, table, source.run, window=None)
    assert supervise_queries([query]) == {query.name: 1}
    assert collect_sorted_rows(
        table.read(), "batch_id", "window_start", "status_code", "event_count"
    ) == [
        (0, timestamp_at(5), 200, 2),
        (1, timestamp_at(5), 200, 3),
        (1, timestamp_at(300), 200, 1),
        (2, timestamp_at(301), 200, 1),
        (3, timestamp_at(270), None, 1),
    ]


def test_new_checkpoint_does_not_overwrite_stored_batches(spark, feed, tmp_path):
    source = feed("log_messages")
    table = metrics_table(spark, str(tmp_path / "metrics"))
    stream = source.deliver([message(0)])
    fresh_run = StreamRun(spark, str(tmp_path / "fresh"), interval=None)
    concurrent_run = StreamRun(spark, str(tmp_path / "neighbour"), interval=None)
    supervise_queries(
        [
            start_metrics(stream, table, source.run),
            start_metrics(stream, table, concurrent_run, stream_id=2),
        ]
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        start_metrics(stream, table, fresh_run)
    supervise_queries([start_metrics(stream, table, fresh_run, stream_id=1)])
    assert collect_sorted_rows(
        table.read(), "stream_id", "batch_id", "event_count"
    ) == [(0, 0, 1), (1, 0, 1), (2, 0, 1)]


def test_crash_after_write_does_not_duplicate_metrics_alerts_or_model_calls(
    spark, feed, tmp_path, calls
):
    settings = MonitorSettings(
        str(tmp_path / "metrics"),
        str(tmp_path / "alerts"),
        lateness=None,
        writer=make_call_counting_writer(calls),
    )
    source = feed("log_messages")
    source.deliver([message(-9_000, 500, "down", received=1)] * 3)
    run_monitor(source, settings, source.run)
    at_threshold_messages = [
        *[message(30, 500, "down")] * 6,
        *[message(30)] * 23,
        MALFORMED_MESSAGE,
    ]
    source.deliver(
        [
            *[message(-9_000, 500, "down", received=29)] * 3,
            *at_threshold_messages,
            message(100),
        ]
    )
    for _ in range(2):
        run_monitor(source, settings, source.run)
        alerts = alerts_table(spark, settings.alerts)
        metrics = metrics_table(spark, settings.metrics)
        alert_rows = collect_sorted_rows(
            alerts.read(), "batch_start", "created_at", "error_count", "context"
        )
        assert alert_rows == [(timestamp_at(0), timestamp_at(30), 6, "")]
        assert collect_sorted_rows(metrics.read(), "batch_id", "event_count") == [
            (0, 3),
            (1, 1),
            (1, 6),
            (1, 6),
            (1, 23),
        ]
        source.forget_last_commits()
    assert len(list(calls.iterdir())) == 1


def test_alert_is_explained_without_context_when_embedding_fails(spark, feed, tmp_path):
    def raise_connection_error(_):
        raise ConnectionError("refused")

    paths = [str(tmp_path / name) for name in ("metrics", "alerts", "knowledge")]
    settings = MonitorSettings(
        *paths, embedder=Embedder("down", lambda: raise_connection_error)
    )
    source = feed("log_messages")
    source.deliver([*[message(0, 500, "down")] * 6, message(100)])
    run_monitor(source, settings, source.run)
    alerts_df = alerts_table(spark, settings.alerts).read()
    response = generate_extractive_answer(
        PROMPT_PREFIX + "down" + PROMPT_MIDDLE + PROMPT_SUFFIX
    )
    assert collect_sorted_rows(
        alerts_df, "log_sample", "embedding_error", "insight_text", "insight_error"
    ) == [("down", "ConnectionError: refused", response, None)]


def test_burst_before_idle_period_raises_alert_and_all_error_rates_are_logged(
    spark, feed, tmp_path, caplog
):
    source = feed("log_messages")
    settings = MonitorSettings(str(tmp_path / "metrics"), str(tmp_path / "alerts"))
    source.deliver([message(-60)] * 2, [message(0, 500, "down")] * 6)
    with caplog.at_level(logging.INFO, "faultlens"):
        run_monitor(source, settings, source.run)
    assert collect_sorted_rows(
        alerts_table(spark, settings.alerts).read(), "batch_start", "total_count"
    ) == [(timestamp_at(0), 6)]
    assert "Delivery 0: 0 of 2 messages are errors (0.00%)" in caplog.messages
    assert "Delivery 1: 6 of 6 messages are errors (100.00%)" in caplog.messages


@pytest.mark.parametrize("in_database", [False, True], ids=["parquet", "database"])
def test_later_messages_in_window_update_or_retract_its_alert(
    spark, feed, tmp_path, calls, in_database
):
    def process_batch(batch):
        supervise_queries([start_alerts(source.deliver(batch), settings, source.run)])
        alerts_df = alerts_table(spark, settings.alerts).read()
        return collect_sorted_rows(
            alerts_df, "batch_start", "total_count", "log_sample"
        ), len(list(calls.iterdir()))

    with open_database(spark) as database:
        source = feed("log_messages")
        location = database if in_database else str(tmp_path / "alerts")
        settings = MonitorSettings(
            location, location, writer=make_call_counting_writer(calls)
        )
        unaffected_alert = (timestamp_at(900), 6, "c")
        bursts = [message(0, 500, "b"), message(900, 500, "c")] * 6
        assert process_batch(bursts) == (
            [(timestamp_at(0), 6, "b"), unaffected_alert],
            2,
        )
        assert process_batch([message(1)] * 23) == (
            [(timestamp_at(0), 29, "b"), unaffected_alert],
            2,
        )
        assert process_batch([message(2, 500, "a")]) == (
            [(timestamp_at(0), 30, "a\nb"), unaffected_alert],
            3,
        )
        assert process_batch([message(3)] * 5) == ([unaffected_alert], 3)


def test_error_rate_is_computed_independently_per_micro_batch(spark, feed, tmp_path):
    source = feed("log_messages")
    table = verdicts.get_batch_error_rates_table(spark, str(tmp_path / "ratings"))
    errors = [
        message(None, 500, text, received=900 * i) for i, text in enumerate("ababab")
    ]
    stream = source.deliver(
        [*errors, *[message(5)] * 23, MALFORMED_MESSAGE],
        [],
        [*errors, *[message(5)] * 23],
    )
    for _ in range(2):
        supervise_queries(
            [verdicts.start_batch_error_rates_stream(stream, table, source.run)]
        )
        assert collect_sorted_rows(verdicts.read_numbered_batches(table)) == [
            (
                0,
                timestamp_at(0),
                timestamp_at(4_500),
                30,
                6,
                0.2,
                "20.00%",
                False,
                None,
            ),
            (
                1,
                timestamp_at(0),
                timestamp_at(4_500),
                29,
                6,
                6 / 29,
                "20.69%",
                True,
                "a\nb",
            ),
        ]
        source.forget_last_commits()


def test_batches_in_same_hour_share_partition_directory(spark, tmp_path):
    table = metrics_table(spark, str(tmp_path))
    counts_df = create_df(
        spark,
        "window_start timestamp, status_code int, event_count bigint",
        [(timestamp_at(0), 200, 1)],
    )
    for batch_id in [*range(100), 99]:
        table.append_batch(counts_df, 0, batch_id)
    assert len({file.parent for file in list_parquet_files(tmp_path)}) == 1
    assert collect_sorted_rows(
        table.read_since(timestamp_at(0).date()), "batch_id"
    ) == [(batch_id,) for batch_id in range(100)]


def test_monitor_alerts_per_micro_batch_with_database_sink(spark, feed):
    source = feed("log_messages")
    multi_window_errors = [message(second, 500, "down") for second in range(0, 180, 30)]
    source.deliver(
        multi_window_errors,
        [message(0, 500, "down")] * 5,
        [*multi_window_errors, MALFORMED_MESSAGE],
    )
    with open_database(spark) as database:
        run_monitor(
            source, MonitorSettings(database, database, per_delivery=True), source.run
        )
        alert_rows = collect_sorted_rows(
            alerts_table(spark, database).read(),
            "alert_id",
            "total_count",
            "log_sample",
        )
        assert alert_rows == [(0, 6, "down"), (2, 7, "down")]
        assert metrics_table(spark, database).read().filter("batch_id = 0").count() == 6


@pytest.mark.parametrize("branch", ["metrics", "alerts"])
def test_monitor_fails_when_either_table_cannot_be_written(feed, tmp_path, branch):
    (tmp_path / branch).touch()
    source = feed("log_messages")
    source.deliver([*[message(0, 500, "down")] * 6, message(100)])
    settings = MonitorSettings(
        str(tmp_path / "metrics" / "table"), str(tmp_path / "alerts" / "table")
    )
    with pytest.raises(StreamingQueryException):
        run_monitor(source, settings, source.run)
    assert not source.spark.streams.active


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, replacing ``{0}`` with the test's temporary directory."""

    def run_command(command):
        args = cli.build_parser().parse_args(command.format(tmp_path).split())
        args.job(spark, args)

    return run_command


def test_cli_replay_uses_configured_thresholds(spark, run, tmp_path):
    replay_messages = [*[message(0, 500, "down")] * 2, message(60, 500, "down")]
    create_df(spark, "log_messages", replay_messages).write.parquet(
        str(tmp_path / "stored")
    )
    path_args = "--replay {0}/stored --checkpoints {0}/state --metrics {0}/metrics --alerts {0}/alerts"
    run("monitor --count-threshold 1 --window 60 " + path_args)
    alerts = alerts_table(spark, str(tmp_path / "alerts"))
    assert collect_sorted_rows(
        alerts.read(), "batch_start", "created_at", "error_count"
    ) == [(timestamp_at(0), timestamp_at(60), 2)]


def test_backfill_and_explain_commands_write_their_tables(spark, run, tmp_path):
    create_df(spark, "service_logs", make_error_burst(0)).write.json(
        str(tmp_path / "archive")
    )
    run(
        "backfill --archive {0}/archive --counts {0}/counts --incidents {0}/incidents --undated {0}/undated"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "incidents")), "window_start"
    ) == [(timestamp_at(0),)]

    requests_df = create_df(
        spark, "explain_requests", [(1, "c", timestamp_at(0), ["down"], [1.0], None)]
    )
    requests_df.write.parquet(str(tmp_path / "requests"))
    create_df(spark, "chunk_vectors", [(7, "c", "text", [2.0], None)]).write.parquet(
        str(tmp_path / "chunks")
    )
    run(
        "explain --requests {0}/requests --chunks {0}/chunks --alerts {0}/alerts --dimensions 1"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "alerts")).select("chunks.chunk_id")
    ) == [([7],)]


def test_explain_errors_command_creates_alert_with_past_outage_context(
    spark, run, tmp_path
):
    (tmp_path / "books").mkdir()
    (tmp_path / "books" / "pool.md").write_text(
        '"exhausted"\n**Solution:** Enlarge the pool.'
    )
    create_df(
        spark, "service_logs", make_error_burst(0, message="exhausted")
    ).write.parquet(str(tmp_path / "events"))
    create_df(
        spark, "outage_tickets", [(1, timestamp_at(0), timestamp_at(9), "till")]
    ).write.parquet(str(tmp_path / "tickets"))
    run("build-knowledge-base --runbooks {0}/books --knowledge-base {0}/base")
    run(
        "add-outages --tickets {0}/tickets --events {0}/events --knowledge-base {0}/base"
    )
    run(
        "explain-errors --message exhausted --message again --knowledge-base {0}/base --alerts {0}/alerts"
    )
    (alert,) = alerts_table(spark, str(tmp_path / "alerts")).read().collect()
    assert (
        alert.log_sample == "again\nexhausted" and "## Incident: till" in alert.context
    )
    assert alert.insight_text.endswith("Recommendation: Enlarge the pool.")
