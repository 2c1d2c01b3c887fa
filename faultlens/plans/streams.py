"""Queries that replay a stored table through a streaming job and return the job's output."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.times import HOUR, period_number
from faultlens.jobs.knowledge_base import load_documents
from faultlens.models.served import get_configured_embedder, get_configured_writer
from faultlens.operators.metrics import get_latest_counts
from faultlens.sources.inputs import load, load_repartitioned
from faultlens.sources.knowledge import KnowledgeBase
from faultlens.sources.replay import DEFAULT_NUM_BATCHES, Replay
from faultlens.sources.scratch import new_scratch_path
from faultlens.sources.tables import alerts_table, metrics_table
from faultlens.streaming import live_tables, monitor, users, verdicts, windows
from faultlens.streaming.runtime import StreamRun, supervise_queries

_DETECTION_COLUMNS = ("received_at", "event_time", "status_code", "error_message")

# Column or expression used to split a table into micro-batches; see ``Replay``.
SplitColumn = str | Column


def _create_available_now_run(spark: SparkSession, replay: Replay) -> StreamRun:
    """Create an available-now run with fresh checkpoints and the same parallelism as the replay."""
    return StreamRun(spark, new_scratch_path(spark, "checkpoints"), None, replay.width)


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "log_messages")


@contextmanager
def _replay_as_stream(
    rows: DataFrame,
    deliveries: int,
    cut_by: SplitColumn = "received_at",
    close_windows: bool = True,
) -> Iterator[tuple[DataFrame, StreamRun]]:
    with Replay(rows, cut_by, deliveries, close_windows=close_windows) as replay:
        replay.deliver()
        yield replay.stream(rows.sparkSession), _create_available_now_run(
            rows.sparkSession, replay
        )


def _append_and_read_back(stream: DataFrame, run: StreamRun, name: str) -> DataFrame:
    path = new_scratch_path(run.spark, name)
    supervise_queries([run.append(stream, name, path)])
    return run.spark.read.schema(stream.schema).parquet(path)


def monitor_log_stream(
    spark: SparkSession, data_dir: str, *, cut_by: SplitColumn = "received_at"
) -> DataFrame:
    """Run the monitor end to end on raw messages and return its alerts with explanations."""
    settings = monitor.MonitorSettings(
        metrics=new_scratch_path(spark, "metrics"),
        alerts=new_scratch_path(spark, "alerts"),
        knowledge_base=new_scratch_path(spark, "knowledge"),
        embedder=get_configured_embedder(spark),
        writer=get_configured_writer(spark),
    )
    knowledge_base = KnowledgeBase(spark, settings.knowledge_base)
    runbooks = load_repartitioned(spark, data_dir, "runbooks")
    load_documents(
        knowledge_base, runbooks, settings.embedder, only=settings.collection
    )
    with Replay(_load_messages(spark, data_dir), cut_by) as replay:
        replay.deliver()
        monitor.run_monitor(replay, settings, _create_available_now_run(spark, replay))
    evidence_columns = (
        "batch_start",
        "total_count",
        "error_count",
        "log_sample",
        "context",
    )
    return (
        alerts_table(spark, settings.alerts)
        .read()
        .select(*evidence_columns, "insight_text")
    )


def monitor_restart(
    spark: SparkSession, data_dir: str, *, cut_by: SplitColumn = "received_at"
) -> DataFrame:
    """Restart the monitor after one micro-batch and return event, alert and error counts per time slot."""
    settings = monitor.MonitorSettings(
        metrics=new_scratch_path(spark, "metrics"),
        alerts=new_scratch_path(spark, "alerts"),
        lateness=None,
    )
    with Replay(_load_messages(spark, data_dir), cut_by) as replay:
        run = _create_available_now_run(spark, replay)
        replay.deliver(1)
        monitor.run_monitor(replay, settings, run)
        replay.deliver()
        monitor.run_monitor(replay, settings, run)
    counts = get_latest_counts(metrics_table(spark, settings.metrics).read())
    alerts = alerts_table(spark, settings.alerts).read()
    return (
        counts.select(F.col("window_start").alias("slot_start"), "event_count")
        .unionByName(
            alerts.select(F.col("batch_start").alias("slot_start"), "error_count"),
            allowMissingColumns=True,
        )
        .groupBy("slot_start")
        .agg(
            F.coalesce(F.sum("event_count"), F.lit(0)).alias("event_count"),
            F.count("error_count").alias("alert_count"),
            F.max("error_count").alias("error_count"),
        )
    )


def stream_metrics_to_table(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Run only the monitor's metrics query and return the latest count per window and status code."""
    table = metrics_table(spark, new_scratch_path(spark, "metrics"))
    with _replay_as_stream(
        _load_messages(spark, data_dir), deliveries, close_windows=False
    ) as (messages, run):
        supervise_queries([monitor.start_metrics(messages, table, run)])
    return get_latest_counts(table.read()).select(
        "window_start", "status_code", "event_count"
    )


def stream_batch_anomalies(
    spark: SparkSession, data_dir: str, *, cut_by: SplitColumn = "received_at"
) -> DataFrame:
    """Run only anomaly detection and return the error rate and anomaly flag per 30-second arrival window."""
    table = verdicts.get_window_error_rates_table(
        spark, new_scratch_path(spark, "ratings")
    )
    with _replay_as_stream(
        _load_messages(spark, data_dir),
        DEFAULT_NUM_BATCHES,
        cut_by,
        close_windows=False,
    ) as (messages, run):
        supervise_queries(
            [verdicts.start_window_error_rates_stream(messages, table, run)]
        )
    return table.read().drop("batch_date")


def stream_delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay messages in six-hour batches and check each batch for anomalies independently as it arrives."""
    table = verdicts.get_batch_error_rates_table(
        spark, new_scratch_path(spark, "ratings")
    )
    batch_key = period_number("received_at", 6 * HOUR)
    with _replay_as_stream(
        _load_messages(spark, data_dir),
        DEFAULT_NUM_BATCHES,
        batch_key,
        close_windows=False,
    ) as (messages, run):
        supervise_queries(
            [verdicts.start_batch_error_rates_stream(messages, table, run)]
        )
    return verdicts.read_numbered_batches(table)


def stream_error_signatures(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Maintain a catalog of error signatures with first-seen and last-seen timestamps."""
    catalog = live_tables.signature_catalog_table(
        spark, new_scratch_path(spark, "signatures")
    )
    with _replay_as_stream(
        _load_messages(spark, data_dir), deliveries, close_windows=False
    ) as (messages, run):
        supervise_queries([live_tables.start_signature_catalog(messages, catalog, run)])
    return catalog.read()


def stream_final_window_counts(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Write each window's counts once, when the window closes, so consumers can safely sum them."""
    counts_path = new_scratch_path(spark, "counts")
    late_path = new_scratch_path(spark, "late")
    with _replay_as_stream(load(spark, data_dir, "service_logs"), deliveries) as (
        events,
        run,
    ):
        supervise_queries(
            windows.start_final_counts_stream(events, counts_path, late_path, run)
        )
    return spark.read.parquet(counts_path)


def stream_window_incidents(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Detect incidents by event time and write each once, with a log sample, when its window closes."""
    table = windows.get_window_incidents_table(
        spark, new_scratch_path(spark, "incidents")
    )
    logs = load(spark, data_dir, "service_logs").select(*_DETECTION_COLUMNS)
    with _replay_as_stream(logs, deliveries) as (events, run):
        supervise_queries([windows.start_window_incidents_stream(events, table, run)])
    return table.read().select(
        "window_start", "alert_time", "total_count", "error_count", "log_sample"
    )


def stream_sliding_incidents(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Detect incidents in sliding windows to catch bursts that span a tumbling window boundary."""
    logs = load(spark, data_dir, "service_logs").select(*_DETECTION_COLUMNS)
    with _replay_as_stream(logs, deliveries) as (events, run):
        return _append_and_read_back(
            windows.detect_sliding_window_incidents(events), run, "sliding_incidents"
        )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate events so that producer retries do not inflate the counts."""
    events_path = new_scratch_path(spark, "events")
    side_output_path = new_scratch_path(spark, "aside")
    with _replay_as_stream(
        load(spark, data_dir, "service_logs"), deliveries, close_windows=False
    ) as (events, run):
        supervise_queries(
            users.start_deduplication(events, events_path, side_output_path, run)
        )
    return spark.read.parquet(events_path)


def stream_failed_sessions(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Find user sessions with at least one error and flag those that ended in an error."""
    logs = load(spark, data_dir, "service_logs").select("user_id", *_DETECTION_COLUMNS)
    with _replay_as_stream(logs, deliveries) as (events, run):
        return _append_and_read_back(
            users.find_failed_sessions(events), run, "failed_sessions"
        )


def stream_checkout_failures(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Join each failed payment to its preceding checkout and compute the elapsed time."""
    checkouts = users.get_checkouts_table(spark, new_scratch_path(spark, "checkouts"))
    failures = users.get_failures_table(spark, new_scratch_path(spark, "failures"))
    with _replay_as_stream(load(spark, data_dir, "service_logs"), deliveries) as (
        events,
        run,
    ):
        supervise_queries(
            [users.start_checkout_failures_stream(events, checkouts, failures, run)]
        )
    return failures.read().select(
        "log_id", "user_id", "event_time", "checkout_log_id", "wait_seconds"
    )


def stream_incident_lifecycle(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Track incidents per stream, resolving them only once the failure rate falls to the recovery threshold."""
    counts = live_tables.seen_counts_table(spark, new_scratch_path(spark, "counts"))
    incidents = live_tables.lifecycle_table(spark, new_scratch_path(spark, "incidents"))
    source_df = load(spark, data_dir, "metric_history")
    with _replay_as_stream(source_df, deliveries, "batch_id", close_windows=False) as (
        history,
        run,
    ):
        supervise_queries(
            [live_tables.start_incident_lifecycle(history, counts, incidents, run)]
        )
    return incidents.read().drop("judged_in", "ended_date")


def stream_runbook_sync(
    spark: SparkSession, data_dir: str, *, deliveries: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Apply a stream of runbook edits to the knowledge base and return the resulting documents."""
    embedder = get_configured_embedder(spark)
    knowledge_base = KnowledgeBase(spark, new_scratch_path(spark, "knowledge"))
    load_documents(
        knowledge_base, load_repartitioned(spark, data_dir, "runbooks"), embedder
    )
    source_df = load(spark, data_dir, "runbook_edits")
    with _replay_as_stream(source_df, deliveries, "edit_id", close_windows=False) as (
        edits,
        run,
    ):
        supervise_queries(
            [live_tables.start_runbook_sync(edits, knowledge_base, embedder, run)]
        )
    return knowledge_base.documents()
