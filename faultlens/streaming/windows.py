"""Event-time window aggregations on typed log events. Each window is emitted once, when it closes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultlens.functions.times import format_interval
from faultlens.operators.delivery import is_late_arrival
from faultlens.operators.detection import error_count_aggs, error_rate, sample_incidents
from faultlens.operators.traffic import count_by_status
from faultlens.rule import ALLOWED_LATENESS, DEFAULT_RULE, AlertRule
from faultlens.sources.batch_log import BATCH_COLUMNS, DEFAULT_STREAM_ID, BatchLog
from faultlens.streaming.clocks import arrived_within, with_arrival_watermark
from faultlens.streaming.runtime import StreamRun


def count_messages_in_closed_windows(
    events: DataFrame, time_col: str, rule: AlertRule
) -> DataFrame:
    """Compute ``count_messages`` on a watermarked stream, emitting all of a window's rows in one micro-batch.

    Keeping one state row per distinct message means row size does not grow with message cardinality.
    """
    window = F.window(time_col, format_interval(rule.window))
    return (
        events.groupBy(window, rule.error_text().alias("error_message"))
        .agg(F.count("*").alias("occurrences"))
        .select(
            F.col("window.start").alias("window_start"), "error_message", "occurrences"
        )
    )


def _drop_late_events(
    events: DataFrame, rule: AlertRule, lateness: timedelta
) -> DataFrame:
    return with_arrival_watermark(events, ~is_late_arrival(rule, lateness), lateness)


def start_final_counts_stream(
    events: DataFrame,
    counts_path: str,
    late_path: str,
    run: StreamRun,
    rule: AlertRule = DEFAULT_RULE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Append the final counts per window and status code, and route late events to ``late_path``."""
    counts = count_by_status(_drop_late_events(events, rule, lateness), rule.window)
    late_events = events.filter(is_late_arrival(rule, lateness))
    return [
        run.append(counts, "final_counts", counts_path),
        run.append(late_events, "late_events", late_path),
    ]


def get_window_incidents_table(spark: SparkSession, path: str) -> BatchLog:
    schema = (
        "window_start timestamp, alert_time timestamp, total_count bigint, error_count bigint, "
        f"log_sample string, {BATCH_COLUMNS}"
    )
    return BatchLog(spark, path, schema)


def start_window_incidents_stream(
    events: DataFrame,
    table: BatchLog,
    run: StreamRun,
    rule: AlertRule = DEFAULT_RULE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Write each incident with its error sample. Replaying the events produces the same incidents."""
    run.claim("window_incidents", table)

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        incidents = sample_incidents(counts, rule).withColumn(
            "alert_time", rule.window_end()
        )
        table.append_batch(incidents, DEFAULT_STREAM_ID, batch_id)

    counts = count_messages_in_closed_windows(
        _drop_late_events(events, rule, lateness), "event_time", rule
    )
    return run.for_each_delivery(counts, "window_incidents", write_batch)


def detect_sliding_window_incidents(
    events: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    slide: timedelta = timedelta(seconds=10),
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the sliding windows where the rule fires. The overlap catches bursts that span a boundary."""
    return (
        with_arrival_watermark(events, arrived_within(lateness), lateness)
        .groupBy(
            F.window("event_time", format_interval(rule.window), format_interval(slide))
        )
        .agg(*error_count_aggs(rule))
        .filter(rule.fires())
        .select(
            F.col("window.start").alias("window_start"),
            "total_count",
            "error_count",
            error_rate(),
        )
    )
