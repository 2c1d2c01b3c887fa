"""Evaluate the alert rule on incoming raw messages, per arrival-time window or per micro-batch.

Neither mode uses a watermark. Every message is counted however late it arrives, and results are
emitted without waiting for later messages.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultlens.functions.text import format_percent
from faultlens.functions.times import from_micros, utc_date
from faultlens.operators.detection import (
    error_rate,
    flag_anomalous_windows,
    message_count_aggs,
)
from faultlens.operators.messages import decode_messages
from faultlens.operators.timeline import RunningAggregate, with_running_aggregates
from faultlens.rule import SAMPLE_SIZE, DEFAULT_RULE, AlertRule
from faultlens.sources.batch_log import BATCH_COLUMNS, BatchLog
from faultlens.sources.parquet_table import ParquetTable
from faultlens.sources.scratch import materialize
from faultlens.streaming.runtime import StreamRun

log = logging.getLogger(__name__)

_COUNT_KEY_COLUMNS = ("window_start", "error_message")
_COUNTS_SCHEMA = (
    f"window_start timestamp, error_message string, occurrences bigint, {BATCH_COLUMNS}"
)


class Delivery(NamedTuple):
    """Summary statistics and anomaly flag for one micro-batch."""

    batch_id: int
    first_received_at: datetime
    last_received_at: datetime
    total_count: int
    error_count: int
    error_rate: float
    rate_label: str
    is_anomaly: bool


BatchWriter = Callable[[DataFrame, Delivery], None]


def start_window_evaluation(
    messages: DataFrame,
    run: StreamRun,
    name: str,
    store: BatchWriter,
    rule: AlertRule,
    sample_size: int,
) -> StreamingQuery:
    """Call ``store`` with the ``flag_anomalous_windows`` result for the windows each micro-batch updates.

    Per-batch counts are persisted alongside the checkpoint, so each evaluation covers all messages
    received for the window so far. A micro-batch only reads counts for the hours it has data for.
    """
    counts_log = BatchLog(
        run.spark, f"{run.checkpoint_dir}/{name}/tallies", _COUNTS_SCHEMA
    )

    def evaluate_windows(counts: DataFrame, batch_stats: Delivery) -> None:
        previous_counts = counts_log.read_hours_of(counts, 0).filter(
            F.col("batch_id") < batch_stats.batch_id
        )
        counts_log.append_batch(counts, 0, batch_stats.batch_id)
        affected_counts = previous_counts.join(
            counts.select("window_start").distinct(), "window_start", "left_semi"
        )
        grouped = affected_counts.unionByName(counts, allowMissingColumns=True).groupBy(
            *_COUNT_KEY_COLUMNS
        )
        totals = grouped.agg(F.sum("occurrences").alias("occurrences"))
        store(flag_anomalous_windows(totals, rule, sample_size), batch_stats)

    return _start_batch_aggregation(messages, run, name, evaluate_windows, rule)


def start_batch_evaluation(
    messages: DataFrame,
    run: StreamRun,
    name: str,
    store: BatchWriter,
    rule: AlertRule,
    sample_size: int,
) -> StreamingQuery:
    """Call ``store`` with one row per micro-batch: the ``Delivery`` fields and a ``log_sample``.

    ``log_sample`` is null unless the rule fires. ``window_start`` is the batch's earliest arrival time.
    """

    def evaluate_batch(counts: DataFrame, batch_stats: Delivery) -> None:
        sample = None
        if batch_stats.is_anomaly:
            errors = (
                counts.select("error_message")
                .dropna()
                .distinct()
                .orderBy("error_message")
            )
            sample = "\n".join(message for (message,) in errors.take(sample_size))
        values = {
            **batch_stats._asdict(),
            "window_start": batch_stats.first_received_at,
        }
        columns = [F.lit(value).alias(column) for column, value in values.items()]
        single_row_df = run.spark.range(1, numPartitions=1)
        store(
            single_row_df.select(
                *columns, F.lit(sample).cast("string").alias("log_sample")
            ),
            batch_stats,
        )

    return _start_batch_aggregation(messages, run, name, evaluate_batch, rule)


def _start_batch_aggregation(
    messages: DataFrame,
    run: StreamRun,
    name: str,
    evaluate: BatchWriter,
    rule: AlertRule,
) -> StreamingQuery:
    """Count each micro-batch by window and error message, log its error rate and call ``evaluate``.

    Messages that cannot be decoded are included in the counts.
    """

    def count_events(events: DataFrame) -> DataFrame:
        received_micros = F.unix_micros("received_at")
        return events.groupBy(rule.window_start("received_at"), "error_message").agg(
            F.count("*").alias("occurrences"),
            F.min(received_micros).alias("first"),
            F.max(received_micros).alias("last"),
        )

    def process_batch(counts: DataFrame, batch_id: int) -> None:
        totals = counts.agg(F.min("first"), F.max("last"), *message_count_aggs())
        rate_label = format_percent("error_count", "total_count")
        first_micros, last_micros, *metrics = totals.select(
            "*", error_rate(), rate_label, rule.fires()
        ).first()
        batch_stats = Delivery(
            batch_id, from_micros(first_micros), from_micros(last_micros), *metrics
        )
        log_args = batch_stats.error_count, batch_stats.total_count
        log.info(
            "Delivery %d: %d of %d messages are errors (%s)",
            batch_id,
            *log_args,
            batch_stats.rate_label,
        )
        evaluate(counts, batch_stats)

    events = decode_messages(messages).select(
        "received_at", rule.error_text().alias("error_message")
    )
    return run.for_each_delivery(events, name, process_batch, summarise=count_events)


def get_window_error_rates_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = (
        "batch_start timestamp, total_count bigint, error_count bigint, distinct_errors bigint, "
        "error_rate double, is_anomaly boolean, batch_date date"
    )
    return ParquetTable(spark, path, schema, ["batch_date"])


def start_window_error_rates_stream(
    messages: DataFrame,
    table: ParquetTable,
    run: StreamRun,
    rule: AlertRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Upsert the error rate and anomaly flag of every arrival-time window, anomalous or not."""
    run.claim("ratings", table)

    def write_batch(evaluations: DataFrame, _: Delivery) -> None:
        error_rates = evaluations.withColumns(
            {"batch_start": "window_start", "batch_date": utc_date("window_start")}
        )
        table.upsert(
            materialize(error_rates), ["batch_start"], prefer=F.col("total_count")
        )

    return start_window_evaluation(
        messages, run, "ratings", write_batch, rule, sample_size=0
    )


def get_batch_error_rates_table(spark: SparkSession, path: str) -> BatchLog:
    schema = (
        "first_received_at timestamp, last_received_at timestamp, total_count bigint, error_count bigint, "
        f"error_rate double, rate_label string, is_anomaly boolean, log_sample string, {BATCH_COLUMNS}"
    )
    return BatchLog(spark, path, schema)


def start_batch_error_rates_stream(
    messages: DataFrame, table: BatchLog, run: StreamRun, rule: AlertRule = DEFAULT_RULE
) -> StreamingQuery:
    """Append the error rate and anomaly flag of every non-empty micro-batch, anomalous or not."""
    run.claim("delivery_ratings", table)

    def write_batch(evaluation: DataFrame, batch_stats: Delivery) -> None:
        table.append_batch(evaluation, 0, batch_stats.batch_id)

    return start_batch_evaluation(
        messages, run, "delivery_ratings", write_batch, rule, SAMPLE_SIZE
    )


def read_numbered_batches(table: BatchLog) -> DataFrame:
    """Read the per-batch error rates with a zero-based ``delivery_no``.

    Unlike the batch ID, ``delivery_no`` does not count empty micro-batches.
    """
    error_rates = table.read().drop("stream_id", "event_date")
    block = F.shiftright("batch_id", 16)
    numbered = with_running_aggregates(
        error_rates,
        [],
        ["batch_id"],
        block,
        {"place": RunningAggregate(F.sum, F.lit(1))},
    )
    return numbered.select(
        (F.col("place") - 1).alias("delivery_no"), *error_rates.drop("batch_id").columns
    )
