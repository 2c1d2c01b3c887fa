"""Deduplication, sessionization and checkout matching on a stream of typed log events."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultlens.functions.text import user_id_or_null
from faultlens.functions.times import (
    HOUR,
    format_interval,
    period_number,
    seconds_between,
    shift_time,
)
from faultlens.operators.messages import EVENT_COLUMNS
from faultlens.operators.ranking import get_min_timestamp
from faultlens.operators.timeline import RunningAggregate, with_running_aggregates
from faultlens.rule import ALLOWED_LATENESS, DEFAULT_RULE, AlertRule
from faultlens.sources.batch_log import BATCH_COLUMNS, DEFAULT_STREAM_ID, BatchLog
from faultlens.streaming.clocks import arrived_within, with_arrival_watermark
from faultlens.streaming.runtime import StreamRun

DEFAULT_STATE_TTL = timedelta(minutes=10)

# Checkouts and payments are sorted in time buckets of this size to limit skew from high-volume users.
_MATCHING_BLOCK = timedelta(seconds=1)


def start_deduplication(
    events: DataFrame,
    events_path: str,
    quarantine_path: str,
    run: StreamRun,
    state_ttl: timedelta = HOUR,
) -> list[StreamingQuery]:
    """Deduplicate events by content, ignoring their IDs, and append them to ``events_path``.

    Each event stays in state for ``state_ttl`` after its event time. Rows that arrive later or have no
    event time cannot be deduplicated and are written to ``quarantine_path``.
    """
    is_on_time = arrived_within(state_ttl)
    partially_deduplicated = _deduplicate_within_batches(events.filter(is_on_time))
    deduplicated = with_arrival_watermark(
        partially_deduplicated, is_on_time, state_ttl
    ).dropDuplicates()
    return [
        run.append(deduplicated, "unique_events", events_path),
        run.append(events.filter(~is_on_time), "unchecked_events", quarantine_path),
    ]


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch so that a burst of duplicates is not shuffled to one task.

    Unlike an aggregation, streaming ``dropDuplicates`` has no map-side combine before its shuffle.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                EVENT_COLUMNS, use_threads=False
            )
            deduplicated = groups.aggregate([("received_at", "max")])
            yield from deduplicated.rename_columns(batch.schema.names).to_batches()

    projected = events.select(*EVENT_COLUMNS, "received_at")
    return projected.mapInArrow(deduplicate, projected.schema)


def find_failed_sessions(
    events: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    gap: timedelta = DEFAULT_STATE_TTL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return sessions with at least one error. A session ends after more than ``gap`` of user inactivity."""
    is_eligible = arrived_within(lateness) & user_id_or_null().isNotNull()
    last_error_time = F.max(F.when(rule.is_error(), F.col("event_time")))
    return (
        with_arrival_watermark(events, is_eligible, lateness)
        .groupBy("user_id", F.session_window("event_time", format_interval(gap)))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("last_event"),
            F.count("*").alias("event_count"),
            F.count_if(rule.is_error()).alias("error_count"),
            (last_error_time == F.max("event_time")).alias("ended_in_error"),
        )
        .filter(F.col("error_count") > 0)
        .drop("session_window")
    )


def match_checkouts(
    payments: DataFrame, checkouts: DataFrame, lookback: timedelta
) -> DataFrame:
    """As-of join each payment to the user's latest checkout within ``lookback``, if there is one.

    Both inputs are unioned and ordered by time, and the latest checkout is forward-filled. A range
    join would pair every payment of a high-volume user with every checkout in the lookback period.
    """
    checkout = F.struct("event_time", "log_id").alias("checkout")
    combined = checkouts.select(
        "user_id", "event_time", checkout, F.lit(False).alias("is_payment")
    )
    combined = combined.filter(user_id_or_null().isNotNull()).unionByName(
        payments.select(
            "log_id", "user_id", "event_time", F.lit(True).alias("is_payment")
        ),
        allowMissingColumns=True,
    )
    forward_filled = with_running_aggregates(
        combined,
        keys=["user_id"],
        order_by=["event_time", "is_payment"],
        block=period_number("event_time", _MATCHING_BLOCK),
        folds={"latest": RunningAggregate(F.max, F.col("checkout"))},
    )
    match = F.when(
        F.col("latest.event_time") >= shift_time("event_time", -lookback),
        F.col("latest"),
    )
    return forward_filled.filter("is_payment").select(
        "log_id",
        "user_id",
        "event_time",
        match.log_id.alias("checkout_log_id"),
        seconds_between(match.event_time, "event_time").alias("wait_seconds"),
    )


def get_checkouts_table(spark: SparkSession, path: str) -> BatchLog:
    return BatchLog(
        spark,
        path,
        f"event_time timestamp, log_id bigint, user_id string, {BATCH_COLUMNS}",
    )


def get_failures_table(spark: SparkSession, path: str) -> BatchLog:
    schema = (
        "event_time timestamp, log_id bigint, user_id string, checkout_log_id bigint, "
        f"wait_seconds double, {BATCH_COLUMNS}"
    )
    return BatchLog(spark, path, schema)


def start_checkout_failures_stream(
    events: DataFrame,
    checkouts: BatchLog,
    failures: BatchLog,
    run: StreamRun,
    rule: AlertRule = DEFAULT_RULE,
    lookback: timedelta = DEFAULT_STATE_TTL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Write each failed payment with its preceding checkout.

    Both event types are buffered and deduplicated in state until their window closes. By then every
    earlier checkout has also been emitted, even one that arrived after the payment.
    """
    for table in (checkouts, failures):
        run.claim("checkout_failures", table)
    is_checkout = F.col("event_type") == "checkout_start"
    is_failure = (F.col("event_type") == "payment") & rule.is_error()
    key_columns = ["log_id", "user_id", "event_type"]
    finalized_events = (
        with_arrival_watermark(
            events, arrived_within(lateness) & (is_checkout | is_failure), lateness
        )
        .groupBy(F.window("event_time", format_interval(rule.window)), *key_columns)
        .agg(F.min("event_time").alias("event_time"))
        .drop("window")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkouts.append_batch(
            batch_df.filter(is_checkout), DEFAULT_STREAM_ID, batch_id
        )
        since = get_min_timestamp(batch_df, "event_time") - lookback
        recent_checkouts = checkouts.read_since(since.date()).filter(
            F.col("event_time") >= since
        )
        matched = match_checkouts(
            batch_df.filter(~is_checkout), recent_checkouts, lookback
        )
        failures.append_batch(matched, DEFAULT_STREAM_ID, batch_id)

    return run.for_each_delivery(finalized_events, "checkout_failures", write_batch)
