"""Audit log delivery for late-arriving events and missing messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import (
    DAY,
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    period_number,
    shift_time,
)
from faultlens.operators.detection import filter_timestamped_events
from faultlens.operators.hot_keys import salted_join
from faultlens.operators.timeline import (
    RunningAggregate,
    with_running_aggregates,
    with_previous,
)
from faultlens.rule import ALLOWED_LATENESS, DEFAULT_RULE, AlertRule
from faultlens.sources.scratch import materialize

# Offsets are sorted in blocks of 2 ** _OFFSET_BLOCK_BITS.
_OFFSET_BLOCK_BITS = 16


def is_late_arrival(
    rule: AlertRule = DEFAULT_RULE, lateness: timedelta = ALLOWED_LATENESS
) -> Column:
    """Return whether an event was received more than ``lateness`` after the end of its window."""
    return F.col("received_at") > shift_time(rule.window_end("event_time"), lateness)


def audit_lateness(
    events: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute each arrival batch's watermark from earlier batches and count the events at or before it.

    The watermark join is salted so that a burst of events is distributed across tasks.
    """
    batched = events.withColumn("batch_start", rule.window_start("received_at"))
    watermarks = with_running_aggregates(
        batched.groupBy("batch_start").agg(F.max("event_time").alias("newest")),
        keys=[],
        order_by=["batch_start"],
        block=period_number("batch_start", DAY),
        folds={"late_bound": RunningAggregate(F.max, shift_time("newest", -lateness))},
        include_current=False,
    )
    is_late = F.col("event_time") <= F.col("late_bound")
    return (
        salted_join(
            batched,
            materialize(watermarks.drop("newest")),
            "batch_start",
            spread_by="log_id",
        )
        .groupBy("batch_start", "late_bound")
        .agg(
            F.count("*").alias("total_count"),
            F.count_if(is_late).alias("late_count"),
            F.count_if(is_late & rule.is_error()).alias("late_errors"),
        )
    )


def delay_percentiles(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS, accuracy: int = 2_000
) -> DataFrame:
    """Compute delay percentiles in seconds per arrival hour, with a rank error of at most 1/accuracy."""
    delay_micros = micros_between("event_time", "received_at")
    quantiles = {"p50": 0.50, "p95": 0.95, "p99": 0.99}
    hourly_stats = (
        filter_timestamped_events(events)
        .groupBy(floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(delay_micros > to_micros(lateness)).alias("over_limit"),
            F.percentile_approx(delay_micros, list(quantiles.values()), accuracy).alias(
                "delays"
            ),
        )
    )
    percentile_seconds = {
        name: F.col("delays")[i] / 1e6 for i, name in enumerate(quantiles)
    }
    return hourly_stats.withColumns(percentile_seconds).drop("delays")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between consecutive messages of each topic partition."""
    lagged = with_previous(
        messages.select("partition_id", "msg_offset", "received_at"),
        keys=["partition_id"],
        position="msg_offset",
        block=F.shiftright("msg_offset", _OFFSET_BLOCK_BITS),
        carry=["received_at"],
    )
    prev_offset = F.col("previous.msg_offset")
    offset = F.col("msg_offset")
    return lagged.filter(offset - prev_offset > 1).select(
        "partition_id",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        F.col("previous.received_at").alias("received_before"),
        F.col("received_at").alias("received_after"),
    )
