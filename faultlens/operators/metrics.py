"""Queries on stored metrics, where counts from later batches supersede earlier ones."""

from collections.abc import Mapping
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    seconds_between,
    shift_time,
)
from faultlens.operators.timeline import (
    RunningAggregate,
    SlidingAggregate,
    with_running_aggregates,
    with_sliding_aggregates,
    with_previous,
)
from faultlens.rule import DEFAULT_RULE, WINDOW, AlertRule

COUNT_KEY = ("stream_id", "window_start", "status_code")
CHART_GRAINS = {"5min": 5 * MINUTE, "hour": HOUR, "day": DAY}
BURN_RANGES = {"burn_5min": 5 * MINUTE, "burn_1h": HOUR}


def count_version() -> Column:
    """Return a key that orders versions of a count by batch ID, then count. The highest is current.

    Unlike a struct, a single wide decimal allows hash aggregation, which avoids a sort.
    """
    return F.col("batch_id").cast("decimal(19, 0)") * F.lit(Decimal(10**19)) + F.col(
        "event_count"
    )


def get_latest_counts(history: DataFrame) -> DataFrame:
    """Return the count from the latest batch for each stream, window and status code."""
    latest_count = F.max_by("event_count", count_version()).alias("event_count")
    return history.groupBy(*COUNT_KEY).agg(
        F.max("batch_id").alias("batch_id"), latest_count
    )


def count_where(condition: Column) -> Column:
    """Sum ``event_count`` over the rows matching ``condition``, or return 0 if none match."""
    return F.sum(F.when(condition, F.col("event_count")).otherwise(0))


def _total_aggregates(rule: AlertRule) -> list[Column]:
    failed_count = count_where(F.col("status_code") == rule.error_status)
    return [
        F.sum("event_count").alias("total_count"),
        failed_count.alias("failed_count"),
    ]


def compute_window_totals(
    history: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Compute ``total_count`` and ``failed_count`` per stream and window.

    Metrics do not store error messages, so every event with the error status counts as failed.
    """
    return (
        get_latest_counts(history)
        .groupBy("stream_id", "window_start")
        .agg(*_total_aggregates(rule))
    )


def get_nonempty_windows(
    history: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return totals for windows with at least one event, where the failure rate is defined."""
    return compute_window_totals(history, rule).filter(F.col("total_count") > 0)


def explode_by_grain(
    df: DataFrame, time_col: str, grains: Mapping[str, timedelta]
) -> DataFrame:
    """Explode each row into one row per ``grain``, with the corresponding ``bucket_start``."""
    buckets = [
        F.struct(
            F.lit(name).alias("grain"),
            floor_time(time_col, width).alias("bucket_start"),
        )
        for name, width in grains.items()
    ]
    return df.select("*", F.inline(F.array(*buckets)))


def roll_up(
    history: DataFrame,
    grains: Mapping[str, timedelta] = CHART_GRAINS,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute each bucket's totals and peak window total, per stream and overall (null ``stream_id``)."""
    stream_keys = ["stream_id", "window_start"]
    overall_keys = ["window_start"]
    windows = get_latest_counts(history).groupingSets(
        [stream_keys, overall_keys], *stream_keys
    )
    return (
        explode_by_grain(windows.agg(*_total_aggregates(rule)), "window_start", grains)
        .groupBy("grain", "stream_id", "bucket_start")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("failed_count").alias("failed_count"),
            F.max("total_count").alias("peak_total"),
        )
    )


def find_metric_gaps(
    history: DataFrame, window_duration: timedelta = WINDOW
) -> DataFrame:
    """Find the intervals with no metrics between consecutive stored windows of each stream."""
    lagged = with_previous(
        history.select("stream_id", "window_start").distinct(),
        keys=["stream_id"],
        position="window_start",
        block=period_number("window_start", DAY),
    )
    gaps = lagged.select(
        "stream_id",
        shift_time("previous.window_start", window_duration).alias("silent_from"),
        F.col("window_start").alias("silent_until"),
    )
    gap_seconds = seconds_between("silent_from", "silent_until")
    return gaps.filter(gap_seconds > 0).withColumn("silent_seconds", gap_seconds)


def compute_burn_rates(
    history: DataFrame,
    error_budget: float = 0.05,
    lookbacks: Mapping[str, timedelta] = BURN_RANGES,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute each window's burn rate (failure rate / ``error_budget``), per lookback and cumulatively."""
    count_cols = ("failed_count", "total_count")
    cumulative = with_running_aggregates(
        get_nonempty_windows(history, rule),
        keys=["stream_id"],
        order_by=["window_start"],
        block=period_number("window_start", DAY),
        folds={
            f"burn_all_{count_col}": RunningAggregate(F.sum, F.col(count_col))
            for count_col in count_cols
        },
    )
    frames = {
        f"{name}_{count_col}": SlidingAggregate(
            F.sum(count_col), timedelta.resolution - lookback, timedelta(0)
        )
        for name, lookback in lookbacks.items()
        for count_col in count_cols
    }
    burn_rates = [
        (
            F.col(f"{name}_failed_count") / F.col(f"{name}_total_count") / error_budget
        ).alias(name)
        for name in (*lookbacks, "burn_all")
    ]
    totals = with_sliding_aggregates(cumulative, ["stream_id"], "window_start", frames)
    return totals.select("stream_id", "window_start", *burn_rates)


def compute_incident_lifecycle(
    windows: DataFrame, rule: AlertRule = DEFAULT_RULE, calm_rate: float = 0.10
) -> DataFrame:
    """Return incidents that open when the rule fires and resolve at a failure rate <= ``calm_rate``.

    ``windows`` is the output of ``get_nonempty_windows``. Windows at or below ``calm_rate`` split
    each stream into segments with at most one incident each.
    """
    if calm_rate > rule.rate_threshold:
        raise ValueError("calm_rate must not exceed the rate at which incidents open")
    window_start = F.col("window_start")
    is_firing = rule.fires("failed_count")
    is_calm = F.try_divide("failed_count", "total_count") <= calm_rate
    annotated = with_running_aggregates(
        windows,
        keys=["stream_id"],
        order_by=["window_start"],
        block=period_number(window_start, DAY),
        folds={
            "last_fired": RunningAggregate(F.max, F.when(is_firing, window_start)),
            "last_calm": RunningAggregate(F.max, F.when(is_calm, window_start)),
        },
        include_current=False,
    )
    was_open = F.col("last_fired") == F.greatest("last_fired", "last_calm")
    return (
        annotated.filter(is_firing | was_open)
        .groupBy("stream_id", "last_calm")
        .agg(
            F.min(window_start).alias("opened_at"),
            F.max(F.when(is_calm, window_start)).alias("resolved_at"),
            F.count_if(~is_calm).alias("window_count"),
            F.sum(F.when(~is_calm, F.col("failed_count"))).alias("failed_count"),
        )
        .drop("last_calm")
    )
