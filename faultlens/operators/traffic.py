"""Counts and profiles of log traffic."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.text import user_id_or_null
from faultlens.functions.times import (
    DAY,
    HOUR,
    floor_time,
    format_interval,
    utc_date,
    utc_hour,
)
from faultlens.operators.detection import (
    error_count_aggs,
    error_rate,
    filter_timestamped_events,
)
from faultlens.operators.metrics import explode_by_grain
from faultlens.rule import DEFAULT_RULE, WINDOW, AlertRule

# Every task emits a sketch per time bucket. Sketches are pre-merged into this many salt buckets
# so that no single task has to merge all sketches for a skewed time bucket.
_MERGE_BUCKETS = 64


def _merge_bucket() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))


def count_by_status(events: DataFrame, window: timedelta | None = WINDOW) -> DataFrame:
    """Count events per window and status code in a batch or streaming DataFrame.

    If ``window`` is None, group by exact timestamp instead.
    """
    event_count = F.count("*").alias("event_count")
    if window is None:
        counts = (
            filter_timestamped_events(events)
            .groupBy("event_time", "status_code")
            .agg(event_count)
        )
        return counts.withColumnRenamed("event_time", "window_start")
    counts = events.groupBy(
        F.window("event_time", format_interval(window)), "status_code"
    ).agg(event_count)
    return counts.select(
        F.col("window.start").alias("window_start"), "status_code", "event_count"
    )


def compute_seasonal_baseline(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE, tolerance: float = 3.0
) -> DataFrame:
    """Compare hourly error rates per event type with the median for that hour across all days.

    ``spread`` is the median absolute deviation. Each median is computed over one row per day.
    """
    hourly_rates = (
        filter_timestamped_events(events)
        .groupBy("event_type", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(*error_count_aggs(rule))
        .select("*", error_rate(), utc_hour("hour_start").alias("hour_of_day"))
    )
    seasonal_window = Window.partitionBy("event_type", "hour_of_day")
    rate = F.col("error_rate")
    baseline_rate = F.col("usual_rate")
    exceeds_tolerance = rate - (baseline_rate + tolerance * F.col("spread")) > 1e-9
    return (
        hourly_rates.withColumn("usual_rate", F.median(rate).over(seasonal_window))
        .withColumn(
            "spread", F.median(F.abs(rate - baseline_rate)).over(seasonal_window)
        )
        .withColumn(
            "is_high", (F.col("error_count") > rule.count_threshold) & exceeds_tolerance
        )
        .drop("hour_of_day")
    )


def estimate_users(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE, precision: int = 14
) -> DataFrame:
    """Estimate distinct users and users with errors per hour and day using HyperLogLog sketches.

    Daily estimates merge the hourly sketches, so the log is scanned once. The standard error is
    about ``2 ** (-precision / 2)``.
    """
    user_id = user_id_or_null()
    hourly_sketches = (
        filter_timestamped_events(events)
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"), _merge_bucket())
        .agg(
            F.count("*").alias("event_count"),
            F.hll_sketch_agg(user_id, precision).alias("active_users"),
            F.hll_sketch_agg(F.when(rule.is_error(), user_id), precision).alias(
                "affected_users"
            ),
        )
    )
    return (
        explode_by_grain(hourly_sketches, "hour_start", {"hour": HOUR, "day": DAY})
        .groupBy("grain", "bucket_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("active_users")).alias(
                "active_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("affected_users")).alias(
                "affected_users"
            ),
        )
    )


def estimate_frequent_errors(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE, min_support: float = 0.01
) -> DataFrame:
    """Estimate the frequent error messages per arrival date.

    The result includes every message that accounts for at least ``min_support`` of the day's
    errors, and none that accounts for less than half that fraction.

    A frequent-items sketch with n counters has an error bound of 3.5/n of the day's errors. It is
    sized to keep that below ``min_support / 4``, and the reporting threshold is ``0.75 * min_support``.
    """
    top_k = round(2 / min_support)
    max_items_tracked = round(40 / min_support)
    sketch = F.call_function(
        "approx_top_k_accumulate", "error_message", F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(max_items_tracked)
    )
    top_messages = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(top_k))
    return (
        events.filter(rule.is_error())
        .groupBy(utc_date("received_at").alias("received_date"), _merge_bucket())
        .agg(sketch.alias("sketch"), F.count("*").alias("errors"))
        .groupBy("received_date")
        .agg(top_messages.alias("leaders"), F.sum("errors").alias("day_errors"))
        .select(
            "received_date",
            F.inline("leaders").alias("error_message", "estimated_count"),
            "day_errors",
        )
        .filter(F.col("estimated_count") >= 0.75 * min_support * F.col("day_errors"))
    )
