"""Estimate each stream's baseline failure rate by iteratively removing high outliers (sigma clipping)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.operators.metrics import get_nonempty_windows
from faultlens.rule import DEFAULT_RULE, AlertRule
from faultlens.sources.scratch import IterationCheckpointer, materialize

_EPSILON = 1e-9


def calibrate(
    history: DataFrame, tolerance: float = 3.0, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return each stream's mean failure rate, excluding outliers, and a proposed alert threshold.

    The threshold is ``tolerance`` standard deviations above the mean. Each iteration is one aggregation
    over the streams that still have outliers, so a stream's rows are never collected in one place.
    """
    rate = (F.col("failed_count") / F.col("total_count")).alias("rate")
    rates = materialize(get_nonempty_windows(history, rule).select("stream_id", rate))
    aggregations = [
        F.count("*").alias("kept_count"),
        F.avg("rate").alias("normal_rate"),
        (F.avg("rate") + tolerance * F.stddev_pop("rate")).alias("proposed_threshold"),
        F.max("rate").alias("highest"),
    ]
    upper_bound = F.col("proposed_threshold") + _EPSILON
    has_outliers = F.col("highest") > upper_bound

    checkpointer = IterationCheckpointer(history.sparkSession)
    initial_stats = rates.groupBy("stream_id").agg(
        F.count("*").alias("window_count"), *aggregations
    )
    stream_stats = checkpointer.save(initial_stats.withColumn("rounds", F.lit(0)))
    while not stream_stats.filter(has_outliers).isEmpty():
        stream_bounds = stream_stats.filter(has_outliers).select(
            "stream_id",
            "window_count",
            (F.col("rounds") + 1).alias("rounds"),
            upper_bound.alias("ceiling"),
        )
        inliers = rates.join(stream_bounds, "stream_id").filter(
            F.col("rate") <= F.col("ceiling")
        )
        clipped_stats = inliers.groupBy("stream_id", "window_count", "rounds").agg(
            *aggregations
        )
        stream_stats = checkpointer.save(
            stream_stats.filter(~has_outliers).unionByName(clipped_stats)
        )
    output_columns = (
        "window_count",
        "kept_count",
        "rounds",
        "normal_rate",
        "proposed_threshold",
    )
    return stream_stats.select("stream_id", *output_columns)
