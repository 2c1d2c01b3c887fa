"""Queries on stored alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import period_number, shift_time
from faultlens.operators.metrics import compute_window_totals
from faultlens.rule import LOOKBACK, DEFAULT_RULE, AlertRule

INSIGHT_PARTS = ("summary", "hypothesis", "recommendation")


def split_insights(alerts: DataFrame) -> DataFrame:
    """Parse ``insight_text`` into summary, hypothesis and recommendation columns.

    ``is_complete`` is true when all three are present and appear in that order.
    """
    part_columns, label_positions = {}, []
    for name in INSIGHT_PARTS:
        rest_of_line = F.regexp_extract("insight_text", rf"(?i){name}:([^\n]*)", 1)
        part_columns[name] = F.nullif(F.btrim(rest_of_line, F.lit(" \t\r*")), F.lit(""))
        label_positions.append(F.regexp_instr("insight_text", F.lit(f"(?i){name}:")))
    has_all_parts = F.concat(*INSIGHT_PARTS).isNotNull()
    is_ordered = (label_positions[0] < label_positions[1]) & (
        label_positions[1] < label_positions[2]
    )
    return alerts.withColumns(part_columns).withColumn(
        "is_complete", has_all_parts & is_ordered
    )


def metrics_before_alerts(
    alerts: DataFrame,
    history: DataFrame,
    lookback: timedelta = LOOKBACK,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """For each alert, aggregate its stream's windows over the ``lookback`` period ending at ``created_at``.

    The range join probes two time buckets of length ``lookback``, so each alert is compared with a
    bounded number of windows regardless of how much history its stream has.
    """
    lookback_start = shift_time("created_at", -lookback)
    buckets = F.array(
        period_number(lookback_start, lookback), period_number("created_at", lookback)
    )
    bucketed_alerts = alerts.select(
        "alert_id", "stream_id", "created_at", F.explode(buckets).alias("bucket")
    )
    windows = compute_window_totals(history, rule).withColumnRenamed(
        "stream_id", "window_stream"
    )
    join_condition = (
        (F.col("stream_id") == F.col("window_stream"))
        & (F.col("bucket") == period_number("window_start", lookback))
        & F.col("window_start").between(lookback_start, F.col("created_at"))
    )
    return (
        bucketed_alerts.join(windows, join_condition, "left")
        .groupBy("alert_id", "stream_id")
        .agg(
            F.count("window_start").alias("window_count"),
            F.coalesce(F.sum("total_count"), F.lit(0)).alias("total_count"),
            F.coalesce(F.sum("failed_count"), F.lit(0)).alias("failed_count"),
            F.max(F.struct("failed_count", "window_start")).window_start.alias(
                "worst_window"
            ),
        )
    )
