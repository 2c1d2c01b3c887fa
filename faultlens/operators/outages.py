"""Evaluate the alert rule against manually recorded outage tickets."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.times import DAY, period_number, seconds_between, utc_date
from faultlens.operators.detection import incidents, count_window_errors
from faultlens.operators.ranking import top_n_per_key
from faultlens.rule import SAMPLE_SIZE, DEFAULT_RULE, AlertRule

RATE_PERCENTS = (10, 15, 20, 30, 50)
MIN_ERROR_COUNTS = (2, 5, 10, 20, 50)


def is_valid_ticket() -> Column:
    return F.coalesce(F.col("ended_at") > F.col("started_at"), F.lit(False))


def join_tickets(
    windows: DataFrame, tickets: DataFrame, how: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Join windows to the valid tickets that overlap them in time.

    Tickets are exploded to one row per day spanned, which turns the range join into an equi-join.
    """
    first_window = rule.window_start("started_at")
    days = F.sequence(period_number(first_window, DAY), period_number("ended_at", DAY))
    ticket_days = tickets.filter(is_valid_ticket()).select(
        "ticket_id", "started_at", "ended_at", F.explode(days).alias("day")
    )
    overlaps = (
        (period_number("window_start", DAY) == F.col("day"))
        & (F.col("window_start") < F.col("ended_at"))
        & (F.col("started_at") < rule.window_end())
    )
    return windows.join(ticket_days, overlaps, how).drop("day")


def label_outages(
    windows: DataFrame, tickets: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``is_outage`` and ``outage_since`` (the earliest overlapping ticket's start) to each window."""
    return (
        join_tickets(windows, tickets, "left", rule)
        .groupBy(*windows.columns)
        .agg(F.min("started_at").alias("outage_since"))
        .withColumn("is_outage", F.col("outage_since").isNotNull())
    )


def compute_detection_delays(
    events: DataFrame, tickets: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return each ticket's detection outcome and the delay until its first incident window closed."""
    detections = (
        join_tickets(incidents(events, rule), tickets, "inner", rule)
        .groupBy("ticket_id")
        .agg(
            F.count("*").alias("incident_count"),
            F.min(rule.window_end()).alias("detected_at"),
        )
    )
    outcome = (
        F.when(~is_valid_ticket(), "invalid")
        .when(F.col("detected_at").isNull(), "missed")
        .otherwise("caught")
    )
    return tickets.join(detections, "ticket_id", "left").select(
        "ticket_id",
        outcome.alias("outcome"),
        F.coalesce("incident_count", F.lit(0)).alias("incident_count"),
        "detected_at",
        seconds_between("started_at", "detected_at").alias("delay_seconds"),
    )


def backtest_thresholds(
    events: DataFrame,
    tickets: DataFrame,
    rate_percents: Sequence[int] = RATE_PERCENTS,
    min_error_counts: Sequence[int] = MIN_ERROR_COUNTS,
    rule: AlertRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute precision and recall for every pair of rate and count thresholds in one scan of the log."""
    threshold_cols = ["rate_percent", "min_errors"]
    grid = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(rate).alias("rate_percent"),
                    F.lit(min_errors).alias("min_errors"),
                )
                for rate, min_errors in product(rate_percents, min_error_counts)
            ]
        )
    )
    error_count = F.col("error_count")
    is_firing = (error_count > F.col("min_errors")) & (
        100 * error_count > F.col("rate_percent") * F.col("total_count")
    )
    candidates = count_window_errors(events, rule).filter(
        error_count > min(min_error_counts)
    )
    outcomes = (
        join_tickets(candidates, tickets, "left", rule)
        .select("*", grid)
        .filter(is_firing)
        .withColumn(
            "true_window", F.when(F.col("ticket_id").isNotNull(), F.col("window_start"))
        )
        .groupBy(*threshold_cols)
        .agg(
            F.count_distinct("window_start").alias("fired_windows"),
            F.count_distinct("true_window").alias("true_windows"),
            F.count_distinct("ticket_id").alias("caught_tickets"),
        )
    )
    thresholds = tickets.agg(
        F.count_if(is_valid_ticket()).alias("valid_tickets")
    ).select("*", grid)
    return (
        thresholds.join(outcomes, threshold_cols, "left")
        .fillna(0)
        .withColumn("window_precision", F.try_divide("true_windows", "fired_windows"))
        .withColumn("ticket_recall", F.try_divide("caught_tickets", "valid_tickets"))
        .drop("valid_tickets")
    )


def build_outage_summaries(
    tickets: DataFrame,
    events: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    max_messages: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``(ticket_id, body)`` per outage with errors: a runbook section listing its most frequent errors."""
    days = F.sequence(period_number("started_at", DAY), period_number("ended_at", DAY))
    ticket_days = tickets.filter(is_valid_ticket()).withColumn("day", F.explode(days))
    errors = events.filter(rule.is_error()).withColumn(
        "day", period_number("event_time", DAY)
    )
    outage_errors = errors.join(ticket_days, "day").filter(
        "started_at <= event_time AND event_time < ended_at"
    )
    ticket_cols = "ticket_id", "blamed_service", "started_at"
    message_counts = outage_errors.groupBy(*ticket_cols, "error_message").count()
    top_errors = top_n_per_key(
        message_counts,
        ["ticket_id"],
        [F.desc("count"), "error_message"],
        max_messages,
        "place",
    )
    body = F.concat_ws(
        "\n",
        F.concat(
            F.lit("## Incident: "), F.coalesce("blamed_service", F.lit("unknown"))
        ),
        F.concat(F.lit("**Date:** "), utc_date("started_at").cast("string")),
        F.lit("**Error Logs:**"),
        F.sort_array(F.collect_list(F.struct("place", "error_message")))[
            "error_message"
        ],
    )
    return (
        top_errors.groupBy(*ticket_cols)
        .agg(body.alias("body"))
        .select("ticket_id", "body")
    )
