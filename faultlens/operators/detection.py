"""Compute error rates, incidents and error samples from typed log events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.text import format_percent
from faultlens.operators.ranking import top_n_per_key
from faultlens.rule import SAMPLE_SIZE, DEFAULT_RULE, AlertRule
from faultlens.sources.scratch import materialize


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Drop events with a null event time, which cannot be assigned to a window."""
    return events.filter(F.col("event_time").isNotNull())


def error_rate() -> Column:
    return F.try_divide("error_count", "total_count").alias("error_rate")


def error_count_aggs(rule: AlertRule) -> list[Column]:
    """Return the aggregate expressions that the alert rule is evaluated on."""
    return [
        F.count("*").alias("total_count"),
        F.count_if(rule.is_error()).alias("error_count"),
    ]


def count_window_errors(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return ``total_count`` and ``error_count`` for every non-empty window."""
    return (
        filter_timestamped_events(events)
        .groupBy(rule.window_start())
        .agg(*error_count_aggs(rule))
    )


def window_error_rates(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return ``count_window_errors`` with the error rate as a number and as a formatted percentage."""
    label = format_percent("error_count", "total_count").alias("rate_label")
    return count_window_errors(events, rule).select("*", error_rate(), label)


def incidents(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return the windows in which the alert rule fires."""
    return count_window_errors(events, rule).filter(rule.fires())


def count_messages(events: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Count ``occurrences`` per window and error message, grouping all other events under a null message.

    The result has everything detection needs and is far smaller than the log.
    """
    return (
        filter_timestamped_events(events)
        .groupBy(rule.window_start(), rule.error_text().alias("error_message"))
        .agg(F.count("*").alias("occurrences"))
    )


def message_count_aggs() -> list[Column]:
    """Return the equivalent of ``error_count_aggs`` for the output of ``count_messages``."""
    error_occurrences = F.when(
        F.col("error_message").isNotNull(), F.col("occurrences")
    ).otherwise(0)
    return [
        F.sum("occurrences").alias("total_count"),
        F.sum(error_occurrences).alias("error_count"),
    ]


def rollup_message_counts(message_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_messages`` to one row per window."""
    distinct_errors = F.count("error_message").alias("distinct_errors")
    window_counts = message_counts.groupBy("window_start").agg(
        *message_count_aggs(), distinct_errors
    )
    return window_counts.select("*", error_rate())


def sample_error_messages(message_counts: DataFrame, sample_size: int) -> DataFrame:
    """Return the first error messages of each window in code-point order, with at most one null."""
    # Sorting by the count does not affect the order. It makes this branch require the same columns as
    # ``rollup_message_counts``, so both reuse one shuffle and the log is scanned once.
    order_by = [F.col("error_message").asc_nulls_last(), "occurrences"]
    ranked = top_n_per_key(
        message_counts, ["window_start"], order_by, sample_size, "place"
    )
    return ranked.select("window_start", "error_message")


def flag_anomalous_windows(
    message_counts: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return ``rollup_message_counts`` with an ``is_anomaly`` flag.

    Unless ``sample_size`` is 0, also add a ``log_sample`` with one error message per line.
    """
    flagged = rollup_message_counts(message_counts).withColumn(
        "is_anomaly", rule.fires()
    )
    if not sample_size:
        return flagged
    sample_text = F.array_join(F.sort_array(F.collect_list("error_message")), "\n")
    samples = (
        sample_error_messages(message_counts, sample_size)
        .groupBy("window_start")
        .agg(sample_text.alias("log_sample"))
    )
    return flagged.join(samples, "window_start")


def sample_incidents(
    message_counts: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Return the incidents in the output of ``count_messages``, each with its ``log_sample``."""
    anomalies = flag_anomalous_windows(message_counts, rule, sample_size).filter(
        "is_anomaly"
    )
    return anomalies.select(
        "window_start", "total_count", "error_count", "error_rate", "log_sample"
    )


def incident_messages(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return each incident's distinct error messages, flagging those included in its sample."""
    join_keys = ["window_start", "error_message"]
    message_counts = materialize(
        filter_timestamped_events(events)
        .groupBy(rule.window_start(), rule.error_text().alias("error_message"))
        .agg(F.count("*").alias("occurrences"), F.min("event_time").alias("first_seen"))
    )
    messages = message_counts.filter(F.col("error_message").isNotNull()).join(
        rollup_message_counts(message_counts).filter(rule.fires()),
        "window_start",
        "left_semi",
    )
    sampled = sample_error_messages(messages, sample_size).withColumn(
        "in_sample", F.lit(True)
    )
    return messages.join(sampled, join_keys, "left").fillna({"in_sample": False})


def detect_incidents_by(
    events: DataFrame, dimension: str, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Apply the rule per ``dimension`` value. ``is_hidden`` flags incidents that window totals would miss."""
    windowed = filter_timestamped_events(events).withColumn(
        "window_start", rule.window_start()
    )
    dimension_counts = materialize(
        windowed.groupBy("window_start", dimension).agg(*error_count_aggs(rule))
    )
    window_flags = (
        dimension_counts.groupBy("window_start")
        .agg(
            F.sum("total_count").alias("total_count"),
            F.sum("error_count").alias("error_count"),
        )
        .select("window_start", (~rule.fires()).alias("is_hidden"))
    )
    return (
        dimension_counts.filter(rule.fires())
        .select("*", error_rate())
        .join(window_flags, "window_start")
    )


def compare_event_and_arrival_time(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Return the windows in which the rule fires by arrival time, event time or both, with counts for each."""
    window_starts = F.array(
        rule.window_start("received_at"), rule.window_start("event_time")
    )
    exploded = events.select(
        rule.is_error().alias("is_error"), window_starts.alias("slots")
    ).select("is_error", F.posexplode("slots").alias("view", "slot_start"))
    by_arrival = F.col("view") == 0
    is_error = F.col("is_error")
    counts = (
        exploded.filter(F.col("slot_start").isNotNull())
        .groupBy("slot_start")
        .agg(
            F.count_if(by_arrival).alias("arrival_total"),
            F.count_if(by_arrival & is_error).alias("arrival_errors"),
            F.count_if(~by_arrival).alias("event_total"),
            F.count_if(~by_arrival & is_error).alias("event_errors"),
        )
    )
    arrival_fires = rule.fires("arrival_errors", "arrival_total")
    event_fires = rule.fires("event_errors", "event_total")
    fired_by = (
        F.when(arrival_fires & event_fires, "both")
        .when(arrival_fires, "arrival")
        .otherwise("event")
    )
    return counts.filter(arrival_fires | event_fires).withColumn("fired_by", fired_by)
