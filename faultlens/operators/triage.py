"""Incident triage: duration, user impact and likely root causes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.text import user_id_or_null, message_signature
from faultlens.functions.times import DAY, to_micros, period_number, shift_time
from faultlens.operators.detection import (
    incidents,
    count_messages,
    rollup_message_counts,
    filter_timestamped_events,
)
from faultlens.operators.hot_keys import salted_join
from faultlens.operators.ranking import top_n_per_key
from faultlens.operators.timeline import (
    RunningAggregate,
    SlidingAggregate,
    with_running_aggregates,
    with_sliding_aggregates,
)
from faultlens.rule import DEFAULT_RULE, AlertRule
from faultlens.sources.scratch import materialize


def merge_consecutive_incidents(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE
) -> DataFrame:
    """Merge incidents in consecutive windows into episodes, each with its most frequent message."""
    message_counts = materialize(count_messages(events, rule))
    numbered_incidents = with_running_aggregates(
        rollup_message_counts(message_counts).filter(rule.fires()),
        keys=[],
        order_by=["window_start"],
        block=period_number("window_start", DAY),
        folds={"incident_no": RunningAggregate(F.sum, F.lit(1))},
    )
    # Gaps and islands: window number minus incident number is constant across consecutive windows.
    episode_id = period_number("window_start", rule.window) - F.col("incident_no")
    episode_windows = materialize(numbered_incidents.withColumn("episode", episode_id))
    episodes = episode_windows.groupBy("episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max(rule.window_end()).alias("episode_end"),
        F.count("*").alias("window_count"),
        F.sum("total_count").alias("total_count"),
        F.sum("error_count").alias("error_count"),
        F.max("error_rate").alias("peak_rate"),
    )
    top_messages = (
        message_counts.filter(F.col("error_message").isNotNull())
        .join(episode_windows.select("window_start", "episode"), "window_start")
        .groupBy("episode", "error_message")
        .agg((-F.sum("occurrences")).alias("rarity"))
        .groupBy("episode")
        .agg(
            F.min(F.struct("rarity", "error_message")).error_message.alias(
                "top_message"
            )
        )
    )
    return episodes.join(top_messages, "episode").drop("episode")


def rank_suspect_signatures(
    events: DataFrame, rule: AlertRule = DEFAULT_RULE, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` error signatures per incident that most exceed their expected count.

    The expected count is based on the signature's share of traffic in non-incident windows.
    """
    normalized_events = events.withColumn(
        "error_message", message_signature(rule.error_text())
    )
    signature_counts = materialize(count_messages(normalized_events, rule))
    windows = rollup_message_counts(signature_counts).select(
        "window_start", "total_count", rule.fires().alias("fires")
    )
    errors = (
        signature_counts.filter(F.col("error_message").isNotNull())
        .withColumnsRenamed(
            {"error_message": "signature", "occurrences": "error_count"}
        )
        .join(windows, "window_start")
    )
    is_baseline = ~F.col("fires")
    baseline_total = (
        windows.filter(is_baseline).agg(F.sum("total_count")).first()[0] or 1
    )
    baseline_errors = (
        errors.filter(is_baseline)
        .groupBy("signature")
        .agg(F.sum("error_count").alias("calm_errors"))
    )

    # Rank on integer values before dividing so that ties stay exact.
    scaled_expected = _to_decimal("total_count") * _to_decimal("calm_errors")
    scaled_excess = _to_decimal("error_count") * baseline_total - scaled_expected
    incident_errors = (
        errors.filter("fires")
        .join(baseline_errors, "signature", "left")
        .fillna({"calm_errors": 0})
    )
    order_by = [scaled_excess.desc(), "signature"]
    return top_n_per_key(
        incident_errors, ["window_start"], order_by, top_n, "suspect_rank"
    ).select(
        "window_start",
        "suspect_rank",
        "signature",
        "error_count",
        (scaled_expected.cast("double") / baseline_total).alias("expected_count"),
    )


def _to_decimal(col_name: str) -> Column:
    return F.col(col_name).cast("decimal(18, 0)")


def compute_user_impact(
    events: DataFrame,
    rule: AlertRule = DEFAULT_RULE,
    patience: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count active, affected and recovered users per incident.

    A user is affected if they had an error, and recovered if they had a successful event within
    ``patience`` after their last error.
    """
    if patience < rule.window:
        raise ValueError("patience must be at least one window")
    user_activity = _aggregate_incident_user_activity(events, rule, patience)
    lookahead_aggs = {
        "next_success": SlidingAggregate(
            F.min("first_success"), rule.window, patience + rule.window
        )
    }
    incident_activity = with_sliding_aggregates(
        user_activity, ["user_id"], "window_start", lookahead_aggs
    ).filter("is_incident")

    has_user_id = F.col("user_id").isNotNull()
    last_error = F.col("last_error")
    has_recovered = (F.col("last_success") > last_error) | (
        F.col("next_success") <= shift_time(last_error, patience)
    )
    return incident_activity.groupBy("window_start").agg(
        F.count("user_id").alias("active_users"),
        F.count_if(has_user_id & last_error.isNotNull()).alias("affected_users"),
        F.count_if(has_user_id & has_recovered).alias("recovered_users"),
        F.sum(F.when(has_user_id, 0).otherwise(F.col("error_count"))).alias(
            "anonymous_errors"
        ),
    )


def _aggregate_incident_user_activity(
    events: DataFrame, rule: AlertRule, patience: timedelta
) -> DataFrame:
    """Aggregate events to one row per user and window, for incidents and their recovery periods.

    The salted join spreads bursts across many tasks, each of which pre-aggregates by user and window.
    """
    offsets = F.sequence(
        F.lit(0),
        F.lit(to_micros(patience + rule.window)),
        F.lit(to_micros(rule.window)),
    )
    candidate_windows = materialize(
        incidents(events, rule)
        .select("window_start", F.explode(offsets).alias("delay"))
        .groupBy(
            F.timestamp_micros(F.unix_micros("window_start") + F.col("delay")).alias(
                "window_start"
            )
        )
        .agg((F.min("delay") == 0).alias("is_incident"))
    )
    is_success = F.col("status_code").between(200, 399)
    success_time = F.when(is_success, F.col("event_time"))
    windowed_events = filter_timestamped_events(events).withColumn(
        "window_start", rule.window_start()
    )
    return (
        salted_join(
            windowed_events, candidate_windows, "window_start", spread_by="log_id"
        )
        .filter(F.col("is_incident") | is_success)
        .groupBy("window_start", "is_incident", user_id_or_null().alias("user_id"))
        .agg(
            F.count_if(rule.is_error()).alias("error_count"),
            F.max(F.when(rule.is_error(), F.col("event_time"))).alias("last_error"),
            F.min(success_time).alias("first_success"),
            F.max(success_time).alias("last_success"),
        )
    )
