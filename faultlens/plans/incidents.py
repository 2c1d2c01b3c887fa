"""Queries that detect and analyze incidents in the archived logs."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import detection, outages, triage
from faultlens.sources.inputs import load


def incident_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which errors spiked, each with up to ten distinct error messages."""
    message_counts = detection.count_messages(load(spark, data_dir, "service_logs"))
    return detection.sample_incidents(message_counts)


def incident_distinct_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct error messages per incident, flagging those included in its sample."""
    return detection.incident_messages(load(spark, data_dir, "service_logs"))


def incidents_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect incidents per event type, including those masked by otherwise healthy traffic."""
    return detection.detect_incidents_by(
        load(spark, data_dir, "service_logs"), "event_type"
    )


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive incidents into episodes with their time range, counts and most frequent message."""
    return triage.merge_consecutive_incidents(load(spark, data_dir, "service_logs"))


def arrival_vs_event_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incidents by arrival time and event time to identify alerts caused by late data."""
    return detection.compare_event_and_arrival_time(
        load(spark, data_dir, "service_logs")
    )


def incident_user_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users affected by each incident and those who recovered within ten minutes."""
    return triage.compute_user_impact(load(spark, data_dir, "service_logs"))


def incident_top_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three error signatures per incident that most exceed their non-incident baseline."""
    return triage.rank_suspect_signatures(load(spark, data_dir, "service_logs"))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest 25 combinations of error rate and count thresholds against the recorded outages."""
    events = load(spark, data_dir, "service_logs")
    tickets = load(spark, data_dir, "outage_tickets")
    return outages.backtest_thresholds(events, tickets)


def outage_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the alert rule detected each recorded outage, and the detection delay."""
    events = load(spark, data_dir, "service_logs")
    tickets = load(spark, data_dir, "outage_tickets")
    return outages.compute_detection_delays(events, tickets)
