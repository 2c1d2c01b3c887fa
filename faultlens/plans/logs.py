"""Queries on raw messages and archived log events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.jobs import ingest
from faultlens.operators import delivery, detection, messages, traffic
from faultlens.sources.inputs import load, load_repartitioned
from faultlens.sources.scratch import new_scratch_path
from faultlens.sources.topics import FolderTopic, Topic


def decode_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw messages into typed events, flagging corrupt records instead of dropping them."""
    decoded = messages.decode_messages(
        load_repartitioned(spark, data_dir, "log_messages")
    )
    return decoded.select(
        "partition_id", "msg_offset", *messages.EVENT_COLUMNS, "is_corrupt"
    )


def publish_log_events(
    spark: SparkSession, data_dir: str, *, topic: Topic | None = None
) -> DataFrame:
    """Publish archived events to a topic as JSON messages, then read them back."""
    topic = topic or FolderTopic(new_scratch_path(spark, "topic"))
    topic.publish(messages.encode_events(load(spark, data_dir, "service_logs")))
    payload = F.col("payload").cast("string")
    parsed_event = F.from_json(payload, messages.PAYLOAD_SCHEMA).alias("event")
    return (
        topic.read(spark)
        .select(payload, parsed_event)
        .select("payload", "event.*")
        .withColumnRenamed("timestamp", "wire_time")
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw messages to the events or quarantine table and return the quarantined records."""
    events = ingest.events_table(spark, new_scratch_path(spark, "events"))
    quarantine = ingest.quarantine_table(spark, new_scratch_path(spark, "quarantine"))
    ingest.validate_messages(
        load_repartitioned(spark, data_dir, "log_messages"), events, quarantine
    )
    payload_size = messages.payload_bytes().alias("payload_bytes")
    return quarantine.read().select(
        "partition_id", "msg_offset", "received_at", "reason", payload_size
    )


def counts_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by exact timestamp and status code, without windowing."""
    return traffic.count_by_status(load(spark, data_dir, "service_logs"), window=None)


def error_rate_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error rate per window, as a fraction and as a percentage label."""
    return detection.window_error_rates(load(spark, data_dir, "service_logs"))


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and errors that a one-minute watermark would drop from each batch."""
    return delivery.audit_lateness(load(spark, data_dir, "service_logs"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unconsumed offset ranges in the log topic, e.g. after a restart without a checkpoint."""
    return delivery.find_offset_gaps(load(spark, data_dir, "log_messages"))


def seasonal_error_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event type's hourly error rate with its baseline for that hour of the day."""
    return traffic.compute_seasonal_baseline(load(spark, data_dir, "service_logs"))


def approx_affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active users and users affected by errors, per hour and per day."""
    return traffic.estimate_users(load(spark, data_dir, "service_logs"))


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that account for at least 1% of a day's errors, with approximate counts."""
    return traffic.estimate_frequent_errors(load(spark, data_dir, "service_logs"))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly delivery delay percentiles, for evaluating the allowed lateness."""
    return delivery.delay_percentiles(load(spark, data_dir, "service_logs"))
