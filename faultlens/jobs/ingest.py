"""Ingest stored messages and archived logs into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.times import utc_date
from faultlens.jobs.metric_tables import counts_table, store_counts
from faultlens.operators.detection import sample_incidents
from faultlens.operators.messages import decode_messages
from faultlens.rule import DEFAULT_RULE, AlertRule
from faultlens.sources.files import read_log_archive
from faultlens.sources.inputs import SCHEMAS
from faultlens.sources.parquet_table import ParquetTable
from faultlens.sources.scratch import materialize

log = logging.getLogger(__name__)


def _overwrite_date_partitions(
    table: ParquetTable, df: DataFrame, days: DataFrame
) -> None:
    """Overwrite the date partitions in ``days`` with ``df``, clearing those that have no new rows."""
    table.replace_partitions(df, table.vacated(table.read_for_rewrite(days), df))


def events_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = (
        "partition_id bigint, msg_offset bigint, received_at timestamp, event_time timestamp, "
        "user_id string, event_type string, status_code int, error_message string, "
        "received_date date"
    )
    return ParquetTable(spark, path, schema, ["received_date"])


def quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = f"{SCHEMAS['log_messages']}, reason string, received_date date"
    return ParquetTable(spark, path, schema, ["received_date"])


def validate_messages(
    messages_df: DataFrame, events: ParquetTable, quarantine: ParquetTable
) -> dict[str, int]:
    """Write valid messages as typed events, quarantine the rest unchanged, and return reject counts by reason.

    ``messages_df`` must contain complete ``received_date`` partitions, which are overwritten in both tables.
    """
    is_rejected = F.col("reason").isNotNull()
    # Parsing costs more than writing its result, so materialize it once for both tables.
    decoded_df = materialize(
        decode_messages(messages_df).withColumns(
            {
                "payload": F.when(is_rejected, F.col("payload")),
                "received_date": utc_date("received_at"),
            }
        )
    )
    rejected_df = decoded_df.filter(is_rejected)
    _overwrite_date_partitions(events, decoded_df.filter(~is_rejected), days=decoded_df)
    _overwrite_date_partitions(quarantine, rejected_df, days=decoded_df)
    reject_counts = dict(rejected_df.groupBy("reason").count().collect())
    log.info("Quarantined messages by reason: %s", reject_counts)
    return reject_counts


def incidents_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = (
        "window_start timestamp, total_count bigint, error_count bigint, error_rate double, "
        "log_sample string, event_date date"
    )
    return ParquetTable(spark, path, schema, ["event_date"])


def undated_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the table of archived rows with no event time. Duplicates are stored once, with a count."""
    schema = f"copies bigint, {SCHEMAS['service_logs']}, damaged_line string, received_date date"
    return ParquetTable(spark, path, schema, ["received_date"])


def _arrivals_table(spark: SparkSession, metrics_path: str) -> ParquetTable:
    """Return the table of partial counts by event date and received date, stored under the metrics path."""
    schema = (
        "window_start timestamp, status_code int, error_message string, count bigint, "
        "event_date date, received_date date"
    )
    return ParquetTable(
        spark,
        f"{metrics_path}/_backfill/arrivals",
        schema,
        ["event_date", "received_date"],
    )


def backfill(
    spark: SparkSession,
    archive_path: str,
    metrics_path: str,
    incidents_path: str,
    undated_path: str,
    rule: AlertRule = DEFAULT_RULE,
) -> None:
    """Backfill counts and incidents from JSON-lines logs, rebuilding the affected event date partitions.

    The archive must cover one or more received dates in full. Late events are assigned to their event
    date, and that partition is rebuilt from all data read for it by this and earlier backfills.
    """
    logs_df = read_log_archive(spark, archive_path)
    undated_row = F.when(F.col("event_time").isNull(), F.struct(*logs_df.columns))
    # Scan the files once and derive all three tables from the materialized aggregate.
    summary_df = materialize(
        logs_df.groupBy(
            rule.window_start(),
            "status_code",
            rule.error_text().alias("error_message"),
            undated_row.alias("undated"),
            utc_date("received_at").alias("received_date"),
        ).count()
    )
    undated_table(spark, undated_path).replace_partitions(
        summary_df.filter(F.col("window_start").isNull()).select(
            "undated.*", "received_date", F.col("count").alias("copies")
        )
    )

    event_date = utc_date("window_start").alias("event_date")
    new_arrivals_df = summary_df.filter(F.col("window_start").isNotNull()).select(
        "*", event_date
    )
    arrivals_table = _arrivals_table(spark, metrics_path)
    arrivals_table.replace_partitions(new_arrivals_df)
    all_arrivals_df = arrivals_table.read_for_rewrite(new_arrivals_df)
    status_counts_df = all_arrivals_df.groupBy("window_start", "status_code").agg(
        F.sum("count").alias("event_count")
    )
    store_counts(counts_table(spark, metrics_path), status_counts_df)

    message_counts_df = all_arrivals_df.groupBy("window_start", "error_message").agg(
        F.sum("count").alias("occurrences")
    )
    incidents_df = sample_incidents(message_counts_df, rule).select("*", event_date)
    _overwrite_date_partitions(
        incidents_table(spark, incidents_path), incidents_df, days=new_arrivals_df
    )


def build_daily_summary(metrics_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Aggregate the backfilled metrics and incidents into totals per event date."""
    daily_metrics_df = metrics_df.groupBy("event_date").agg(
        F.count("*").alias("metric_rows"), F.sum("event_count").alias("event_count")
    )
    daily_incidents_df = incidents_df.groupBy("event_date").agg(
        F.count("*").alias("incident_count"),
        F.sum("error_count").alias("incident_errors"),
    )
    return daily_metrics_df.join(daily_incidents_df, "event_date", "left").fillna(0)
