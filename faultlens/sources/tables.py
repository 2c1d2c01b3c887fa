"""The metrics and alerts tables (Parquet or database), written by the monitor and read by the dashboard."""

from pyspark.sql import SparkSession

from faultlens.sources.batch_log import BATCH_COLUMNS, BatchLog
from faultlens.sources.database import Database, DatabaseTable, AutoIncrementTable
from faultlens.sources.parquet_table import ParquetTable

Location = str | Database
MetricsTable = BatchLog | DatabaseTable
AlertsTable = ParquetTable | AutoIncrementTable

METRICS_SCHEMA = (
    f"window_start timestamp, status_code int, event_count bigint, {BATCH_COLUMNS}"
)

# Alert columns populated by the embedding model and the LLM. ``chunks`` lists the context sources as JSON.
EXPLANATION_COLUMNS = (
    "chunks",
    "context",
    "embedding_error",
    "insight_text",
    "insight_error",
    "model_name",
)
ALERT_KEY = ("stream_id", "alert_id")
ALERTS_SCHEMA = (
    "alert_id bigint, stream_id bigint, created_at timestamp, batch_start timestamp, total_count bigint, "
    f"error_count bigint, log_sample string, {' string, '.join(EXPLANATION_COLUMNS)} string, alert_date date"
)


def metrics_table(spark: SparkSession, location: Location) -> MetricsTable:
    """Return the metrics table. Each batch appends the running count of every group it updated."""
    if isinstance(location, Database):
        return DatabaseTable(
            spark, location, "metrics", METRICS_SCHEMA, day="event_date"
        )
    return BatchLog(spark, location, METRICS_SCHEMA)


def alerts_table(spark: SparkSession, location: Location) -> AlertsTable:
    """Return the table of alerts and their explanations, keyed by stream ID and alert ID."""
    if isinstance(location, Database):
        return AutoIncrementTable(
            spark, location, "alerts", ALERTS_SCHEMA, day="alert_date"
        )
    return ParquetTable(spark, location, ALERTS_SCHEMA, ["alert_date"])
