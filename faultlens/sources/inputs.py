"""Schemas and loaders for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faultlens.sources.folders import Folder
from faultlens.sources.parquet_table import create_empty_df

SCHEMAS = {
    "service_logs": (
        "log_id bigint, received_at timestamp, event_time timestamp, user_id string, "
        "event_type string, status_code int, error_message string"
    ),
    "log_messages": "partition_id bigint, msg_offset bigint, received_at timestamp, payload binary",
    "metric_history": (
        "stream_id bigint, batch_id bigint, window_start timestamp, status_code int, "
        "event_count bigint"
    ),
    "alert_history": "alert_id bigint, stream_id bigint, created_at timestamp, insight_text string",
    "runbooks": (
        "doc_id bigint, collection_name string, file_path string, modified_at timestamp, "
        "body string"
    ),
    "runbook_edits": (
        "edit_id bigint, doc_id bigint, edited_at timestamp, is_deleted boolean, "
        "collection_name string, file_path string, body string"
    ),
    "chunk_vectors": (
        "chunk_id bigint, collection_name string, chunk_text string, embedding array<float>, "
        "meta_json string"
    ),
    "explain_requests": (
        "request_id bigint, collection_name string, raised_at timestamp, messages array<string>, "
        "embedding array<float>, blamed_service string"
    ),
    "outage_tickets": (
        "ticket_id bigint, started_at timestamp, ended_at timestamp, blamed_service string"
    ),
}

# Number of dimensions of a valid embedding in chunk_vectors or explain_requests.
STORED_DIMENSIONS = 64


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of the named table."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return read_table(spark, f"{data_dir}/{table}.parquet", table)


def load_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``load``, but repartition small tables for processing that costs far more per row than the read.

    Spark splits a scan by compressed size, which leaves most cores idle on a small text table.
    A table that already has enough input splits is never shuffled.
    """
    df = load(spark, data_dir, table)
    num_splits = df.rdd.getNumPartitions()
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(min(cores, 8 * num_splits))
        if 0 < 4 * num_splits <= cores
        else df
    )


def load_or_empty(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Like ``load``, but return an empty DataFrame if the table does not exist. Other errors are raised."""
    if Folder(spark, data_dir).exists(f"{table}.parquet"):
        return load(spark, data_dir, table)
    return create_empty_df(spark, StructType.fromDDL(SCHEMAS[table]))
