"""Streaming queries that incrementally update tables by merging in each micro-batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultlens.functions.text import message_signature
from faultlens.functions.times import utc_date
from faultlens.jobs.knowledge_base import apply_edits
from faultlens.models.base import Embedder
from faultlens.operators.chunking import DEFAULT_CHUNKER, Chunker
from faultlens.operators.messages import decode_messages
from faultlens.operators.metrics import get_nonempty_windows, compute_incident_lifecycle
from faultlens.operators.ranking import get_min_timestamp
from faultlens.rule import DEFAULT_RULE, AlertRule
from faultlens.sources.inputs import SCHEMAS
from faultlens.sources.keyed_table import KeyedTable
from faultlens.sources.knowledge import KnowledgeBase
from faultlens.sources.parquet_table import ParquetTable
from faultlens.sources.scratch import materialize
from faultlens.streaming.runtime import StreamRun


def signature_catalog_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the error signature catalog. ``error_count`` only increases, so it is the version column."""
    schema = (
        "signature string, error_count bigint, first_seen timestamp, last_seen timestamp, "
        "example_message string"
    )
    return KeyedTable(spark, path, schema, keys=["signature"], version="error_count")


def start_signature_catalog(
    messages: DataFrame,
    catalog: KeyedTable,
    run: StreamRun,
    rule: AlertRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Upsert one row per error signature. The state holds running totals, so replays are idempotent."""
    totals = (
        decode_messages(messages)
        .filter(rule.is_error())
        .groupBy(message_signature("error_message").alias("signature"))
        .agg(
            F.count("*").alias("error_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
            F.min("error_message").alias("example_message"),
        )
    )
    return run.for_each_delivery(
        totals, "signatures", lambda updates, _: catalog.upsert(updates), "update"
    )


def start_runbook_sync(
    edits: DataFrame,
    knowledge_base: KnowledgeBase,
    embedder: Embedder,
    run: StreamRun,
    chunker: Chunker = DEFAULT_CHUNKER,
) -> StreamingQuery:
    """Apply each micro-batch of runbook edits to the knowledge base."""
    return run.for_each_delivery(
        edits,
        "runbook_sync",
        lambda batch_df, _: apply_edits(knowledge_base, batch_df, embedder, chunker),
    )


def seen_counts_table(spark: SparkSession, path: str) -> ParquetTable:
    schema = f"{SCHEMAS['metric_history']}, delivery bigint, event_date date"
    return ParquetTable(spark, path, schema, ["event_date"])


def lifecycle_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the incidents table, partitioned by end date with open incidents in the last partition.

    ``judged_in`` is the ID of the micro-batch that last evaluated the incident.
    """
    schema = (
        "stream_id bigint, opened_at timestamp, resolved_at timestamp, window_count bigint, "
        "failed_count bigint, judged_in bigint, ended_date date"
    )
    return ParquetTable(spark, path, schema, ["ended_date"])


def start_incident_lifecycle(
    metric_history: DataFrame,
    counts: ParquetTable,
    incidents: ParquetTable,
    run: StreamRun,
    rule: AlertRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Update each stream's open and resolved incidents as running counts arrive.

    A count can update a window of any age, which may shift or remove an incident. Each stream is
    therefore re-evaluated from its earliest changed window. An incident that was open at that point
    carries its totals forward, so earlier date partitions are never read, regardless of its age.
    """
    run.claim("incident_lifecycle", counts)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts.append(
            batch_df.withColumns(
                {"delivery": F.lit(batch_id), "event_date": utc_date("window_start")}
            )
        )
        changes = materialize(
            batch_df.groupBy("stream_id").agg(F.min("window_start").alias("changed_at"))
        )
        start_date = get_min_timestamp(changes, "changed_at").date()
        changed_at = F.col("changed_at")
        recent_counts = counts.read_since(start_date).join(changes, "stream_id")
        recent_counts = recent_counts.filter(F.col("window_start") >= changed_at)

        incidents.finish_rewrites()
        existing = incidents.read_since(start_date)
        joined = existing.join(changes, "stream_id", "left")
        is_unaffected = changed_at.isNull() | (
            F.col("resolved_at") < changed_at
        ).eqNullSafe(True)
        ongoing = joined.filter(
            ~is_unaffected & (F.col("opened_at") < changed_at)
        ).drop("changed_at")
        recomputed = _extend_incidents(
            materialize(_subtract_recent_windows(ongoing, recent_counts, rule)),
            recent_counts,
            rule,
        )
        ended_date = F.coalesce(utc_date("resolved_at"), F.lit(date.max))
        updates = recomputed.withColumns(
            {"judged_in": F.lit(batch_id), "ended_date": ended_date}
        )
        incidents.rewrite(
            joined.filter(is_unaffected).drop("changed_at").unionByName(updates),
            old_rows=existing,
        )

    return run.for_each_delivery(metric_history, "incident_lifecycle", write_batch)


def _subtract_recent_windows(
    incidents: DataFrame, recent_counts: DataFrame, rule: AlertRule
) -> DataFrame:
    """Subtract the recent windows from each incident's totals, using the counts as of its last evaluation."""
    joined = recent_counts.join(
        incidents.select("stream_id", "resolved_at", "judged_in"), "stream_id"
    )
    in_incident = F.col("resolved_at").isNull() | (
        F.col("window_start") < F.col("resolved_at")
    )
    counted_windows = get_nonempty_windows(
        joined.filter(in_incident & (F.col("delivery") <= F.col("judged_in"))), rule
    )
    retractions = counted_windows.select(
        "stream_id", F.lit(None), F.lit(-1), -F.col("failed_count")
    )
    combined = incidents.select(
        "stream_id", "opened_at", "window_count", "failed_count"
    ).union(retractions)
    aggs = F.min("opened_at"), F.sum("window_count"), F.sum("failed_count")
    return combined.groupBy("stream_id").agg(*aggs).toDF(*combined.columns)


def _extend_incidents(
    prior_totals: DataFrame, recent_counts: DataFrame, rule: AlertRule
) -> DataFrame:
    """Compute incidents from the recent counts, continuing any that were already open.

    Each open incident's prior totals are prepended as a single synthetic failing window.
    """
    windows = get_nonempty_windows(recent_counts, rule)
    synthetic_windows = prior_totals.select(
        "stream_id", "opened_at", "failed_count", "failed_count"
    )
    count_adjustments = prior_totals.select(
        "stream_id", "opened_at", (F.col("window_count") - 1).alias("hidden")
    )
    incidents = compute_incident_lifecycle(windows.union(synthetic_windows), rule)
    incidents = incidents.join(
        count_adjustments, ["stream_id", "opened_at"], "left"
    ).fillna({"hidden": 0})
    return incidents.withColumn(
        "window_count", F.col("window_count") + F.col("hidden")
    ).drop("hidden")
