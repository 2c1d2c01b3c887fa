"""Streaming monitor that turns raw log messages into running metrics and alerts with explanations."""

from collections import Counter
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultlens.functions.times import format_interval, utc_date
from faultlens.jobs.alerting import explain_samples, settle_alerts
from faultlens.models.base import Embedder, Writer
from faultlens.models.offline import EXTRACTIVE_WRITER, HASHING_EMBEDDER
from faultlens.operators.messages import decode_messages
from faultlens.operators.traffic import count_by_status
from faultlens.rule import (
    CONTEXT_CHUNKS,
    DEFAULT_COLLECTION,
    ALLOWED_LATENESS,
    SAMPLE_SIZE,
    DEFAULT_RULE,
    WINDOW,
    AlertRule,
)
from faultlens.sources.knowledge import KnowledgeBase, require_model
from faultlens.sources.parquet_table import ParquetTable
from faultlens.sources.tables import Location, MetricsTable, alerts_table, metrics_table
from faultlens.sources.topics import MessageSource
from faultlens.streaming.runtime import StreamRun, supervise_queries
from faultlens.streaming.verdicts import (
    Delivery,
    start_batch_evaluation,
    start_window_evaluation,
)


@dataclass(frozen=True)
class MonitorSettings:
    """The monitor's output locations and its aggregation, alerting and explanation settings.

    Attributes:
        knowledge_base: Path to the knowledge base. If None, the model only receives the errors.
        metrics_window: Aggregation window. If None, events are counted per exact timestamp.
        lateness: Watermark delay. If None, late events are never dropped and window state never expires.
        per_delivery: Evaluate the rule per micro-batch instead of per fixed arrival-time window.
            Alerts then depend on trigger timing.
    """

    metrics: Location
    alerts: Location
    knowledge_base: str | None = None
    collection: str = DEFAULT_COLLECTION
    stream_id: int = 0
    rule: AlertRule = DEFAULT_RULE
    metrics_window: timedelta | None = WINDOW
    lateness: timedelta | None = ALLOWED_LATENESS
    per_delivery: bool = False
    sample_size: int = SAMPLE_SIZE
    context_chunks: int = CONTEXT_CHUNKS
    embedder: Embedder = HASHING_EMBEDDER
    writer: Writer = EXTRACTIVE_WRITER


def run_monitor(
    source: MessageSource, settings: MonitorSettings, run: StreamRun
) -> Counter[str]:
    """Run the metrics and alerts queries until both terminate or one fails.

    Returns the number of late groups dropped from the metrics, keyed by query name.
    """
    messages = source.stream(run.spark)
    metrics_query = start_metrics(
        messages,
        metrics_table(run.spark, settings.metrics),
        run,
        settings.metrics_window,
        settings.lateness,
        settings.stream_id,
    )
    try:
        return supervise_queries([metrics_query, start_alerts(messages, settings, run)])
    finally:
        metrics_query.stop()


def start_metrics(
    messages: DataFrame,
    table: MetricsTable,
    run: StreamRun,
    window: timedelta | None = WINDOW,
    lateness: timedelta | None = ALLOWED_LATENESS,
    stream_id: int = 0,
) -> StreamingQuery:
    """Append the running count of every window and status code updated by each micro-batch."""
    run.claim("metrics", table, F.col("stream_id") == stream_id)
    events = decode_messages(messages)
    if lateness is not None:
        events = events.withWatermark("event_time", format_interval(lateness))

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        table.append_batch(counts, stream_id, batch_id)

    return run.for_each_delivery(
        count_by_status(events, window), "metrics", write_batch, "update"
    )


def start_alerts(
    messages: DataFrame, settings: MonitorSettings, run: StreamRun
) -> StreamingQuery:
    """Maintain an explained alert per anomalous arrival-time window and log each micro-batch's error rate.

    A window is evaluated as soon as a micro-batch has data for it. Later messages in the same window
    update its alert, or retract it if the rule no longer fires, so the final alerts do not depend on
    micro-batch boundaries.
    """
    alerts = alerts_table(run.spark, settings.alerts)
    rule = settings.rule
    query_name, start_evaluation = (
        ("delivery_alerts", start_batch_evaluation)
        if settings.per_delivery
        else ("alerts", start_window_evaluation)
    )
    stream_filter = F.col("stream_id") == settings.stream_id
    run.claim(query_name, alerts, stream_filter)
    knowledge_base = (
        KnowledgeBase(run.spark, settings.knowledge_base)
        if settings.knowledge_base
        else None
    )
    if knowledge_base:
        require_model(knowledge_base.collection(settings.collection), settings.embedder)

    def explain_incidents(incidents: DataFrame) -> DataFrame:
        chunks = (
            knowledge_base.collection(settings.collection) if knowledge_base else None
        )
        return explain_samples(
            incidents,
            chunks,
            settings.embedder,
            settings.writer,
            settings.context_chunks,
        )

    def write_batch(evaluations: DataFrame, batch_stats: Delivery) -> None:
        alert_id = (
            F.lit(batch_stats.batch_id)
            if settings.per_delivery
            else F.unix_micros("window_start")
        )
        alert_columns = {
            "stream_id": F.lit(settings.stream_id),
            "alert_id": alert_id,
            "batch_start": F.col("window_start"),
            "created_at": rule.window_end(),
            "alert_date": utc_date(rule.window_end()),
        }
        existing_alerts = alerts.read_since(
            batch_stats.first_received_at.date()
        ).filter(stream_filter)
        settle_alerts(
            evaluations.withColumns(alert_columns),
            existing_alerts,
            alerts,
            explain_incidents,
        )

    if isinstance(alerts, ParquetTable):
        alerts.finish_rewrites()
    return start_evaluation(
        messages, run, query_name, write_batch, rule, settings.sample_size
    )
