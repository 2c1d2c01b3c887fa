"""Queries that retrieve runbook context, build prompts and generate incident explanations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.functions.prompts import build_prompt
from faultlens.jobs import alerting
from faultlens.jobs.knowledge_base import load_documents
from faultlens.models.base import Embedder, Writer
from faultlens.models.served import get_configured_embedder, get_configured_writer
from faultlens.operators import evidence
from faultlens.operators.alerts import INSIGHT_PARTS, split_insights
from faultlens.operators.inference import embed, generate
from faultlens.plans.incidents import incident_samples
from faultlens.plans.retrieval import load_requests_and_chunks
from faultlens.rule import DEFAULT_COLLECTION
from faultlens.sources.inputs import STORED_DIMENSIONS, load, load_repartitioned
from faultlens.sources.knowledge import KnowledgeBase
from faultlens.sources.scratch import materialize, new_scratch_path
from faultlens.sources.tables import alerts_table


def incident_runbook_matches(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = DEFAULT_COLLECTION,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Return the two chunks most similar to each incident's sample, using only logs and runbook text."""
    embedder = embedder or get_configured_embedder(spark)
    kb = KnowledgeBase(spark, new_scratch_path(spark, "knowledge"))
    load_documents(
        kb, load_repartitioned(spark, data_dir, "runbooks"), embedder, only=collection
    )
    incidents = materialize(incident_samples(spark, data_dir))
    samples = materialize(
        embed(evidence.deduplicate_samples(incidents), "log_sample", embedder)
    )
    matches = evidence.match_samples(
        samples, kb.collection(collection, embedder), need_words=True
    )
    return (
        incidents.select("window_start", evidence.sample_key())
        .join(matches, "sample_key")
        .select("window_start", "chunk_rank", "doc_id", "chunk_no", "similarity")
    )


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's error sample, runbook context and the prompt built from them."""
    request_evidence = evidence.retrieve_request_evidence(
        *load_requests_and_chunks(spark, data_dir), STORED_DIMENSIONS
    )
    return request_evidence.select(
        "request_id", "log_sample", "context", build_prompt()
    )


def generate_insights(
    spark: SparkSession, data_dir: str, *, writer: Writer | None = None
) -> DataFrame:
    """Generate an analysis of each request and return the full text and its three parsed parts.

    Set ``spark.faultlens.writer.url`` to use a served language model. Otherwise the extractive
    fallback is used, as recorded in ``model_name``.
    """
    responses = generate(
        render_prompts(spark, data_dir),
        "prompt",
        writer or get_configured_writer(spark),
    )
    insights = materialize(
        responses.select("request_id", "model_name", "insight_text", "insight_error")
    )
    return split_insights(insights).select(
        *insights.columns, *INSIGHT_PARTS, "is_complete"
    )


def explain_incidents(
    spark: SparkSession, data_dir: str, *, writer: Writer | None = None
) -> DataFrame:
    """Generate an explanation for each request from its two nearest chunks and store it as an alert."""
    alerts = alerting.request_alerts_table(spark, new_scratch_path(spark, "alerts"))
    requests, chunks = load_requests_and_chunks(spark, data_dir)
    writer = writer or get_configured_writer(spark)
    alerting.explain_requests(requests, chunks, STORED_DIMENSIONS, alerts, writer)
    return alerts.read().select(
        F.col("alert_id").alias("request_id"),
        "log_sample",
        F.get("chunks.chunk_id", 0).alias("first_chunk_id"),
        F.get("chunks.chunk_id", 1).alias("second_chunk_id"),
        "insight_text",
        "insight_error",
        "model_name",
    )


def explain_from_error_text(
    spark: SparkSession,
    data_dir: str,
    *,
    embedder: Embedder | None = None,
    writer: Writer | None = None,
) -> DataFrame:
    """Build a knowledge base from the runbooks and explain each request given only its error messages."""
    embedder = embedder or get_configured_embedder(spark)
    writer = writer or get_configured_writer(spark)
    kb = KnowledgeBase(spark, new_scratch_path(spark, "knowledge"))
    load_documents(kb, load_repartitioned(spark, data_dir, "runbooks"), embedder)
    alerts = alerts_table(spark, new_scratch_path(spark, "alerts"))
    alerting.explain_error_text(
        load(spark, data_dir, "explain_requests"), kb, alerts, embedder, writer
    )
    return alerts.read().select(
        F.col("alert_id").alias("request_id"),
        "log_sample",
        "context",
        F.get_json_object("chunks", "$[0].doc_id").cast("bigint").alias("first_doc_id"),
        "insight_text",
        "insight_error",
        "model_name",
    )
