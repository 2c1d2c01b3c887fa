"""Queries on the runbooks and the knowledge base built from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.jobs import knowledge_base
from faultlens.models.base import Embedder
from faultlens.models.served import get_configured_embedder
from faultlens.operators import runbooks
from faultlens.operators.chunking import chunk_documents
from faultlens.operators.inference import embed_sparse
from faultlens.rule import DEFAULT_COLLECTION, DEFAULT_RULE
from faultlens.sources.inputs import STORED_DIMENSIONS, load, load_repartitioned
from faultlens.sources.knowledge import KnowledgeBase
from faultlens.sources.scratch import new_scratch_path

_IMPORTED_MODEL_NAME = "imported"


def chunk_runbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the runbooks into overlapping chunks short enough to embed and quote."""
    return chunk_documents(
        load_repartitioned(spark, data_dir, "runbooks").select("doc_id", "body")
    )


def embed_error_messages(
    spark: SparkSession, data_dir: str, *, embedder: Embedder | None = None
) -> DataFrame:
    """Return the L2-normalized embedding of each distinct error message, one row per non-zero dimension."""
    errors = load(spark, data_dir, "service_logs").filter(DEFAULT_RULE.is_error())
    messages = errors.select("error_message").distinct()
    return embed_sparse(
        messages, "error_message", embedder or get_configured_embedder(spark)
    )


def replace_collection(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = DEFAULT_COLLECTION,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Reload one collection of an existing vector store.

    Return per-collection statistics to show that the other collections are unchanged.
    """
    kb = KnowledgeBase(spark, new_scratch_path(spark, "knowledge"))
    knowledge_base.import_vectors(
        kb, load(spark, data_dir, "chunk_vectors"), _IMPORTED_MODEL_NAME
    )
    embedder = embedder or get_configured_embedder(spark)
    knowledge_base.load_documents(
        kb, load_repartitioned(spark, data_dir, "runbooks"), embedder, only=collection
    )
    other_chunks = kb.chunks().filter(F.col("collection_name") != collection)
    all_chunks = kb.collection(collection, embedder).unionByName(other_chunks)
    return all_chunks.groupBy("collection_name").agg(
        F.count("*").alias("chunk_count"),
        F.count_if(F.col("model_name") == _IMPORTED_MODEL_NAME).alias("old_chunks"),
        F.sum(F.coalesce(F.length("chunk_text"), F.lit(0))).alias("text_chars"),
    )


def update_knowledge_base(
    spark: SparkSession, data_dir: str, *, embedder: Embedder | None = None
) -> DataFrame:
    """Build the knowledge base, merge the edits, and flag chunks whose embeddings were reused."""
    embedder = embedder or get_configured_embedder(spark)
    kb = KnowledgeBase(spark, new_scratch_path(spark, "knowledge"))
    knowledge_base.load_documents(
        kb, load_repartitioned(spark, data_dir, "runbooks"), embedder
    )
    knowledge_base.apply_edits(kb, load(spark, data_dir, "runbook_edits"), embedder)
    is_reused = F.col("embedded_for_edit").isNull().alias("is_reused")
    return kb.chunks().select(
        "doc_id", "chunk_no", "collection_name", "chunk_text", is_reused
    )


def add_outages_to_knowledge_base(
    spark: SparkSession,
    data_dir: str,
    *,
    collection: str = DEFAULT_COLLECTION,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Build the knowledge base, add a postmortem for each recorded outage, and return all chunks."""
    embedder = embedder or get_configured_embedder(spark)
    kb = KnowledgeBase(spark, new_scratch_path(spark, "knowledge"))
    knowledge_base.load_documents(
        kb, load_repartitioned(spark, data_dir, "runbooks"), embedder
    )
    tickets = load(spark, data_dir, "outage_tickets")
    events = load(spark, data_dir, "service_logs")
    knowledge_base.add_postmortems(kb, tickets, events, embedder, collection=collection)
    source_id = F.col("doc_id").alias("source_id")
    return kb.chunks().select(
        "source_kind", source_id, "chunk_no", "collection_name", "chunk_text"
    )


def vector_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each collection for unretrievable chunks and duplicates that clutter search results."""
    return runbooks.audit_vectors(
        load(spark, data_dir, "chunk_vectors"), STORED_DIMENSIONS
    )


def runbook_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the runbooks into a table of past incidents and service notes."""
    return runbooks.parse_sections(load_repartitioned(spark, data_dir, "runbooks"))


def runbook_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which error signatures the runbooks cite and which frequent ones are undocumented."""
    return runbooks.compute_runbook_coverage(
        load(spark, data_dir, "service_logs"),
        load_repartitioned(spark, data_dir, "runbooks"),
    )
