"""Build and incrementally update the knowledge base."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.models.base import Embedder
from faultlens.operators.chunking import DEFAULT_CHUNKER, Chunker, chunk_documents
from faultlens.operators.inference import embed
from faultlens.operators.outages import build_outage_summaries
from faultlens.operators.ranking import deduplicate_by_key
from faultlens.rule import DEFAULT_COLLECTION
from faultlens.sources.files import read_documents
from faultlens.sources.knowledge import KnowledgeBase, require_model
from faultlens.sources.scratch import materialize

log = logging.getLogger(__name__)


def load_documents(
    kb: KnowledgeBase,
    documents_df: DataFrame,
    embedder: Embedder,
    chunker: Chunker = DEFAULT_CHUNKER,
    only: str | None = None,
) -> None:
    """Overwrite each collection in ``documents_df``, leaving other collections unchanged.

    If ``only`` is set, overwrite just that collection, even if the input has no documents for it.
    """
    kb.finish_rewrites()
    if only is None:
        existing_df = _get_collection_partitions(kb, documents_df)
    else:
        documents_df = documents_df.filter(F.col("collection_name") == only)
        existing_df = kb.rows_of(only)
    versions_df = kb.shelved(documents_df).select(
        "doc_id",
        F.lit("runbook").alias("source_kind"),
        "collection_name",
        "file_path",
        "body",
        F.col("modified_at").alias("version_time"),
        F.lit(False).alias("is_deleted"),
        F.lit(embedder.name).alias("model_name"),
        "shelf",
    )
    kb.note_homes(versions_df)
    chunks_df = chunk_documents(versions_df, chunker, keep_empty=True)
    embedded_df = kb.padded(embed(chunks_df, "chunk_text", embedder))
    kb.replace_partitions(embedded_df, kb.vacated(existing_df, versions_df))


def load_folder(
    kb: KnowledgeBase,
    input_dir: str,
    embedder: Embedder,
    chunker: Chunker = DEFAULT_CHUNKER,
    collection: str = DEFAULT_COLLECTION,
    catalog: DataFrame | None = None,
) -> int:
    """Rebuild a collection from a directory of runbooks and return the total number of stored chunks.

    If a ``catalog`` (doc_id, collection_name, file_path, modified_at) is given, files must be named
    by ``doc_id`` and are loaded into the collections it specifies instead.
    """
    files_df = read_documents(kb.spark, input_dir, ids_from_names=catalog is not None)
    if catalog is None:
        collection_df = files_df.withColumns(
            {"collection_name": F.lit(collection), "file_path": "source_path"}
        )
        collection_df = collection_df.withColumn(
            "doc_id", F.xxhash64("collection_name", "doc_id")
        )
        load_documents(kb, collection_df, embedder, chunker, only=collection)
    else:
        metadata_df = catalog.select(
            "doc_id", "collection_name", "file_path", "modified_at"
        )
        documents_df = metadata_df.join(
            files_df.select("doc_id", "body"), "doc_id", "left"
        )
        load_documents(kb, documents_df, embedder, chunker)
    chunk_count = kb.chunks().count()
    log.info("The knowledge base at %s holds %d chunks.", kb.path, chunk_count)
    return chunk_count


def import_vectors(kb: KnowledgeBase, chunks_df: DataFrame, model_name: str) -> None:
    """Overwrite collections with precomputed chunk embeddings. Edits never modify imported chunks."""
    imported_df = chunks_df.select(
        "*",
        F.col("chunk_id").alias("doc_id"),
        F.lit(0).alias("chunk_no"),
        F.lit("import").alias("source_kind"),
        F.lit(model_name).alias("model_name"),
        kb.shelf(1, "imported"),
    )
    kb.finish_rewrites()
    kb.replace_partitions(
        kb.padded(imported_df),
        kb.vacated(_get_collection_partitions(kb, chunks_df), imported_df),
    )


def _get_collection_partitions(kb: KnowledgeBase, df: DataFrame) -> DataFrame:
    """Return the existing ``shelf`` partitions of every collection in ``df``."""
    partitions_df = kb.read().select("collection_name", "shelf").distinct()
    return partitions_df.join(
        df.select("collection_name").distinct(), "collection_name"
    )


def apply_edits(
    kb: KnowledgeBase,
    edits_df: DataFrame,
    embedder: Embedder,
    chunker: Chunker = DEFAULT_CHUNKER,
) -> None:
    """Merge document inserts, updates, moves and deletes, embedding only new text.

    An edit applies only if it is newer than the stored version, so out-of-order and duplicate edits
    are safe. Partitions with no applicable edits are not rewritten.
    """
    newer_df = materialize(_filter_newer_edits(kb.shelves_holding(edits_df), edits_df))
    if newer_df.isEmpty():
        return
    in_place = F.col("collection_name").eqNullSafe(F.col("former_collection"))
    changes_df = newer_df.filter(in_place).withColumn("shelf", F.col("former_shelf"))
    inserts_df = newer_df.filter(~in_place)
    has_inserts = not inserts_df.isEmpty()
    if has_inserts:
        inserts_df = kb.shelved_among_stored(inserts_df)
        changes_df = changes_df.unionByName(inserts_df)
    partitions = F.array_compact(F.array("shelf", "former_shelf"))
    existing_df = kb.read_for_rewrite(
        changes_df.select(F.explode(partitions).alias("shelf"))
    )
    affected_partitions_df = materialize(
        existing_df.select("shelf", "collection_name", "model_name").distinct()
    )
    require_model(affected_partitions_df, embedder)
    if has_inserts:
        unchecked_df = inserts_df.join(
            affected_partitions_df, "collection_name", "left_anti"
        )
        require_model(kb.one_shelf_of(unchecked_df), embedder)
        kb.note_homes(inserts_df)

    join_keys = ["doc_id", "shelf"]
    stale_keys_df = changes_df.select("doc_id", F.col("former_shelf").alias("shelf"))
    existing_embeddings_df = (
        existing_df.join(stale_keys_df, join_keys, "left_semi")
        .select(
            "doc_id",
            "chunk_text",
            F.col("embedding").alias("known"),
            "embedded_for_edit",
        )
        .dropDuplicates(["doc_id", "chunk_text"])
    )
    chunks_df = chunk_documents(changes_df, chunker, keep_empty=True)
    joined_df = chunks_df.join(existing_embeddings_df, ["doc_id", "chunk_text"], "left")
    is_new = F.col("known").isNull()
    embedded_df = embed(
        joined_df, F.when(is_new, F.col("chunk_text")), embedder
    ).withColumns(
        {
            "embedding": F.coalesce("known", "embedding"),
            "embedded_for_edit": F.when(is_new, F.col("edit_id")).otherwise(
                F.col("embedded_for_edit")
            ),
            "model_name": F.lit(embedder.name),
            "source_kind": F.lit("runbook"),
        }
    )
    unchanged_df = existing_df.join(stale_keys_df, join_keys, "left_anti")
    kb.rewrite(
        unchanged_df.unionByName(kb.padded(embedded_df)),
        old_rows=affected_partitions_df,
    )


def add_postmortems(
    kb: KnowledgeBase,
    tickets_df: DataFrame,
    events_df: DataFrame,
    embedder: Embedder,
    chunker: Chunker = DEFAULT_CHUNKER,
    collection: str = DEFAULT_COLLECTION,
) -> None:
    """Build postmortems from outage tickets and logs, and upsert them as context for future alerts.

    Each postmortem is keyed by ticket id within the collection and has ``source_kind`` "ticket".
    Postmortems are stored in separate partitions, so runbooks are never rewritten or re-embedded.
    """
    require_model(kb.collection(collection), embedder)
    metadata = {
        "source_kind": "ticket",
        "collection_name": collection,
        "model_name": embedder.name,
    }
    summaries_df = build_outage_summaries(tickets_df, events_df).withColumnRenamed(
        "ticket_id", "doc_id"
    )
    enriched_df = summaries_df.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )
    documents_df = materialize(enriched_df.select("*", kb.shelf(section="tickets")))
    embedded_df = embed(chunk_documents(documents_df, chunker), "chunk_text", embedder)
    kb.replace_rows(documents_df, kb.padded(embedded_df), ["doc_id"])


def _version() -> Column:
    """Return the sort key for document versions. Bulk-loaded versions have no edit id, so edits win ties."""
    return F.struct("version_time", "edit_id")


def _filter_newer_edits(existing_df: DataFrame, edits_df: DataFrame) -> DataFrame:
    """Return each document's latest edit if newer than any stored version, along with its current partition."""
    versions_df = edits_df.withColumnRenamed("edited_at", "version_time")
    current_df = (
        existing_df.filter(
            F.col("version_time").isNotNull() & (F.coalesce("chunk_no", F.lit(0)) == 0)
        )
        .join(edits_df.select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", _version(), "shelf", "collection_name")
        .toDF("doc_id", "stored", "former_shelf", "former_collection")
    )
    return (
        deduplicate_by_key(versions_df, ["doc_id"], _version())
        .join(
            deduplicate_by_key(
                current_df, ["doc_id"], F.struct("stored", "former_shelf")
            ),
            "doc_id",
            "left",
        )
        .filter(F.col("stored").isNull() | (_version() > F.col("stored")))
        .withColumn("body", F.when(~F.col("is_deleted"), F.col("body")))
        .drop("stored")
    )
