"""Retrieve the text model's inputs for an incident: its error sample and its runbook context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.text import message_sample
from faultlens.functions.vectors import is_finite_nonzero
from faultlens.models.base import Embedder
from faultlens.operators.inference import try_embed
from faultlens.operators.search import build_cosine_scorer, find_vector_matches
from faultlens.operators.tiles import find_top_matches
from faultlens.rule import CONTEXT_CHUNKS, SAMPLE_SIZE
from faultlens.sources.scratch import materialize


def sample_key(group_cols: Sequence[str] = ()) -> Column:
    """Hash ``log_sample`` and the columns that scope its search into a compact join key."""
    return F.sha2(F.to_json(F.struct(*group_cols, "log_sample")), 256).alias(
        "sample_key"
    )


def deduplicate_samples(
    incidents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate ``log_sample`` per group, so identical samples share one model call and the same matches."""
    return (
        incidents.select(*group_cols, "log_sample")
        .distinct()
        .select(sample_key(group_cols), "*")
    )


def _chunk_key_columns(chunks: DataFrame) -> list[str]:
    return [
        name for name in ("doc_id", "chunk_no", "source_kind") if name in chunks.columns
    ]


def match_samples(
    samples: DataFrame,
    chunks: DataFrame,
    count: int = CONTEXT_CHUNKS,
    group_cols: Sequence[str] = (),
    need_words: bool = False,
) -> DataFrame:
    """Find the nearest chunks per ``sample_key``. The samples' ``embedding`` must already be materialized.

    There is no similarity threshold. A zero vector matches everything with a similarity of 0, or is
    excluded if ``need_words`` is set.
    """
    is_searchable = (
        is_finite_nonzero("embedding") if need_words else F.size("embedding") > 0
    )
    return find_top_matches(
        samples.filter(is_searchable).select(*group_cols, "sample_key", "embedding"),
        chunks.filter(is_searchable).select(
            *group_cols, *_chunk_key_columns(chunks), "chunk_text", "embedding"
        ),
        within=group_cols,
        query_ids=["sample_key"],
        item_ids=_chunk_key_columns(chunks),
        carry=["chunk_text"],
        scorer=build_cosine_scorer,
        count=count,
    ).withColumnsRenamed({"rank": "chunk_rank", "score": "similarity"})


def attach_context(
    df: DataFrame, join_key: str, matches: DataFrame, chunk_key_cols: Sequence[str]
) -> DataFrame:
    """Add the IDs of each row's matches as ``chunks`` and their texts as ``context``, in rank order."""
    hit = F.struct("chunk_rank", F.struct(*chunk_key_cols).alias("id"), "chunk_text")
    contexts = (
        matches.groupBy(join_key)
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
        .select(
            join_key,
            F.col("hits.id").alias("chunks"),
            F.array_join("hits.chunk_text", "\n\n").alias("context"),
        )
    )
    return df.join(contexts, join_key, "left").fillna({"context": ""})


def retrieve_incident_evidence(
    incidents: DataFrame,
    chunks: DataFrame,
    embedder: Embedder,
    count: int = CONTEXT_CHUNKS,
    group_cols: Sequence[str] = (),
    need_words: bool = False,
) -> DataFrame:
    """Enrich each incident with runbook context for its full ``log_sample``, or an ``embedding_error``."""
    samples = materialize(
        try_embed(deduplicate_samples(incidents, group_cols), "log_sample", embedder)
    )
    matches = match_samples(samples, chunks, count, group_cols, need_words)
    embedding_status = samples.select("sample_key", "embedding_error")
    evidence = attach_context(
        embedding_status, "sample_key", matches, _chunk_key_columns(chunks)
    )
    return (
        incidents.select("*", sample_key(group_cols))
        .join(evidence, "sample_key")
        .drop("sample_key")
    )


def retrieve_request_evidence(
    requests: DataFrame,
    chunks: DataFrame,
    dimensions: int,
    count: int = CONTEXT_CHUNKS,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Add ``log_sample`` and runbook context to requests that have a precomputed query embedding."""
    matches = find_vector_matches(requests, chunks, dimensions, count)
    requests_with_sample = requests.withColumn(
        "log_sample", message_sample("messages", sample_size)
    )
    matches_with_text = matches.join(
        chunks.select("chunk_id", "chunk_text"), "chunk_id"
    )
    return attach_context(
        requests_with_sample.drop("messages", "embedding"),
        "request_id",
        matches_with_text,
        ["chunk_id"],
    )
