"""Similarity search over runbook chunks and past incidents."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.json_objects import as_string, with_json_object
from faultlens.functions.times import MINUTE, period_number
from faultlens.functions.vectors import is_valid_vector, to_unit_matrix
from faultlens.operators.keywords import find_keyword_matches
from faultlens.operators.ranking import top_n_per_key
from faultlens.operators.tiles import TILE_ROWS, find_top_matches
from faultlens.operators.timeline import RunningAggregate, with_running_aggregates
from faultlens.rule import CONTEXT_CHUNKS
from faultlens.sources.scratch import materialize

# The rank constant k in reciprocal rank fusion (Cormack et al., 2009).
RRF_RANK_CONSTANT = 60


def build_cosine_scorer(
    queries: pa.Table, items: pa.Table
) -> Callable[[slice], np.ndarray]:
    """Build a cosine similarity scorer from the ``embedding`` columns of two tables."""
    query_matrix = to_unit_matrix(queries["embedding"])
    item_matrix = to_unit_matrix(items["embedding"])
    return lambda query_slice: query_matrix[query_slice] @ item_matrix.T


def select_valid_embeddings(df: DataFrame, dimensions: int, *columns: str) -> DataFrame:
    """Select ``columns`` and ``embedding`` from the rows with a valid embedding."""
    return df.filter(is_valid_vector("embedding", dimensions)).select(
        *columns, "embedding"
    )


def with_metadata(chunks: DataFrame, field: str, output_col: str) -> DataFrame:
    """Extract a string field from ``meta_json``, or null if it is missing or the JSON is malformed."""
    parsed = with_json_object(
        chunks, output_col, F.col("meta_json"), f"`{field}`: variant"
    )
    return parsed.withColumn(output_col, as_string(F.col(output_col)[field]))


def find_vector_matches(
    requests: DataFrame,
    chunks: DataFrame,
    dimensions: int,
    top_k: int = CONTEXT_CHUNKS,
    within: Sequence[str] = ("collection_name",),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the top chunks in each request's collection by cosine similarity, with no minimum score."""
    matches = find_top_matches(
        select_valid_embeddings(requests, dimensions, *within, "request_id"),
        select_valid_embeddings(chunks, dimensions, *within, "chunk_id"),
        within=within,
        query_ids=["request_id"],
        item_ids=["chunk_id"],
        scorer=build_cosine_scorer,
        count=top_k,
        tile_rows=tile_rows,
    )
    renamed = matches.withColumnsRenamed({"rank": "chunk_rank", "score": "similarity"})
    return renamed.select("request_id", "chunk_rank", "chunk_id", "similarity")


def find_nearest_per_kind(
    requests: DataFrame,
    chunks: DataFrame,
    dimensions: int,
    kinds: Sequence[str] = ("incident", "spec"),
) -> DataFrame:
    """Return the nearest chunk of each kind per request, filtering by kind before the search."""
    group_keys = ["collection_name", "chunk_kind"]
    queries = requests.withColumn("chunk_kind", F.explode(F.lit(list(kinds))))
    matches = find_top_matches(
        select_valid_embeddings(queries, dimensions, *group_keys, "request_id"),
        select_valid_embeddings(
            with_metadata(chunks, "kind", "chunk_kind"),
            dimensions,
            *group_keys,
            "chunk_id",
        ),
        within=group_keys,
        query_ids=["request_id", "chunk_kind"],
        item_ids=["chunk_id"],
        scorer=build_cosine_scorer,
        count=1,
    )
    return matches.withColumnRenamed("score", "similarity").drop("rank")


def find_earlier_matches(
    requests: DataFrame, dimensions: int, top_k: int = 2, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the most similar strictly earlier requests in the same collection, with their blamed service."""

    def build_past_only_scorer(
        queries: pa.Table, items: pa.Table
    ) -> Callable[[slice], np.ndarray]:
        similarity = build_cosine_scorer(queries, items)
        query_times, item_times = (
            table["raised_at"].cast(pa.int64()).to_numpy() for table in (queries, items)
        )
        return lambda batch: np.where(
            item_times < query_times[batch, None], similarity(batch), -np.inf
        )

    # Assign slices in time order so that tiles containing only later requests are skipped.
    numbered = with_running_aggregates(
        select_valid_embeddings(
            requests,
            dimensions,
            "collection_name",
            "raised_at",
            "request_id",
            "blamed_service",
        ),
        keys=["collection_name"],
        order_by=["raised_at", "request_id"],
        block=period_number("raised_at", MINUTE),
        folds={"slice": RunningAggregate(F.sum, F.lit(1))},
    )
    sliced = materialize(
        numbered.withColumn("slice", F.floor((F.col("slice") - 1) / tile_rows))
    )
    match_cols = ["past_request_id", "past_service"]
    matches = find_top_matches(
        sliced.drop("blamed_service"),
        sliced.withColumnsRenamed(
            dict(zip(["request_id", "blamed_service"], match_cols))
        ),
        within=["collection_name"],
        query_ids=["request_id"],
        item_ids=["past_request_id"],
        carry=["past_service"],
        scorer=build_past_only_scorer,
        count=top_k,
        tile_rows=tile_rows,
    )
    renamed = matches.withColumnsRenamed({"rank": "match_rank", "score": "similarity"})
    return renamed.select("request_id", "match_rank", *match_cols, "similarity")


def find_hybrid_matches(
    requests: DataFrame,
    chunks: DataFrame,
    dimensions: int,
    top_k: int = CONTEXT_CHUNKS,
    num_candidates: int = 10,
) -> DataFrame:
    """Return the top chunks by reciprocal rank fusion of vector and keyword matches, ``num_candidates`` of each."""
    rankings = {
        "vector_rank": find_vector_matches(
            requests, chunks, dimensions, num_candidates
        ),
        "keyword_rank": find_keyword_matches(requests, chunks, num_candidates),
    }
    vector_matches, keyword_matches = (
        matches.select("request_id", "chunk_id", F.col("chunk_rank").alias(name))
        for name, matches in rankings.items()
    )
    rrf_scores = [
        F.coalesce(1 / (RRF_RANK_CONSTANT + F.col(name)), F.lit(0.0))
        for name in rankings
    ]
    fused = (
        vector_matches.unionByName(keyword_matches, allowMissingColumns=True)
        .groupBy("request_id", "chunk_id")
        .agg(*[F.max(name).alias(name) for name in rankings])
        .withColumn("score", rrf_scores[0] + rrf_scores[1])
    )
    ranked = top_n_per_key(
        fused, ["request_id"], [F.desc("score"), "chunk_id"], top_k, "chunk_rank"
    )
    return ranked.select("request_id", "chunk_rank", "chunk_id", *rankings, "score")


def compute_hit_rates(
    requests: DataFrame, chunks: DataFrame, dimensions: int
) -> DataFrame:
    """Compute hits@k and mean reciprocal rank per blamed service. A hit is a chunk about that service."""
    cutoffs = (2, 10)
    labelled = requests.filter(F.col("blamed_service").isNotNull())
    chunk_services = with_metadata(chunks, "service", "subject").select(
        "chunk_id", "subject"
    )
    matches = find_vector_matches(labelled, chunks, dimensions, max(cutoffs)).join(
        chunk_services, "chunk_id"
    )
    relevant_rank = F.when(
        F.col("subject") == F.col("blamed_service"), F.col("chunk_rank")
    )
    first_hit = F.col("first_hit")
    return (
        labelled.join(matches, "request_id", "left")
        .groupBy("request_id", "blamed_service")
        .agg(F.min(relevant_rank).alias("first_hit"))
        .groupBy("blamed_service")
        .agg(
            F.count("*").alias("request_count"),
            *[F.count_if(first_hit <= k).alias(f"hits_at_{k}") for k in cutoffs],
            F.avg(F.coalesce(1 / first_hit, F.lit(0.0))).alias("mean_reciprocal_rank"),
        )
    )
