"""BM25 keyword search over runbook chunks, using an error sample as the query."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.text import message_sample, tokens
from faultlens.operators.hot_keys import salted_join
from faultlens.operators.tiles import TILE_ROWS, find_top_matches
from faultlens.rule import CONTEXT_CHUNKS, SAMPLE_SIZE
from faultlens.sources.scratch import materialize

# Standard BM25 term saturation and length normalization parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75

# A term shared by more than this fraction of a tile's query-item pairs is cheaper to score by matrix product.
_DENSE_SHARE = 0.002
_MAX_DENSE_TERMS = 512


def find_keyword_matches(
    requests: DataFrame,
    chunks: DataFrame,
    count: int = CONTEXT_CHUNKS,
    sample_size: int = SAMPLE_SIZE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the chunks in each request's collection with the highest BM25 scores for its error sample.

    Joining requests to chunks on term would approach a cross join because of common words.
    Instead, term weights are attached to each request and the scores are computed in tiles.
    """
    chunks_with_text = chunks.filter(F.col("chunk_text").isNotNull())
    tokenized_chunks = materialize(
        chunks_with_text.select(
            "collection_name", "chunk_id", tokens("chunk_text").alias("tokens")
        )
    )
    matches = find_top_matches(
        materialize(_compute_term_weights(requests, tokenized_chunks, sample_size)),
        tokenized_chunks,
        within=["collection_name"],
        query_ids=["request_id"],
        item_ids=["chunk_id"],
        scorer=_build_bm25_scorer,
        count=count,
        tile_rows=tile_rows,
    )
    return matches.select(
        "request_id", F.col("rank").alias("chunk_rank"), "chunk_id", "score"
    )


def _compute_term_weights(
    requests: DataFrame, tokenized_chunks: DataFrame, sample_size: int
) -> DataFrame:
    """Return each request's ``terms`` that occur in its collection, with their inverse document frequency."""
    corpus_stats = tokenized_chunks.groupBy("collection_name").agg(
        F.count("*").alias("chunk_count"), F.avg(F.size("tokens")).alias("mean_length")
    )
    doc_frequencies = (
        tokenized_chunks.select(
            "collection_name", F.explode(F.array_distinct("tokens")).alias("term")
        )
        .groupBy("collection_name", "term")
        .agg(F.count("*").alias("holders"))
    )
    query_tokens = F.array_distinct(tokens(message_sample("messages", sample_size)))
    idf = F.log(
        1 + (F.col("chunk_count") - F.col("holders") + 0.5) / (F.col("holders") + 0.5)
    )
    join_key = F.struct("collection_name", "term").alias("entry")
    weights = doc_frequencies.join(corpus_stats, "collection_name").select(
        join_key, "mean_length", idf.alias("rarity")
    )
    query_terms = requests.select(
        "collection_name", "request_id", F.explode(query_tokens).alias("term")
    )
    return (
        salted_join(
            query_terms.select("*", join_key), weights, "entry", spread_by="request_id"
        )
        .groupBy("collection_name", "request_id")
        .agg(
            F.max("mean_length").alias("mean_length"),
            F.sort_array(F.collect_list(F.struct("term", "rarity"))).alias("terms"),
        )
    )


def _build_postings(
    items: pa.Table, vocabulary: pa.Array, mean_length: float
) -> tuple[np.ndarray, ...]:
    """Return the term index, item index and BM25 term-frequency weight of each posting, sorted by term."""
    lengths = pc.list_value_length(items["tokens"]).to_numpy()
    token_ids = (
        pc.index_in(pc.list_flatten(items["tokens"]), vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    pair_keys = token_ids.astype(np.int64) * len(items) + np.repeat(
        np.arange(len(items)), lengths
    )
    unique_keys, term_freq = np.unique(pair_keys[token_ids >= 0], return_counts=True)
    term_idx, item_idx = np.divmod(unique_keys, len(items))
    length_norm = 1 - BM25_B + BM25_B * lengths[item_idx] / mean_length
    return (
        term_idx,
        item_idx,
        (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm),
    )


def _build_bm25_scorer(
    queries: pa.Table, items: pa.Table
) -> Callable[[slice], np.ndarray]:
    """Build a tile's scorer, which uses a matrix product for common terms and posting lists for the rest."""
    terms = pc.list_flatten(queries["terms"]).combine_chunks()
    dict_array = terms.field("term").dictionary_encode()
    query_terms = dict_array.indices.to_numpy()
    idf = terms.field("rarity").to_numpy()
    query_idx = np.repeat(
        np.arange(len(queries)), pc.list_value_length(queries["terms"])
    )
    item_terms, item_idx, tf_weights = _build_postings(
        items, dict_array.dictionary, queries["mean_length"][0].as_py()
    )
    posting_offsets = np.searchsorted(
        item_terms, np.arange(len(dict_array.dictionary) + 1)
    )

    density = (
        np.bincount(query_terms)
        * np.diff(posting_offsets)
        / (len(queries) * len(items))
    )
    dense_terms = np.intersect1d(
        np.flatnonzero(density > _DENSE_SHARE), np.argsort(-density)[:_MAX_DENSE_TERMS]
    )

    def to_dense(
        num_rows: int, row_idx: np.ndarray, term_idx: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_rows, len(dense_terms)))
        is_dense = np.isin(term_idx, dense_terms)
        matrix[row_idx[is_dense], np.searchsorted(dense_terms, term_idx[is_dense])] = (
            weights[is_dense]
        )
        return matrix

    query_matrix = to_dense(len(queries), query_idx, query_terms, idf)
    item_matrix = to_dense(len(items), item_idx, item_terms, tf_weights)
    sparse_positions = np.flatnonzero(~np.isin(query_terms, dense_terms))
    sparse_query_idx = query_idx[sparse_positions]

    def score_batch(batch: slice) -> np.ndarray:
        scores = query_matrix[batch] @ item_matrix.T
        for pos in sparse_positions[
            slice(*np.searchsorted(sparse_query_idx, [batch.start, batch.stop]))
        ]:
            postings = slice(
                posting_offsets[query_terms[pos]], posting_offsets[query_terms[pos] + 1]
            )
            scores[query_idx[pos] - batch.start, item_idx[postings]] += (
                idf[pos] * tf_weights[postings]
            )
        np.putmask(scores, scores == 0, -np.inf)
        return scores

    return score_batch
