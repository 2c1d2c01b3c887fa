"""Queries that search the vector store and past requests."""

from pyspark.sql import DataFrame, SparkSession

from faultlens.operators import cells, families, keywords, search
from faultlens.sources.inputs import STORED_DIMENSIONS, load


def load_requests_and_chunks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "explain_requests"), load(
        spark, data_dir, "chunk_vectors"
    )


def nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's two nearest chunks within its collection, using exact search."""
    return search.find_vector_matches(
        *load_requests_and_chunks(spark, data_dir), STORED_DIMENSIONS
    )


def filtered_nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest incident chunk and the nearest service spec chunk for each request."""
    return search.find_nearest_per_kind(
        *load_requests_and_chunks(spark, data_dir), STORED_DIMENSIONS
    )


def approx_nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two chunks per request across all collections, using approximate nearest neighbor search."""
    return cells.find_approximate_matches(
        *load_requests_and_chunks(spark, data_dir), STORED_DIMENSIONS
    )


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two chunks by BM25 score for each request's errors; no model is required."""
    return keywords.find_keyword_matches(*load_requests_and_chunks(spark, data_dir))


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two chunks per request by reciprocal rank fusion of vector and keyword search."""
    return search.find_hybrid_matches(
        *load_requests_and_chunks(spark, data_dir), STORED_DIMENSIONS
    )


def retrieval_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each root-cause service, measure how often search retrieves a chunk about that service."""
    return search.compute_hit_rates(
        *load_requests_and_chunks(spark, data_dir), STORED_DIMENSIONS
    )


def similar_past_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each request's two most similar earlier requests and their root-cause services."""
    return search.find_earlier_matches(
        load(spark, data_dir, "explain_requests"), STORED_DIMENSIONS
    )


def incident_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into recurring incidents, linking them transitively to allow for gradual drift."""
    return families.cluster_requests(
        load(spark, data_dir, "explain_requests"), STORED_DIMENSIONS
    )
