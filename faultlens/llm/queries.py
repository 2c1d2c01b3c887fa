"""Queries that run each corpus operator with production settings on a directory of ``<table>.parquet`` inputs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlens.llm import bit_sliced_search, warc
from faultlens.llm.corpus import load, load_documents, text_bytes
from faultlens.llm.jaccard_join import compute_similarity_classes
from faultlens.llm.language_model import score_documents, train_language_model
from faultlens.llm.licenses import scan_licenses
from faultlens.llm.mixing import Mix, MixConfig, mix_sources
from faultlens.llm.packing import tokenize_into_pieces, pack_pieces
from faultlens.llm.sharding import write_shards
from faultlens.llm.shingles import SimilarityConfig
from faultlens.llm.token_counts import count_tokens
from faultlens.llm.vocabularies import resolve_tokenizer_path
from faultlens.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = [5, 2, 1]


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the model's context window."""
    counted = count_tokens(
        load_documents(spark, data_dir), resolve_tokenizer_path("piece_bpe_32k.model")
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read them back and return the payload index."""
    path = new_scratch_path(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), path)
    return warc.build_payload_index(warc.read_archives(spark, path)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_segments",
        "problem",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license match, its location, and all detected licenses."""
    best_match = F.get("licenses", 0)
    return scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        best_match.isNotNull().alias("has_license"),
        *(
            best_match[name].alias(name)
            for name in ("license", "dice", "start", "length")
        ),
        F.concat_ws(",", F.sort_array("licenses.license")).alias("licenses"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of at least 0.85 on 4-word shingles."""
    return compute_similarity_classes(
        load(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.85),
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantised inner product for every hundredth vector."""
    vectors = load(spark, data_dir, "embeddings")
    index = bit_sliced_search.build_index(vectors, scale=1024)
    return bit_sliced_search.search(index, vectors.filter("vec_id % 100 = 0"), k=10)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_layout(load_documents(spark, data_dir))


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a CRC32 checksum."""
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 80% of the corpus and with its unigram baseline."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(
        1
    )
    model = train_language_model(load_documents(spark, data_dir).filter(~held_out))
    return score_documents(load(spark, data_dir, "documents"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (-F.col("score") / F.log10(F.lit(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as size-bounded shards and read back each document's shard assignment."""
    shards = write_shards(
        load(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return shards.select("doc_id", "shard", text_bytes().alias("n_bytes"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words each document contributes to the training mix."""
    return training_mix(load(spark, data_dir, "documents")).report()


def training_mix(documents: DataFrame) -> Mix:
    """Build a training mix of 1.5 times the corpus size, sampling each document at most twice."""
    weight_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(SOURCE_WEIGHTS)
    weights = (
        documents.select("source")
        .distinct()
        .withColumn("weight", F.lit(SOURCE_WEIGHTS)[weight_index])
    )
    return mix_sources(documents, weights, MixConfig(scale=1.5, max_epochs=2))
