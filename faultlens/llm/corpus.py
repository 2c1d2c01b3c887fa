"""Shared helpers for corpus operators: loading, tokenization, document keys and block partitioning."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.sources.folders import Folder
from faultlens.sources.scratch import materialize

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split()`` in tasks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_SPLIT_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning if the input is too small for Spark to split across all cores."""
    documents = load(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        Folder(spark, f"{data_dir}/documents.parquet").size()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return documents.repartition(parallelism) if is_small else documents


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return F.octet_length(text_or_empty()).cast("long")


def split_words(text: Column) -> Column:
    """Split text into words matching ``WORD_PATTERN``.

    Splitting on a single literal character is faster than matching each word with a regex.
    """
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def document_key(*extra_cols: str) -> Column:
    """Build a compact, non-null key that distinguishes documents even with null or duplicate ids."""
    content_hash = F.xxhash64(text_or_empty(), *extra_cols)
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array literal that is sent as a single JSON string and parsed once by the optimizer."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Without this binding, Spark re-evaluates an expression inside a lambda for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def zip_with_offset(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with the element ``offset`` positions later, if one exists."""
    num_pairs = F.greatest(F.size(items) - offset, F.lit(0))
    return F.zip_with(
        F.slice(items, 1, num_pairs), F.slice(items, offset + 1, num_pairs), combine
    )


def partition_into_blocks(
    documents: DataFrame, block_bytes: int, *extra_cols: Column | str
) -> tuple[DataFrame, int]:
    """Hash-partition documents into blocks of about ``block_bytes``. Return the rows and the block count.

    Rows are ``(block, text, *extra_cols)``, with the text cast to binary. Block assignment is a
    deterministic function of the document, so a retried task sees the same block.
    """
    row_overhead = 64
    total_bytes = documents.agg(F.sum(text_bytes() + row_overhead)).first()[0] or 0
    num_blocks = max(
        documents.sparkSession.sparkContext.defaultParallelism,
        total_bytes // block_bytes + 1,
    )
    block_id = F.pmod(F.xxhash64(document_key()), F.lit(num_blocks)).cast("int")
    blocks = documents.select(
        block_id.alias("block"),
        text_or_empty().cast("binary").alias("text"),
        *extra_cols,
    )
    return blocks.repartition("block"), num_blocks


@contextmanager
def shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as jobs in this context finish, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint to shared storage to survive executor loss, and clean up upstream shuffle files."""
    with shuffle_file_cleanup(df.sparkSession):
        return materialize(df)
