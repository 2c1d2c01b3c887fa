"""The knowledge base: embedded runbook chunks in a Parquet table partitioned by collection."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.models.base import Embedder
from faultlens.sources.folders import Folder
from faultlens.sources.parquet_table import ParquetTable
from faultlens.sources.scratch import materialize

KNOWLEDGE_SCHEMA = (
    "doc_id bigint, source_kind string, collection_name string, file_path string, version_time timestamp, "
    "edit_id bigint, is_deleted boolean, chunk_no int, chunk_text string, meta_json string, "
    "embedding array<float>, model_name string, embedded_for_edit bigint, shelf string"
)

# Number of partitions for documents that the partition index does not track, such as write-ups.
_MAX_UNCOUNTED_PARTITIONS = 8


class ModelMismatch(ValueError):
    """Raised when embeddings from different models would be compared or stored together."""


def _partition_prefix(collection: Column | str) -> Column:
    """Build a human-readable partition prefix for a collection that is safe on any file system."""
    sanitized_name = F.substring(
        F.regexp_replace(collection, "[^A-Za-z0-9_]", ""), 1, 40
    )
    return F.concat(sanitized_name, F.lit("-"), F.md5(collection), F.lit("-"))


def _extract_partition_prefix(partition: Column | str) -> Column:
    """Extract the leading ``_partition_prefix`` from a partition value."""
    return F.concat(F.substring_index(partition, "-", 2), F.lit("-"))


def require_model(chunks_df: DataFrame, embedder: Embedder) -> None:
    mismatched_df = chunks_df.filter(F.col("model_name") != embedder.name).select(
        "collection_name", "model_name"
    )
    if mismatch := mismatched_df.first():
        raise ModelMismatch(
            f"collection {mismatch.collection_name!r} was embedded by {mismatch.model_name!r}, "
            f"not by {embedder.name!r}"
        )


def with_model_guard(chunks_df: DataFrame, embedder: Embedder) -> DataFrame:
    """Like ``require_model``, but lazy: run no extra job, and fail when a mismatched embedding is read."""
    message = F.format_string(
        "a chunk was embedded by '%s', not by '%s'", "model_name", F.lit(embedder.name)
    )
    guard = F.when(F.col("model_name") != embedder.name, F.raise_error(message))
    return chunks_df.withColumn("embedding", guard.otherwise(F.col("embedding")))


class KnowledgeBase(ParquetTable):
    """A table with one row per chunk, tagged with the version of its source document.

    A document without chunks, including a deleted one, keeps one row with a null ``chunk_no``.
    This tombstone identifies stale edits that arrive after a deletion.

    Each partition (``shelf``) holds documents of one collection and kind, and is the unit an edit rewrites.
    With n documents in total, a partition holds up to about 2 * sqrt(n), so a small collection has only one.
    ``shelves`` sets a fixed partition count per collection instead, and may change between runs. A small
    partition index records every partition that each runbook has been assigned to.
    """

    def __init__(
        self, spark: SparkSession, path: str, shelves: int | None = None
    ) -> None:
        super().__init__(spark, path, KNOWLEDGE_SCHEMA, ["shelf"])
        self.shelves = shelves
        self._homes = ParquetTable(
            spark, f"{path}/_index/homes", "doc_id bigint, shelf string", []
        )

    def shelf(
        self, shelves: Column | int = _MAX_UNCOUNTED_PARTITIONS, section: str = ""
    ) -> Column:
        """Return the partition value that a document is written to."""
        bucket = F.pmod(F.xxhash64("doc_id"), F.lit(shelves)).cast("string")
        return F.concat(
            _partition_prefix("collection_name"), F.lit(section), bucket
        ).alias("shelf")

    def shelved(self, docs_df: DataFrame) -> DataFrame:
        """Add the ``shelf`` partition column. ``docs_df`` must contain complete collections."""
        return self._shelved(
            docs_df, docs_df.select(_partition_prefix("collection_name"))
        )

    def shelved_among_stored(self, docs_df: DataFrame) -> DataFrame:
        """Add the ``shelf`` partition column for an incremental load. Collections gain partitions as they grow."""
        stored_df = self._homes.read().select(_extract_partition_prefix("shelf"))
        return self._shelved(
            docs_df,
            stored_df.union(docs_df.select(_partition_prefix("collection_name"))),
        )

    def _shelved(self, docs_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
        """Assign partitions by collection size, counted from ``prefixes_df`` (one row per document)."""
        sizes_df = materialize(
            prefixes_df.toDF("_prefix")
            .groupBy("_prefix")
            .agg(F.count("*").alias("_size"))
        )
        docs_per_partition = 2 * math.sqrt(sizes_df.agg(F.sum("_size")).first()[0] or 1)
        joined_df = docs_df.withColumn(
            "_prefix", _partition_prefix("collection_name")
        ).join(sizes_df, "_prefix")
        num_partitions = self.shelves or F.ceil(F.col("_size") / docs_per_partition)
        return joined_df.select(*docs_df.columns, self.shelf(num_partitions))

    def note_homes(self, docs_df: DataFrame) -> None:
        """Update the partition index before a write. If the write fails, stale entries only cost extra reads."""
        index_df = docs_df.select("doc_id", "shelf")
        self._homes.append(
            index_df.join(self._homes.read(), index_df.columns, "left_anti")
        )

    def shelves_holding(self, docs_df: DataFrame) -> DataFrame:
        """Read the partitions that may contain any of the documents, without listing other partitions."""
        index_df = self._homes.read().join(
            docs_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        return self.read_for_rewrite(index_df)

    def one_shelf_of(self, docs_df: DataFrame) -> DataFrame:
        """Read one partition per collection in ``docs_df``, to determine its embedding model."""
        entries = Folder(self.spark, self.path).names()
        partition_values = [
            name.removeprefix("shelf=") for name in entries if name.startswith("shelf=")
        ]
        partitions_df = self.spark.createDataFrame(
            pa.table({"shelf": pa.array(partition_values, pa.string())})
        )
        prefixes_df = docs_df.select(
            _partition_prefix("collection_name").alias("prefix")
        ).distinct()
        first_partitions_df = partitions_df.groupBy(
            _extract_partition_prefix("shelf").alias("prefix")
        ).agg(F.min("shelf").alias("shelf"))
        return self.read_for_rewrite(first_partitions_df.join(prefixes_df, "prefix"))

    def rows_of(self, collection: str) -> DataFrame:
        return self.read().filter(
            F.col("shelf").startswith(_partition_prefix(F.lit(collection)))
        )

    def chunks(self) -> DataFrame:
        return self.read().filter(F.col("chunk_no").isNotNull())

    def collection(self, name: str, embedder: Embedder | None = None) -> DataFrame:
        """Read a collection's chunks. If ``embedder`` is given, raise ``ModelMismatch`` for any other model."""
        chunks_df = self.rows_of(name).filter(F.col("chunk_no").isNotNull())
        if embedder:
            require_model(chunks_df, embedder)
        return chunks_df

    def documents(self) -> DataFrame:
        """Return the current version and chunk count of every non-deleted document."""
        return (
            self.read()
            .filter(~F.col("is_deleted"))
            .groupBy("doc_id", "collection_name", "version_time", "edit_id")
            .agg(F.count("chunk_no").alias("chunk_count"))
        )
