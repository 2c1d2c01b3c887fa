"""A Parquet table with one row per key, optimized for frequent upserts across the whole key space."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators.ranking import deduplicate_by_key
from faultlens.sources.folders import Folder
from faultlens.sources.parquet_table import ParquetTable

# Below this size, the recent tier is cheaper to reread than to compact.
_MIN_COMPACTION_BYTES = 1 << 20


class KeyedTable:
    """A single-writer, merge-on-read table that keeps the row with the highest ``version`` per key.

    Upserts append to the recent tier, and readers deduplicate. To keep reads cheap, the recent tier is
    compacted into the settled tier once it outgrows that tier or exceeds ``max_recent_files``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        version: str,
        max_recent_files: int = 500,
    ) -> None:
        self._table = ParquetTable(spark, path, f"{schema}, tier string", ["tier"])
        self._recent = Folder(spark, f"{path}/tier=recent")
        self._settled = Folder(spark, f"{path}/tier=settled")
        self._keys = keys
        self._version = version
        self._max_recent_files = max_recent_files

    def read(self) -> DataFrame:
        """Read the latest row for each key. A missing table reads as empty."""
        return self._current(self._table.read())

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows idempotently. Versions older than the stored one have no effect."""
        self._table.append(df.withColumn("tier", F.lit("recent")))
        if self._is_due():
            stored_df = self._table.read_for_rewrite()
            self._table.rewrite(
                self._current(stored_df).withColumn("tier", F.lit("settled")),
                old_rows=stored_df,
            )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            stored_df.drop("tier"), self._keys, F.col(self._version)
        )

    def _is_due(self) -> bool:
        recent_bytes, settled_bytes = (
            tier.size() if tier.exists() else 0
            for tier in (self._recent, self._settled)
        )
        return (
            recent_bytes > max(settled_bytes, _MIN_COMPACTION_BYTES)
            or len(self._recent.names()) > self._max_recent_files
        )
