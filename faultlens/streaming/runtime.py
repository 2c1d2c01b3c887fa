"""Start and supervise streaming queries with durable checkpoints."""

import logging
import threading
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultlens.functions.times import format_interval
from faultlens.rule import WINDOW
from faultlens.sources.folders import Folder
from faultlens.sources.scratch import is_local, new_scratch_path, scratch_scope
from faultlens.sources.tables import AlertsTable, MetricsTable

log = logging.getLogger(__name__)

_query_start_lock = threading.Lock()

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

STREAM_SETTINGS = {
    # RocksDB keeps state on disk so it can exceed the heap; changelog checkpointing uploads only changes.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Also merge sessions before the shuffle, to reduce skew from high-volume users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def _local_settings(spark: SparkSession) -> dict[str, str]:
    manager_class = (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
    return {
        # On a local disk, the default checkpoint file manager spawns several shell processes per file.
        "spark.sql.streaming.checkpointFileManagerClass": manager_class,
        # Limit state partitions: each one is committed in every micro-batch, even when empty.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }


@contextmanager
def _temporary_stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Apply streaming defaults for settings the caller has not set, and restore the config on exit.

    A query copies the session config when it starts, so the settings are only needed until then.
    """
    with _query_start_lock:
        original_conf = spark.conf.getAll
        defaults = STREAM_SETTINGS | (_local_settings(spark) if is_local(spark) else {})
        overrides = {
            key: value for key, value in defaults.items() if key not in original_conf
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(state_partitions)
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRun:
    """Starts streaming queries with a shared checkpoint directory and trigger interval.

    If ``interval`` is None, queries process the available data and stop. ``state_partitions`` defaults
    to the session's shuffle partition count and cannot change after a checkpoint's first run.
    """

    spark: SparkSession
    checkpoint_dir: str
    interval: timedelta | None = WINDOW
    state_partitions: int | None = None

    def claim(
        self,
        name: str,
        table: AlertsTable | MetricsTable,
        row_filter: Column | bool = True,
    ) -> None:
        """Raise if the query has no checkpoint but the table already has rows matching ``row_filter``.

        Batch IDs restart from 0 with a new checkpoint, so existing batches would be overwritten.
        """
        is_new_checkpoint = not Folder(self.spark, self.checkpoint_dir).exists(name)
        if is_new_checkpoint and not table.read().filter(F.lit(row_filter)).isEmpty():
            raise RuntimeError(
                f"{name!r} has no checkpoint in {self.checkpoint_dir}, but its table is not empty; "
                "use the checkpoint that wrote it, or a new table"
            )

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query, resuming from the checkpoint for ``name`` if one exists."""
        checkpoint = f"{self.checkpoint_dir}/{name}"
        # The suffix lets one session run the same job on several checkpoints.
        writer = writer.queryName(f"{name}_{zlib.crc32(checkpoint.encode()):08x}")
        writer = writer.option("checkpointLocation", checkpoint)
        if self.interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=format_interval(self.interval))
        with _temporary_stream_settings(self.spark, self.state_partitions):
            return writer.start()

    def append(self, stream: DataFrame, name: str, path: str) -> StreamingQuery:
        """Append each row to a Parquet directory exactly once."""
        return self.start(
            stream.writeStream.format("parquet").option("path", path), name
        )

    def for_each_delivery(
        self,
        stream: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        summarise: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StreamingQuery:
        """Call ``write_batch(df, batch_id)`` for each non-empty micro-batch; a crash may replay the call.

        Each batch is first staged to Parquet, after applying ``summarise`` if given. ``write_batch``
        can then read it repeatedly without accessing the source or state store again, and with adaptive
        query execution, which Spark disables inside a stateful query.
        """
        spark = self.spark

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                staging_path = new_scratch_path(spark, "delivery")
                batch_df = summarise(batch_df) if summarise else batch_df
                batch_df.write.parquet(staging_path)
                staged_df = spark.read.schema(batch_df.schema).parquet(staging_path)
                if not staged_df.isEmpty():
                    write_batch(staged_df, batch_id)

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch), name
        )


def supervise_queries(
    queries: Sequence[StreamingQuery], poll_seconds: float = 1.0
) -> Counter[str]:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Logs the number of late groups dropped by the watermark and returns the totals by query name.
    """
    dropped_counts: Counter[str] = Counter()
    last_reported_at = {query.name: "" for query in queries}

    def report_dropped_groups(query: StreamingQuery) -> None:
        last_progress = query.lastProgress
        since = last_reported_at[query.name]
        if last_progress is None or last_progress.timestamp == since:
            return
        for progress in query.recentProgress:
            last_reported_at[query.name] = progress.timestamp
            late_count = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if late_count and progress.timestamp > since:
                dropped_counts[query.name] += late_count
                log.warning(
                    "%s, batch %d: dropped %d late groups",
                    query.name,
                    progress.batchId,
                    late_count,
                )

    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(poll_seconds):
                active_queries.append(query)
            report_dropped_groups(query)
    finally:
        for query in queries:
            query.stop()
    return dropped_counts
