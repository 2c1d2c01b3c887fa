"""Replay a stored table in batches to test an incremental or streaming job on historical data."""

import math
import time
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from faultlens.sources.folders import Folder, ManagedFolder
from faultlens.sources.scratch import get_run_folder

DEFAULT_NUM_BATCHES = 3

# Large tables are split into more batches, so that each core gets about this many input splits per batch.
_SPLITS_PER_CORE = 4

# Timestamp in microseconds of the sentinel record that ends a replay, roughly 100,000 years from now.
# It advances the watermark past every open window, while its own window never closes.
END_OF_INPUT_MICROS = 3 * 10**18


def _end_of_input_timestamp() -> Column:
    return F.timestamp_micros(F.lit(END_OF_INPUT_MICROS))


def is_end_of_input() -> Column:
    return F.col("received_at") >= _end_of_input_timestamp()


def _salt(df: DataFrame) -> Column:
    return F.xxhash64(*df.columns, F.spark_partition_id())


def split_by_range(
    df: DataFrame, column: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into roughly equal batches by consecutive ranges of a non-null numeric column."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(column, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for lower, upper in pairwise([None, *sorted(set(boundaries or [])), None]):
        batch_df = df if lower is None else df.filter(F.col(column) > lower)
        yield batch_df if upper is None else batch_df.filter(F.col(column) <= upper)


class Replay:
    """A file stream that replays a table's rows in batches.

    If ``cut_by`` is a column name, rows are range-partitioned by it into at least ``deliveries`` equal-sized
    batches. If it is an integer expression, each distinct value forms one batch, in ascending order.

    Use as a context manager, which deletes the staged copy on exit. The stream only sees rows released by
    ``deliver``. With ``close_windows``, they are followed by a sentinel record at ``END_OF_INPUT_MICROS``.
    """

    def __init__(
        self,
        df: DataFrame,
        cut_by: str | Column,
        deliveries: int = DEFAULT_NUM_BATCHES,
        *,
        close_windows: bool = False,
    ) -> None:
        spark = df.sparkSession
        self.schema = df.schema.toNullable()
        self.width = spark.sparkContext.defaultParallelism
        self._copy = ManagedFolder(spark, get_run_folder(spark), "replay")
        self._held = Folder(spark, f"{self._copy.path}/held")
        self._inbox = Folder(spark, f"{self._copy.path}/inbox")
        self._inbox.create()

        if close_windows:
            time_cols = [
                field.name for field in df.schema if field.dataType == TimestampType()
            ]
            sentinel_df = spark.range(1, numPartitions=1).select(
                *[_end_of_input_timestamp().alias(name) for name in time_cols]
            )
            df = df.unionByName(sentinel_df, allowMissingColumns=True)
        if isinstance(cut_by, str):
            self._waiting, self._files_per_delivery = self._hold_in_order(
                df, cut_by, deliveries
            )
        else:
            self._waiting, self._files_per_delivery = self._hold_by_value(df, cut_by)
        self._clock_ms = (int(time.time()) - len(self._waiting)) * 1_000

    def _hold_in_order(
        self, df: DataFrame, column: str, deliveries: int
    ) -> tuple[list[str], int]:
        deliveries = max(
            deliveries, df.rdd.getNumPartitions() // (self.width * _SPLITS_PER_CORE)
        )
        # Salt the sort key so that skewed values and duplicate rows can spread across many files.
        salted_df = df.withColumn("_salt", _salt(df))
        partitioned_df = salted_df.repartitionByRange(
            self.width * deliveries, column, "_salt"
        )
        partitioned_df.drop("_salt").write.parquet(self._held.path)
        files = [name for name in self._held.names() if name.startswith("part-")]
        return sorted(files, key=lambda name: int(name.split("-")[1])), math.ceil(
            len(files) / deliveries
        )

    def _hold_by_value(self, df: DataFrame, batch_key: Column) -> tuple[list[str], int]:
        # Write one file per core for each batch. A single file would be decoded by a single task.
        partitioned_df = (
            df.withColumn("_salt", _salt(df))
            .repartition(self.width, "_salt")
            .drop("_salt")
        )
        partitioned_df.withColumn("delivery", batch_key).write.partitionBy(
            "delivery"
        ).parquet(self._held.path)
        batch_dirs = [
            name for name in self._held.names() if name.startswith("delivery=")
        ]
        batch_dirs.sort(key=lambda name: int(name.removeprefix("delivery=")))
        files_by_batch = [
            [f"{batch_dir}/{name}" for name in self._held.names(batch_dir)]
            for batch_dir in batch_dirs
        ]
        # A file stream reads a fixed number of files per trigger, so pad smaller batches with empty files.
        max_files = max(map(len, files_by_batch), default=1)
        for batch_dir, batch_files in zip(batch_dirs, files_by_batch):
            while len(batch_files) < max_files:
                batch_files.append(f"{batch_dir}/filler-{len(batch_files)}")
                self._held.touch(batch_files[-1])
        return [
            name for batch_files in files_by_batch for name in batch_files
        ], max_files

    def deliver(self, deliveries: int | None = None) -> None:
        """Release the next ``deliveries`` batches to the stream, or all remaining batches by default."""
        num_files = (
            len(self._waiting)
            if deliveries is None
            else deliveries * self._files_per_delivery
        )
        released_files, self._waiting = (
            self._waiting[:num_files],
            self._waiting[num_files:],
        )
        for name in released_files:
            # A file stream reads files in order of modification time.
            self._clock_ms += 1_000
            self._held.hand_over(
                name, self._inbox, f"{self._clock_ms}.parquet", self._clock_ms
            )

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(self.schema)
        return reader.option("maxFilesPerTrigger", self._files_per_delivery).parquet(
            self._inbox.path
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._copy.remove()
