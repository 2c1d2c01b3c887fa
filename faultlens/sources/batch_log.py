"""A Parquet table that streams append micro-batches to."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlens.functions.times import utc_date, utc_hour
from faultlens.sources.folders import Folder
from faultlens.sources.parquet_table import create_empty_df

# Trailing metadata columns of every table that stores micro-batches.
BATCH_COLUMNS = "stream_id bigint, event_date date, batch_id bigint"

# Stream ID for tables written by a single stream.
DEFAULT_STREAM_ID = 0


def as_batch(
    df: DataFrame, schema: StructType, stream_id: int, batch_id: int
) -> DataFrame:
    """Add batch metadata and cast to ``schema``, whose first column is the timestamp for ``event_date``."""
    metadata_cols = {"stream_id": F.lit(stream_id), "batch_id": F.lit(batch_id)}
    batch_df = df.withColumns(
        {**metadata_cols, "event_date": utc_date(schema.names[0])}
    )
    return batch_df.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )


class BatchLog:
    """Micro-batches partitioned by stream, UTC date and hour. Replayed batches are deduplicated on read.

    Each stream commits under its own directory, so multiple streams can write concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)

    def append_batch(self, df: DataFrame, stream_id: int, batch_id: int) -> None:
        """Append a batch, writing one file per hourly partition."""
        batch_df = as_batch(df, self.schema, stream_id, batch_id).drop("stream_id")
        hourly_df = batch_df.withColumn("event_hour", utc_hour(self.schema.names[0]))
        partition_cols = "event_date", "event_hour"
        writer = hourly_df.repartition(
            self.spark.sparkContext.defaultParallelism, *partition_cols
        ).write
        writer.mode("append").partitionBy(*partition_cols).parquet(
            f"{self.path}/stream_id={stream_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows. A missing table reads as empty; any other error is raised."""
        return self._scan(self._streams())

    def read_since(self, start_date: date) -> DataFrame:
        """Read rows on or after ``start_date``, without listing older files."""
        return self._scan(
            f"{stream_dir}/{name}"
            for stream_dir in self._streams()
            for name in Folder(self.spark, f"{self.path}/{stream_dir}").names()
            if name.startswith("event_date=") and name >= f"event_date={start_date}"
        )

    def read_hours_of(self, df: DataFrame, stream_id: int) -> DataFrame:
        """Read one stream's partitions for the hours present in ``df``, without listing other files."""
        time_col = self.schema.names[0]
        root = Folder(self.spark, self.path)
        hours = (
            df.select(utc_date(time_col).cast("string"), utc_hour(time_col))
            .distinct()
            .collect()
        )
        partition_dirs = (
            f"stream_id={stream_id}/event_date={day}/event_hour={hour}"
            for day, hour in hours
        )
        return self._scan(filter(root.exists, partition_dirs))

    def _streams(self) -> list[str]:
        return [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("stream_id=")
        ]

    def _scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{partition_dir}" for partition_dir in partition_dirs]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        stored_df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return stored_df.select(*self.schema.names).distinct()
