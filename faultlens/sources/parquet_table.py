"""Partitioned Parquet tables that support appends, partition overwrites and upserts."""

import secrets
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faultlens.operators.ranking import deduplicate_by_key
from faultlens.sources.folders import Folder, ManagedFolder, bulk_file_listing

# Maximum number of partitions to read by path. Above this, the whole table is listed and semi-joined.
MAX_LISTED_PARTITIONS = 5_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def padded(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``, filling missing columns with nulls."""
    cols = (F.col(name) if name in df.columns else F.lit(None) for name in schema.names)
    return df.select(
        *[
            col.cast(field.dataType).alias(field.name)
            for col, field in zip(cols, schema)
        ]
    )


class ParquetTable:
    """A single-writer table with a declared schema, created on first write.

    The first column must never be null, and partition values must be valid directory names. An
    emptied partition holds one null placeholder row, because dynamic partition overwrite only
    replaces partitions present in the output; ``read`` filters it out.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_by: Sequence[str]
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read all rows. A missing table reads as empty; any other error is raised."""
        return self._scan([self.path] if Folder(self.spark, self.path).exists() else [])

    def read_since(self, start_date: date) -> DataFrame:
        """Read a date-partitioned table from ``start_date`` onward, without listing older files."""
        prefix = f"{self.partition_by[0]}="
        date_dirs = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith(prefix)
        ]
        return self._scan(
            [
                f"{self.path}/{name}"
                for name in date_dirs
                if name >= f"{prefix}{start_date}"
            ]
        )

    def newest(self, time_col: str, keys: Sequence[str], limit: int) -> DataFrame:
        """Return the latest ``limit`` rows by ``time_col``, breaking ties by ascending ``keys``."""
        return self.read().orderBy(F.desc(time_col), *keys).limit(limit)

    def append(self, df: DataFrame) -> None:
        self.finish_rewrites()
        self._write(df, "append")

    def replace_partitions(
        self, df: DataFrame, placeholders_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear those in ``placeholders_df`` (see ``vacated``)."""
        self.finish_rewrites()
        self._write(
            (
                df
                if placeholders_df is None
                else self._declared(df).unionByName(placeholders_df)
            ),
            "overwrite",
        )

    def vacated(self, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return a placeholder row for each partition present in ``old_rows`` but not in ``new_rows``."""
        before_df, after_df = (
            df.select(*self.partition_by).distinct() for df in (old_rows, new_rows)
        )
        emptied_partitions_df = before_df.join(after_df, self.partition_by, "left_anti")
        return self.padded(emptied_partitions_df)

    def padded(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with nulls."""
        return padded(df, self.schema)

    def read_for_rewrite(self, partitions_df: DataFrame | None = None) -> DataFrame:
        """Recover any interrupted rewrite, then read the given partitions (all by default)."""
        self.finish_rewrites()
        if partitions_df is None or not Folder(self.spark, self.path).exists():
            return self.read()
        partition_col = self.partition_by[0]
        requested_df = partitions_df.select(partition_col).distinct()
        values = requested_df.select(F.col(partition_col).cast("string")).take(
            MAX_LISTED_PARTITIONS + 1
        )
        if len(values) > MAX_LISTED_PARTITIONS:
            return self.read().join(requested_df, partition_col, "left_semi")
        names = filter(
            Folder(self.spark, self.path).exists,
            (f"{partition_col}={value}" for (value,) in values),
        )
        return self._scan([f"{self.path}/{name}" for name in names])

    def rewrite(self, df: DataFrame, old_rows: DataFrame | None = None) -> None:
        """Like ``replace_partitions``, for rows derived from ``read_for_rewrite``.

        These rows cannot be recomputed once their source partitions are overwritten, so they are
        staged first. If the job fails during the overwrite, the next job recovers from the staged rows.
        Pass ``old_rows`` if any of its partitions may end up empty.
        """
        if not Folder(self.spark, self.path).exists():
            self.replace_partitions(df)
            return
        staging_dir = ManagedFolder(self.spark, f"{self.path}/_pending", "rewrite")
        self._declared(df).write.parquet(staging_dir.path)
        if old_rows is not None:
            self.vacated(old_rows, self._saved(staging_dir)).write.mode(
                "append"
            ).parquet(staging_dir.path)
        staging_dir.touch("_SAVED")
        self._apply(staging_dir)
        staging_dir.remove()

    def upsert(self, df: DataFrame, keys: Sequence[str], prefer: Column) -> None:
        """Upsert rows, keeping the row with the highest ``prefer`` value for each key.

        A key must always map to the same partition. Only partitions with new rows are rewritten.
        """
        versions_df = self.read_for_rewrite(df).unionByName(self._declared(df))
        self.rewrite(deduplicate_by_key(versions_df, keys, prefer))

    def replace_rows(
        self, outdated_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Replace rows matching ``outdated_df`` on ``keys`` with ``new_df``, which must be in the same partitions."""
        stored_df = self.read_for_rewrite(outdated_df)
        retained_df = stored_df.join(outdated_df, list(keys), "left_anti")
        self.rewrite(
            retained_df.unionByName(self._declared(new_df)), old_rows=stored_df
        )

    def finish_rewrites(self) -> None:
        """Complete any ``rewrite`` whose job failed after staging its rows."""
        for name in Folder(self.spark, f"{self.path}/_pending").names():
            staging_dir = Folder(self.spark, f"{self.path}/_pending/{name}")
            if staging_dir.exists("_SAVED") and not staging_dir.exists("_APPLIED"):
                self._apply(staging_dir)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        with bulk_file_listing(self.spark):
            stored_df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return stored_df.filter(F.col(self.schema.names[0]).isNotNull()).select(
            *self.schema.names
        )

    def _saved(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(staging_dir.path)

    def _apply(self, staging_dir: Folder) -> None:
        self._write(self._saved(staging_dir), "overwrite")
        staging_dir.touch("_APPLIED")

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalance so that a small partition gets one file and a large one is split across tasks.
        rebalanced_df = self._declared(df).hint("rebalance", *self.partition_by)
        (
            rebalanced_df.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            # With the default attempt ID, an append would also commit files left behind by a failed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbits(31))
            .partitionBy(*self.partition_by)
            .parquet(self.path)
        )
