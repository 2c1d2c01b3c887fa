"""Readers for directory trees of runbooks and archived logs."""

import logging
from fnmatch import fnmatch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.session import temporary_conf_default
from faultlens.sources.folders import Folder, bulk_file_listing
from faultlens.sources.inputs import SCHEMAS
from faultlens.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Per-file open cost when packing files into tasks. Spark's 4 MB default fits only 32 small files per task.
_OPEN_COST_BYTES = 1 << 16


def read_documents(
    spark: SparkSession, path: str, pattern: str = "*", *, ids_from_names: bool = False
) -> DataFrame:
    """Read each non-empty UTF-8 file under ``path`` as a row of doc_id, source_path, modified_at, body.

    Content is preserved byte for byte. ``doc_id`` is a hash of the relative path; with
    ``ids_from_names``, a file such as ``42.md`` uses that number instead. Underscore-prefixed names,
    which Spark normally skips, are included. Dot-prefixed names are skipped with a warning.

    The files are read once, eagerly. The result is materialized, so reusing it does not reopen them.
    """
    root = Folder(spark, path)
    files_df = _read_files_recursively(spark, root, pattern)
    hidden_paths = [
        name
        for name in root.hidden_files()
        if fnmatch(name.rpartition("/")[2], pattern)
    ]
    dot_paths = [name for name in hidden_paths if "/." in f"/{name}"]
    if dot_paths:
        log.warning(
            "Left out %d hidden entries of %s, such as %s",
            len(dot_paths),
            path,
            dot_paths[:5],
        )
    if underscore_paths := sorted(set(hidden_paths) - set(dot_paths)):
        # Stage copies with "x" prepended to each path component so that Spark does not skip them.
        staging_dir = Folder(spark, new_scratch_path(spark, "uncovered"))
        for name in underscore_paths:
            root.copy(name, staging_dir, "x" + name.replace("/", "/x"))
        staged_df = _read_files_recursively(spark, staging_dir, "*")
        files_df = files_df.union(
            staged_df.withColumn("name", F.regexp_replace("name", "(^|/)x", "$1"))
        )
    filename_id = F.regexp_extract("name", r"(?:^|/)(-?\d+)\.[^./]+$", 1).try_cast(
        "bigint"
    )
    documents_df = files_df.select(
        F.coalesce(
            filename_id if ids_from_names else F.lit(None), F.xxhash64("name")
        ).alias("doc_id"),
        F.concat(F.lit(f"{root.qualified()}/"), "name").alias("source_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )
    with temporary_conf_default(
        spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES
    ):
        return materialize(documents_df)


def _read_files_recursively(
    spark: SparkSession, root: Folder, pattern: str
) -> DataFrame:
    with bulk_file_listing(spark):
        files_df = spark.read.load(
            root.path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
    relative_path = F.substr("path", F.lit(len(root.qualified()) + 2)).alias("name")
    return files_df.filter(F.col("length") > 0).select(
        relative_path, "modificationTime", "content"
    )


def read_log_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read typed log events from JSON Lines files, treating timestamps without a time zone as UTC.

    Malformed records keep any fields that could be parsed, with the raw line in ``damaged_line``.
    """
    return spark.read.load(
        path,
        format="json",
        schema=f"{SCHEMAS['service_logs']}, damaged_line string",
        columnNameOfCorruptRecord="damaged_line",
        recursiveFileLookup=True,
        timeZone="UTC",
    )
