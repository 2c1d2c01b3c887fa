"""Intermediate results stored in the cluster's shared directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from faultlens.sources.folders import ManagedFolder

_run_folders: dict[str, str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="faultlens-"))
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_run_folder(spark: SparkSession) -> str:
    """Return this process's subdirectory of the shared directory. It is deleted when the process exits."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _run_folders:
        run_dir = ManagedFolder(spark, shared_dir, "faultlens")
        run_dir.remove_at_exit()
        _run_folders[shared_dir] = run_dir.path
    return _run_folders[shared_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused scratch path."""
    return f"{_scope.get() or get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this thread's scratch files when the block exits, so long-running jobs do not accumulate them."""
    scope_dir = ManagedFolder(spark, get_run_folder(spark), "scope")
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, computing it once and truncating its lineage.

    This also gives the planner its actual size, so it is broadcast only if it is below
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return _write_and_scan(df, new_scratch_path(df.sparkSession, "rows"))


def _write_and_scan(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the result of each loop iteration, keeping only the latest on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._newest: ManagedFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but delete the previous checkpoint, making its DataFrame unreadable."""
        checkpoint_dir = ManagedFolder(
            self._spark, _scope.get() or get_run_folder(self._spark), "pass"
        )
        checkpoint_df = _write_and_scan(df, checkpoint_dir.path)
        if self._newest:
            self._newest.remove()
        self._newest = checkpoint_dir
        return checkpoint_df
