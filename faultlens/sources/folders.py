"""Directory listings and marker files on any file system that Spark is configured for."""

import re
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from faultlens.session import temporary_conf_default


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Make scans created in this block list files with one task per core instead of one per directory."""
    cores = spark.sparkContext.defaultParallelism
    return temporary_conf_default(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


class Folder:
    """A directory accessed via the Hadoop FileSystem API, so HDFS and object stores work like local disks."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_type = self._hadoop.Path
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._path_type(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the absolute URI, including the scheme."""
        return self._files.makeQualified(self._at()).toUri().toString()

    def qualified(self) -> str:
        """Return the fully qualified path as it appears in file listings: with scheme, not percent-encoded."""
        return self._files.makeQualified(self._at()).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists(subdir):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(subdir))
        )

    def hidden_files(self) -> list[str]:
        """List the relative paths that Spark skips because a component starts with an underscore or a dot.

        A dot-prefixed directory is returned as a single path.
        """
        root = self.qualified()
        hidden_paths = set()
        depth_glob = ""
        escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", root)

        def collect_hidden(name: str) -> None:
            if "/." in f"/{name}" or self._files.isFile(self._at(name)):
                hidden_paths.add(re.sub(r"((?:^|/)\.[^/]*).*", r"\1", name))
            else:
                for entry in self.names(name):
                    collect_hidden(f"{name}/{entry}")

        while self._files.globStatus(self._path_type(f"{escaped_root}/{depth_glob}*")):
            for status in self._files.globStatus(
                self._path_type(f"{escaped_root}/{depth_glob}[_.]*")
            ):
                collect_hidden(status.getPath().toString().removeprefix(f"{root}/"))
            depth_glob += "*/"
        return sorted(hidden_paths)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._files.getContentSummary(self._at()).getLength()

    def create(self) -> None:
        self._files.mkdirs(self._at())

    def touch(self, name: str) -> None:
        self._files.createNewFile(self._at(name))

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file to another directory, preserving its modification time."""
        src, dst = self._at(name), target._at(new_name)
        self._hadoop.FileUtil.copy(
            self._files, src, target._files, dst, False, self._files.getConf()
        )
        target._files.setTimes(
            dst, self._files.getFileStatus(src).getModificationTime(), -1
        )

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {self.path}/{name} to {new_name}")

    def hand_over(
        self, name: str, target: "Folder", new_name: str, modified_ms: int
    ) -> None:
        """Set a file's modification time and move it to another directory."""
        self._files.setTimes(self._at(name), modified_ms, -1)
        if not self._files.rename(self._at(name), target._at(new_name)):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")


class ManagedFolder(Folder):
    """A directory with a unique random name. Unlike ``Folder``, it owns its contents and can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._at(), True)

    def remove_at_exit(self) -> None:
        self.create()
        self._files.deleteOnExit(self._at())
