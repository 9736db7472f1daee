"""File and directory operations for Hadoop-compatible file systems."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager, closing
from posixpath import dirname

from pyspark.sql import SparkSession

from sluicebox.session import default_settings


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark to list and scan more files per task.

    Spark's defaults suit large files: one listing task per path and up to 32 files per scan task.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.files.openCostInBytes": "512k",
    }
    return default_settings(spark, settings)


class FileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        qualified_root = self._fs.makeQualified(self._path(root))
        self.root: str = qualified_root.toString()
        self.root_depth: int = qualified_root.depth()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under `directory` that match a glob pattern."""
        return sorted(
            status.getPath().toString() for status in self._glob(directory, pattern)
        )

    def find_last(self, directory: str, pattern: str) -> str | None:
        """Return the last match in sort order, or None, without fetching the rest from the JVM."""
        matches = self._glob(directory, pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def _glob(self, directory: str, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(self._path(f"{escape_glob(directory)}/{pattern}")) or []
        )

    def remove_own_folder(self, path: str) -> None:
        """Recursively delete a directory.

        The caller must have created it under a unique name during the current run.
        """
        self._fs.delete(self._path(path), True)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise `OSError` if `target` exists or the rename fails."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{dirname(path)}/.{uuid.uuid4().hex}"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.rename(temp_path, path)
