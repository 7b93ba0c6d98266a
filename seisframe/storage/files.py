"""File utilities built on the Hadoop FileSystem API, supporting local, HDFS and object-store paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from seisframe.errors import MissingInputError, StorageError

SUCCESS_MARKER = "_SUCCESS"


def join(folder: str, *names: str) -> str:
    """Join path components with forward slashes, regardless of platform."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return "".join(f"\\{c}" if c in "*?[]{}\\" else c for c in str(path))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and host, so that it resolves the same way everywhere."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No {what} at '{path}'")


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under a folder that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named folder that is deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.path = join(parent, f"{purpose}-{uuid.uuid4().hex}")
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise StorageError(f"Could not create a new folder at '{self.path}'")
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only for folders the caller wrote earlier in this application."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder within one file system."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise StorageError(f"Could not move '{source}' to '{target}'")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
