"""Path utilities and small metadata file I/O for any Hadoop-compatible file system."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_new_path(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Output folder already exists: {path}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def names(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, for consistent use across nodes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_readable_names(spark: SparkSession, path: str) -> None:
    """Raise if a non-UTF-8 locale would make the JVM skip local files with non-ASCII names."""
    if spark._jvm.java.lang.System.getProperty("sun.jnu.encoding") == "UTF-8":
        return
    scheme, _, local_path = qualified(spark, path).partition(":")
    if (
        scheme == "file"
        and os.path.isdir(local_path)
        and not all(map(str.isascii, os.listdir(local_path)))
    ):
        raise ValueError(
            f"{path} has non-ASCII file names; start Spark with LC_ALL=C.UTF-8"
        )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"Cannot rename {source}: {target} already exists")
    if not fs.rename(_path(spark, source), target_path):
        raise OSError(f"Cannot rename {source} to {target}")


@contextmanager
def drafted(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a multi-part output and rename it to ``path`` on success.

    A crash leaves only ``<path>.draft-...``, which cannot be mistaken for complete output and does
    not block a rerun.
    """
    require_new_path(spark, path)
    staging_path = f"{path.rstrip('/')}.draft-{uuid.uuid4().hex}"
    yield staging_path
    rename(spark, staging_path, path)


def write_small_file(spark: SparkSession, path: str, content: str) -> None:
    """Create a text file atomically by writing a temporary file and renaming it."""
    parent_dir, name = path.rsplit("/", 1)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}.tmp"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into driver memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tallymill-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Recursively delete the temporary directory."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
