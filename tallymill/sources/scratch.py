"""Scratch directories under the shared checkpoint directory.

Intermediate results used by several steps are materialized here once. Unlike cached data, they
survive executor loss, and downstream reads benefit from column pruning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.files import TemporaryFolder
from tallymill.sources.parquet import write_table

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    temp_dir = TemporaryFolder(spark, _get_shared_root(spark))
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(temp_dir)
    return f"{temp_dir.path}/{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write the rows to a scratch directory and return a DataFrame over that copy."""
    return write_table(rows, scratch_path(rows.sparkSession, "rows"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block on exit.

    DataFrames backed by them must not be used afterwards. Long-running applications should wrap
    each unit of work in a scope so temporary data does not accumulate.
    """
    scoped_dirs: list[TemporaryFolder] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.remove()
