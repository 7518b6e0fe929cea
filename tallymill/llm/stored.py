"""Distribute large objects to tasks through a scratch directory.

A Python broadcast leaves a copy on every executor's disk until garbage collection, even after it
is destroyed. This module stores a single copy, deleted when the enclosing `scratch_scope` exits.
"""

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tallymill.llm.row_tables import aligned_zeros
from tallymill.sources.scratch import scratch_path
from tallymill.sources.task_files import TaskFolder

_ROWS_PER_CHUNK = 32768


@dataclass(frozen=True)
class StoredValueRef:
    """Reference to a value written by `store_value`. Only the reference is sent with a task."""

    folder: TaskFolder

    def read(self) -> object:
        """Read and deserialize the stored value."""
        fs, path = self.folder.open()
        with fs.open_input_stream(f"{path}/value") as stream:
            return pickle.load(stream)


@dataclass(frozen=True)
class StoredMatrixRef(StoredValueRef):
    """Reference to a float32 matrix written by `store_matrix`."""

    shape: tuple[int, int]

    def read(self, into: np.ndarray | None = None) -> np.ndarray:
        """Read the matrix in chunks, filling ``into`` (same shape) or an `aligned_zeros` array."""
        matrix = aligned_zeros(*self.shape) if into is None else into
        fs, path = self.folder.open()
        with fs.open_input_stream(f"{path}/value") as stream:
            for start in range(0, len(matrix), _ROWS_PER_CHUNK):
                chunk = matrix[start : start + _ROWS_PER_CHUNK]
                chunk[:] = np.frombuffer(stream.read(chunk.nbytes), np.float32).reshape(
                    chunk.shape
                )
        return matrix


def _create_value_file(spark: SparkSession) -> tuple[TaskFolder, pa.NativeFile]:
    folder = TaskFolder.of(spark, scratch_path(spark, "stored"))
    fs, path = folder.open()
    fs.create_dir(path)
    return folder, fs.open_output_stream(f"{path}/value")


def store_value(spark: SparkSession, value: object) -> StoredValueRef:
    """Serialize a value of bounded size to a scratch directory that all tasks can read."""
    folder, stream = _create_value_file(spark)
    with stream:
        cloudpickle.dump(value, stream)
    return StoredValueRef(folder)


def store_matrix(spark: SparkSession, matrix: np.ndarray) -> StoredMatrixRef:
    """Like `store_value`, but write a raw float32 matrix so tasks can choose its memory layout."""
    folder, stream = _create_value_file(spark)
    with stream:
        stream.write(memoryview(np.ascontiguousarray(matrix, np.float32)).cast("B"))
    return StoredMatrixRef(folder, matrix.shape)
