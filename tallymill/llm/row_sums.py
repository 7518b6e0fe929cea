"""Sum per-task copies of a large matrix, shuffling only the populated rows."""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.row_tables import put_rows
from tallymill.sources.scratch import scratch_path
from tallymill.sources.task_files import TaskFolder

BLOCK_SCHEMA = "first bigint, places binary, values binary"

_ROWS_PER_BLOCK = 8192
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"first": pa.int64(), "places": pa.binary(), "values": pa.binary()}
)


def encode_blocks(matrix: np.ndarray, first: int = 0) -> Iterator[pa.RecordBatch]:
    """Encode a float32 matrix as `BLOCK_SCHEMA` batches, skipping rows whose last value is zero."""
    for start in range(0, len(matrix), _ROWS_PER_BLOCK):
        block = np.ascontiguousarray(matrix[start : start + _ROWS_PER_BLOCK])
        indices = np.flatnonzero(block[:, -1] != 0)
        if len(indices):
            yield pa.record_batch(
                {
                    "first": [first + start],
                    "places": [indices.astype(np.uint16).tobytes()],
                    "values": [block.take(indices, axis=0).tobytes()],
                }
            )


def iter_row_sums(
    blocks_df: DataFrame, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and sums of the populated rows. Each row appears at most once.

    Sums are staged in a scratch directory, so the caller holds only one block in memory at a time.
    """
    folder = TaskFolder.of(
        blocks_df.sparkSession, scratch_path(blocks_df.sparkSession, "sums")
    )
    fs, path = folder.open()
    fs.create_dir(path)
    write_sums = partial(_write_block_sums, folder, width)
    # The matrix size is independent of the input size, so more tasks would only add startup cost.
    n_tasks = 2 * blocks_df.sparkSession.sparkContext.defaultParallelism
    files_rdd = (
        blocks_df.repartition(n_tasks, "first")
        .mapInArrow(write_sums, "name string")
        .rdd
    )
    file_names = files_rdd.collect()
    # Spark would otherwise keep the shuffle files on disk until the next garbage collection.
    files_rdd.cleanShuffleDependencies(blocking=True)
    for (file_name,) in file_names:
        with fs.open_input_stream(f"{path}/{file_name}") as stream:
            for first, indices, values in _decode_blocks(pa.ipc.open_stream(stream)):
                yield first + indices, values


def _write_block_sums(
    folder: TaskFolder, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros((_ROWS_PER_BLOCK, width), np.float32))
    for first, indices, values in _decode_blocks(batches):
        put_rows(totals[first], indices, totals[first].take(indices, axis=0) + values)
    if totals:
        # Each task attempt writes its own file and emits the name only after the write completes.
        (fs, path), file_name = folder.open(), uuid.uuid4().hex
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            with pa.ipc.new_stream(stream, _BLOCK_ARROW_SCHEMA) as writer:
                for first, total in totals.items():
                    for block in encode_blocks(total, first):
                        writer.write_batch(block)
        yield pa.record_batch({"name": [file_name]})


def _decode_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for first, indices, values in zip(*batch.columns):
            indices = np.frombuffer(indices.as_buffer(), np.uint16).astype(np.intp)
            values = np.frombuffer(values.as_buffer(), np.float32).reshape(
                len(indices), -1
            )
            yield first.as_py(), indices, values
