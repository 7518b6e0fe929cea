"""Arrow batch helpers that keep a task's NumPy processing vectorized and its memory bounded."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes`` of ``text`` each, without splitting any value."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(np.maximum(lengths, max_bytes // max_rows))[:-1]
        for start, end in pairwise(find_run_boundaries(offsets // max_bytes)):
            yield batch.slice(start, end - start)


def slice_by_avg_row_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``max_bytes`` each, based on their average row size."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * max_bytes // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by numeric keys so that no group spans two batches.

    Unlike ``applyInArrow``, this allows thousands of small groups to be processed in one call.
    """
    pending_group = None
    for batch in slice_by_avg_row_size(batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        last_group_start = find_run_boundaries(
            *(batch[key].to_numpy() for key in keys)
        )[-2]
        pending_group = batch.slice(last_group_start)
        if last_group_start:
            yield batch.slice(0, last_group_start)
    if pending_group is not None:
        yield pending_group


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying the data. Inverse of `get_string_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to uint64 values, where each input bit affects every output bit."""
    # The shifts and multipliers come from the SplitMix64 generator.
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values
