"""Aggregation passes that reduce a DataFrame to a fixed-size numpy array.

Iterative models ship their current state in the task closure and get back one array of sums. The
input rows are never shuffled or collected; only the partial sums are transferred.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, nullcontext

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallymill.models.blocks import to_list_array

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]

# Maximum number of values in a model (256 MB), since every task gets a copy.
MAX_MODEL_VALUES = 2**25

# Partial sums are collected directly up to this many values, and reduced by a shuffle beyond it.
MAX_FETCHED_VALUES = 2**23

_BLOCK_VALUES = 4096


def validate_model_size(n_values: int, hint: str) -> None:
    """Raise ``ValueError`` if the model is too large to send to every task."""
    if n_values > MAX_MODEL_VALUES:
        raise ValueError(f"The model would exceed {MAX_MODEL_VALUES:,} numbers; {hint}")


class Passes:
    """Context manager for running sum aggregations over a DataFrame.

    With ``repeated``, the first pass caches the rows as serialized Arrow batches, which later
    passes read into numpy without parsing or conversion. Lost batches are recomputed from lineage.
    """

    def __init__(self, df: DataFrame, repeated: bool = True):
        self._repeated = repeated
        self._n_tasks = df.rdd.getNumPartitions()
        if repeated:
            df = df.mapInArrow(_serialize_batches, "batch binary").persist(
                StorageLevel.MEMORY_AND_DISK
            )
        self._rows = df

    def __enter__(self) -> "Passes":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._repeated:
            self._rows.unpersist()

    def sum(
        self,
        aggregate_batch: BatchAggregator,
        shape: tuple[int, ...],
        large_result: bool = False,
    ) -> np.ndarray:
        """Apply ``aggregate_batch`` to each batch of rows and sum the results.

        With ``large_result``, partial sums are transferred in single precision and always reduced
        on the executors, so only the total is collected.
        """
        transfer_dtype = np.float32 if large_result else np.float64
        schema = f"block bigint, values array<{'float' if large_result else 'double'}>"
        is_serialized = self._repeated
        size = int(np.prod(shape))
        block_size = min(max(size, 1), _BLOCK_VALUES)
        buffer_shape = (-(-size // block_size), block_size)

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(buffer_shape)
            for batch in filter(
                len, _deserialize_batches(batches) if is_serialized else batches
            ):
                total.ravel()[:size] += aggregate_batch(batch).ravel()
            yield _encode_nonzero_blocks(total, transfer_dtype)

        sums = self._rows.mapInArrow(sum_partition, schema)
        if large_result or self._n_tasks * size > MAX_FETCHED_VALUES:
            sums = sums.repartition("block").mapInArrow(
                lambda batches: iter(
                    [
                        _encode_nonzero_blocks(
                            _sum_blocks(batches, buffer_shape), transfer_dtype
                        )
                    ]
                ),
                schema,
            )
        return (
            _sum_blocks(sums.toArrow().to_batches(), buffer_shape)
            .ravel()[:size]
            .reshape(shape)
        )


def open_passes(vectors: DataFrame | Passes) -> AbstractContextManager[Passes]:
    """Open ``Passes`` over the ``vector`` column, or reuse the caller's without closing it."""
    return (
        nullcontext(vectors)
        if isinstance(vectors, Passes)
        else Passes(vectors.select("vector"))
    )


def _encode_nonzero_blocks(total: np.ndarray, dtype: type) -> pa.RecordBatch:
    nonzero_indices = np.flatnonzero(total.any(axis=1))
    return pa.record_batch(
        {
            "block": nonzero_indices,
            "values": to_list_array(total[nonzero_indices].astype(dtype)),
        }
    )


def _sum_blocks(
    batches: Iterable[pa.RecordBatch], buffer_shape: tuple[int, int]
) -> np.ndarray:
    total = np.zeros(buffer_shape)
    for batch in batches:
        values = batch["values"].flatten().to_numpy().reshape(-1, buffer_shape[1])
        for block_idx, partial_sum in zip(batch["block"].to_numpy(), values):
            total[block_idx] += partial_sum
    return total


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_buffer())
