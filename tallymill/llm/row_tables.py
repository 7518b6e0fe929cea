"""Random-access row reads and updates for tall, narrow float32 matrices.

These operations are memory-bound, so each row fits in one cache line and is copied as a unit.
"""

import numpy as np
from numpy.lib.stride_tricks import as_strided

_CACHE_LINE_BYTES = 64
_VALUE_BYTES = 4


def aligned_zeros(n_rows: int, width: int) -> np.ndarray:
    """Allocate a zero matrix aligned to a cache line."""
    buffer = np.zeros(n_rows * width + _CACHE_LINE_BYTES // _VALUE_BYTES, np.float32)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES // _VALUE_BYTES
    return buffer[offset : offset + n_rows * width].reshape(n_rows, width)


def interleaved_zeros(n_rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Allocate two zero matrices with interleaved rows, so reading one prefetches the other."""
    buffer = aligned_zeros(2 * n_rows, width)
    return buffer[::2], buffer[1::2]


def sum_rows(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute ``matrix[rows].sum(axis=0)`` for a 2D array of row indices."""
    (n_rows, width), size = matrix.shape, matrix.itemsize
    if matrix.strides == (2 * width * size, size):
        # Use a contiguous view, since NumPy's take() copies a non-contiguous matrix in full.
        matrix = as_strided(matrix, (2 * n_rows - 1, width), (width * size, size))
        rows = rows << 1
    total = matrix.take(rows[0], axis=0)
    for indices in rows[1:]:
        total += matrix.take(indices, axis=0)
    return total


def put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[rows] = values`` in place. The matrix must be contiguous."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(
        rows, np.ascontiguousarray(values, matrix.dtype).view(row_dtype)
    )
