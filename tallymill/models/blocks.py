"""Linear algebra that tasks run on a single Arrow batch of dense or sparse vectors."""

import numpy as np
import pyarrow as pa

# Approximate number of row-center pairs to compare per slice.
_PAIRS_PER_SLICE = 2**20


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


class DenseBlock:
    """Vectors of one length, from a column of ``array<double>``."""

    def __init__(self, vectors: pa.ListArray, width: int):
        if vectors.null_count or (vectors.value_lengths().to_numpy() != width).any():
            raise ValueError(
                f"Every vector must have {width} values, as the centres do"
            )
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        if not np.isfinite(values).all():
            raise ValueError("Vectors must not hold null, NaN or infinite values")
        self.matrix = values.astype(float, copy=False).reshape(len(vectors), width)

    def nearest(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest center index (lowest on ties) and squared distance to it."""
        n_slices = 1 + len(self.matrix) * len(centers) // _PAIRS_PER_SLICE
        with np.errstate(over="ignore", invalid="ignore"):
            labels = np.concatenate(
                [
                    _find_nearest_dense_centers(rows, centers)
                    for rows in np.array_split(self.matrix, n_slices)
                ]
            )
            return labels, squared_norms(self.matrix - centers[labels])

    def sums_by_label(self, labels: np.ndarray, n_labels: int) -> np.ndarray:
        """Sum the rows grouped by label."""
        width = self.matrix.shape[1]
        flat_indices = labels[:, None] * width + np.arange(width)
        return np.bincount(
            flat_indices.ravel(), self.matrix.ravel(), n_labels * width
        ).reshape(-1, width)


def _find_nearest_dense_centers(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Find each row's nearest center with one matrix multiplication. Floating-point error can
    misrank ties and near-ties, so those rows are recomputed from element-wise differences.
    """
    center_norms = squared_norms(centers)
    scores = center_norms - 2 * (rows @ centers.T)
    labels = scores.argmin(axis=1)
    scale = squared_norms(rows) + center_norms.max()
    tolerance = 8 * (rows.shape[1] + 2) * np.finfo(float).eps * scale
    best_scores = scores[np.arange(len(rows)), labels]
    is_ambiguous = (scores > (best_scores + tolerance)[:, None]).sum(axis=1) < len(
        centers
    ) - 1
    if is_ambiguous.any():
        near_ties = rows[is_ambiguous]
        labels[is_ambiguous] = np.argmin(
            [squared_norms(near_ties - c) for c in centers], axis=0
        )
    return labels


class SparseBlock:
    """Vectors from a column of ``struct<indices: array<int>, values: array<double>>``."""

    def __init__(self, vectors: pa.StructArray, width: int):
        indices = vectors.field("indices")
        self.lengths = indices.value_lengths().to_numpy()
        self.columns = indices.flatten().to_numpy().astype(np.intp)
        self.values = vectors.field("values").flatten().to_numpy()
        self._rows = np.repeat(np.arange(len(vectors)), self.lengths)
        self._n_rows = len(vectors)
        self._width = width

    def project(self, directions: np.ndarray) -> np.ndarray:
        """Compute the dot product of every row with every direction: ``A @ directions.T``."""
        products = np.empty((self._n_rows, len(directions)))
        for index, direction in enumerate(directions):
            terms = self.values * direction[self.columns]
            products[:, index] = np.bincount(self._rows, terms, self._n_rows)
        return products

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute a weighted sum of the rows for each column of weights: ``weights.T @ A``."""
        scaled = (self.values * column[self._rows] for column in weights.T)
        return np.stack(
            [np.bincount(self.columns, values, self._width) for values in scaled]
        )

    def squared_distances(self, centers: np.ndarray) -> np.ndarray:
        """Compute the squared Euclidean distance from every row to every center."""
        row_norms = np.bincount(self._rows, self.values**2, self._n_rows)
        return (
            row_norms[:, None] - 2 * self.project(centers) + squared_norms(centers)
        ).clip(min=0)

    def nearest(self, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest center index and squared distance to it."""
        distances = self.squared_distances(centers)
        return distances.argmin(axis=1), distances.min(axis=1)

    def sums_by_label(self, labels: np.ndarray, n_labels: int) -> np.ndarray:
        """Sum the rows grouped by label."""
        flat_indices = labels[self._rows] * self._width + self.columns
        return np.bincount(flat_indices, self.values, n_labels * self._width).reshape(
            -1, self._width
        )


def make_block(vectors: pa.Array, width: int) -> DenseBlock | SparseBlock:
    """Create a dense or sparse block based on the column's type."""
    return (SparseBlock if pa.types.is_struct(vectors.type) else DenseBlock)(
        vectors, width
    )
