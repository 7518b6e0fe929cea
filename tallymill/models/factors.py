"""Truncated SVD of a document matrix (latent semantic analysis).

The top right singular vectors are the top eigenvectors of ``A.T @ A``, which is never formed
explicitly. Each pass over the documents multiplies it by a block of trial vectors, and the
residuals of the best estimates become the next block (restarted block Lanczos). This takes around
ten passes, compared with around a hundred for a single-vector solver.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models.blocks import DenseBlock, SparseBlock, to_list_array
from tallymill.models.document_matrix import DocumentMatrix
from tallymill.models.passes import Passes, open_passes
from tallymill.sources.scratch import materialize

OVERSAMPLING_DIRECTIONS = 7
RETAINED_BLOCKS = 3
MAX_PASSES = 100

# Numerical rank cutoff: eigenvalues below this fraction of the largest are rounding noise.
_EPSILON = 1e-12


@dataclass(frozen=True, eq=False)
class Factors:
    """Singular values in descending order and their right singular vectors, one per row."""

    singular_values: np.ndarray
    directions: np.ndarray


class Factorization(NamedTuple):
    """Singular values, with ``words (term_id, term, vector)`` and ``documents (doc, vector)``."""

    singular_values: np.ndarray
    words: DataFrame
    documents: DataFrame


def factorize(
    matrix: DocumentMatrix, n_factors: int = 5, tolerance: float = 0.005
) -> Factorization:
    """Compute the top singular values, term loadings and dense document vectors."""
    factors = fit_factors(matrix.rows, matrix.width, n_factors, tolerance)
    doc_vectors = _project(matrix.rows, factors.directions)
    if matrix.is_folded and len(factors.singular_values):
        return _refine_on_unhashed_matrix(
            matrix, doc_vectors, factors.singular_values, tolerance
        )
    term_vectors = matrix.word_vectors(factors.directions)
    return Factorization(factors.singular_values, term_vectors, doc_vectors)


def fit_factors(
    rows: DataFrame | Passes,
    width: int,
    n_factors: int,
    tolerance: float,
    seed: int = 0,
) -> Factors:
    """Compute the top ``n_factors`` factors of sparse rows, or fewer if their rank is lower.

    Each squared singular value is within the relative ``tolerance`` of a true one.
    """
    if width == 0:
        return Factors(np.empty(0), np.empty((0, 0)))
    block_size = n_factors + OVERSAMPLING_DIRECTIONS
    basis = gram_products = np.empty((0, width))
    trial_vectors = np.random.default_rng(seed).standard_normal((block_size, width))
    with open_passes(rows) as passes:
        for _ in range(MAX_PASSES):
            trial_vectors = _orthonormalize_against_basis(trial_vectors, basis)
            basis = np.vstack([basis, trial_vectors])
            gram_products = np.vstack(
                [gram_products, _compute_gram_product(passes, trial_vectors)]
            )

            eigvals, eigvecs = np.linalg.eigh(basis @ gram_products.T)
            top_idx = np.argsort(-eigvals)[: RETAINED_BLOCKS * block_size]
            ritz_values, basis, gram_products = (
                eigvals[top_idx],
                eigvecs.T[top_idx] @ basis,
                eigvecs.T[top_idx] @ gram_products,
            )

            residuals = (gram_products - ritz_values[:, None] * basis)[:block_size]
            noise_floor = _EPSILON * ritz_values[0]
            residual_norms = np.linalg.norm(residuals, axis=1)
            if (residual_norms <= tolerance * ritz_values[:block_size] + noise_floor)[
                :n_factors
            ].all():
                rank = min(n_factors, int((ritz_values > noise_floor).sum()))
                return Factors(
                    np.sqrt(ritz_values[:rank]), _normalize_signs(basis[:rank])
                )
            trial_vectors = residuals[residual_norms > noise_floor]
    raise RuntimeError(f"The factors did not settle within {MAX_PASSES} passes")


def _compute_gram_product(passes: Passes, directions: np.ndarray) -> np.ndarray:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        block = SparseBlock(batch["vector"], directions.shape[1])
        return block.weighted_sums(block.project(directions))

    return passes.sum(aggregate_batch, directions.shape)


def _orthonormalize_against_basis(
    trial_vectors: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Orthonormalize the trial vectors against the basis, dropping linearly dependent directions.

    The second iteration reorthogonalizes to remove rounding error.
    """
    trial_vectors = trial_vectors / np.linalg.norm(trial_vectors, axis=1, keepdims=True)
    for _ in range(2):
        _, singular_values, trial_vectors = np.linalg.svd(
            trial_vectors - trial_vectors @ basis.T @ basis, full_matrices=False
        )
        trial_vectors = trial_vectors[singular_values > 1e-8]
    return trial_vectors


def _normalize_signs(directions: np.ndarray) -> np.ndarray:
    """Make each row's largest-magnitude entry positive so that signs are consistent across runs."""
    dominant_entries = directions[
        np.arange(len(directions)), np.abs(directions).argmax(axis=1)
    ]
    return directions * np.sign(dominant_entries)[:, None]


def _project(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            SparseBlock(vectors, directions.shape[1]).project(directions)
        )

    return rows.select("doc", project("vector").alias("vector"))


def _refine_on_unhashed_matrix(
    matrix: DocumentMatrix,
    doc_vectors: DataFrame,
    singular_values: np.ndarray,
    tolerance: float,
) -> Factorization:
    """Run subspace iteration on the unhashed cells, starting from the hashed rows' projections."""
    sq_singular_values = singular_values**2
    for _ in range(MAX_PASSES):
        scaled_doc_vectors = materialize(
            _multiply_vectors(doc_vectors, np.diag(1 / sq_singular_values))
        )
        term_vectors = matrix.sum_by_word(scaled_doc_vectors, len(sq_singular_values))
        doc_vectors = matrix.sum_by_document(term_vectors, len(sq_singular_values))
        gram_eigvals, gram_eigvecs = np.linalg.eigh(
            _compute_gram_matrix(term_vectors, len(sq_singular_values))
        )
        rank_mask = gram_eigvals > _EPSILON * gram_eigvals.max()
        whitening = gram_eigvecs[:, rank_mask] / np.sqrt(gram_eigvals[rank_mask])
        eigvals, eigvecs = np.linalg.eigh(
            whitening.T
            @ _compute_gram_matrix(doc_vectors, len(sq_singular_values))
            @ whitening
        )
        transform = whitening @ eigvecs[:, ::-1]
        previous_values = sq_singular_values
        sq_singular_values = eigvals[::-1]
        doc_vectors = _multiply_vectors(doc_vectors, transform)
        if np.allclose(
            sq_singular_values,
            previous_values[: len(sq_singular_values)],
            rtol=tolerance / 10,
            atol=0,
        ):
            break
    term_loadings = matrix.vocabulary.drop("column").join(
        _multiply_vectors(term_vectors, transform), "term_id"
    )
    return Factorization(np.sqrt(sq_singular_values), term_loadings, doc_vectors)


def _compute_gram_matrix(vectors: DataFrame, dimension: int) -> np.ndarray:
    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        rows = DenseBlock(batch["vector"], dimension).matrix
        return rows.T @ rows

    with Passes(vectors.select("vector"), repeated=False) as passes:
        return passes.sum(aggregate_batch, (dimension, dimension))


def _multiply_vectors(vectors: DataFrame, transform: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        return to_list_array(DenseBlock(rows, len(transform)).matrix @ transform)

    return vectors.withColumn("vector", multiply("vector"))
