"""The arithmetic inside one task of the related-documents search.

An input row holds two bounded lists of ``(doc, tail)``: ``probes``, which also have a ``floor``,
and ``targets``, in name order. A tail is a sparse vector, a list of ``(word, weight)``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A word shared by at least this fraction of a tile's pairs is cheaper as a dense matrix column.
_DENSITY_THRESHOLD = 0.005


class _SparseMatrix(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    words: np.ndarray
    weights: np.ndarray

    def dense(self, words: np.ndarray) -> np.ndarray:
        """Return a dense matrix with one column per word. ``words`` must be sorted."""
        columns = np.searchsorted(words, self.words).clip(max=len(words) - 1)
        mask = words[columns] == self.words
        matrix = np.zeros((self.height, len(words)))
        matrix[self.rows[mask], columns[mask]] = self.weights[mask]
        return matrix


def _iter_sparse_matrices(lists: pa.ListArray) -> Iterator[tuple[int, _SparseMatrix]]:
    """Yield each list's flattened offset and its vectors as a sparse matrix sorted by word."""
    suffixes = lists.flatten().field("tail")
    words, weights = (field.to_numpy() for field in suffixes.flatten().flatten())
    row_idx = np.repeat(np.arange(len(suffixes)), suffixes.value_lengths())
    offsets = np.r_[0, np.cumsum(lists.value_lengths())]
    cell_offsets = np.searchsorted(row_idx, offsets)
    for start, end, cell_start, cell_end in zip(
        offsets, offsets[1:], cell_offsets, cell_offsets[1:]
    ):
        cells = cell_start + words[cell_start:cell_end].argsort()
        yield start, _SparseMatrix(
            end - start, row_idx[cells] - start, words[cells], weights[cells]
        )


def _dot_products(probes: _SparseMatrix, targets: _SparseMatrix) -> np.ndarray:
    """Compute pairwise dot products: a dense product for common words, scatter-add for the rest."""
    match_starts = np.searchsorted(targets.words, probes.words)
    n_matches = np.searchsorted(targets.words, probes.words, "right") - match_starts
    _, n_probes = np.unique(probes.words, return_counts=True)
    # All suffixes in a tile start with the same word, so at least one word is common.
    is_common = (
        n_matches * np.repeat(n_probes, n_probes)
        >= _DENSITY_THRESHOLD * probes.height * targets.height
    )
    common_words = np.unique(probes.words[is_common])
    scores = probes.dense(common_words) @ targets.dense(common_words).T

    n_matches[is_common] = 0
    if n_matches.any():
        probe_idx = np.repeat(np.arange(len(n_matches)), n_matches)
        target_idx = (match_starts - np.cumsum(n_matches) + n_matches)[
            probe_idx
        ] + np.arange(len(probe_idx))
        products = probes.weights[probe_idx] * targets.weights[target_idx]
        np.add.at(scores, (probes.rows[probe_idx], targets.rows[target_idx]), products)
    return scores


def find_top_matches_in_tiles(
    batches: Iterable[pa.RecordBatch], top_k: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc, other_doc, similarity)`` for each probe's top matches meeting its threshold."""
    for batch in filter(len, batches):
        matches = []
        tiles = zip(
            _iter_sparse_matrices(batch["probes"]),
            _iter_sparse_matrices(batch["targets"]),
        )
        for (probe_offset, probes), (target_offset, targets) in tiles:
            scores = _dot_products(probes, targets)
            k = min(top_k, targets.height)
            by_score_then_name = (
                np.arange(targets.height) - np.rint(scores * 1e6) * targets.height
            )
            target_idx = np.argpartition(by_score_then_name, k - 1)[:, :k].ravel()
            probe_idx = np.repeat(np.arange(probes.height), k)
            matches.append(
                (
                    probe_offset + probe_idx,
                    target_offset + target_idx,
                    scores[probe_idx, target_idx],
                )
            )

        probe_idx, target_idx, similarity = map(np.concatenate, zip(*matches))
        all_probes = batch["probes"].flatten()
        all_targets = batch["targets"].flatten()
        meets_threshold = similarity >= all_probes.field("floor").to_numpy()[probe_idx]
        yield pa.record_batch(
            {
                "doc": all_probes.field("doc").take(probe_idx[meets_threshold]),
                "other_doc": all_targets.field("doc").take(target_idx[meets_threshold]),
                "similarity": similarity[meets_threshold],
            }
        )
