"""Build sets of 64-bit word shingle hashes for a batch of texts."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import lengths_to_offsets, find_run_boundaries, mix64
from tallymill.llm.words import hash_words, split_lowercase_words


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, deduplicated shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return one 64-bit digest per set."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(mix64(self.hashes))]
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)


class OverlapCounter:
    """Computes intersection sizes between the shingle sets in a batch."""

    def __init__(self, shingle_sets: ShingleSets):
        encoded = pc.dictionary_encode(pa.array(shingle_sets.hashes))
        self._codes = encoded.indices.to_numpy().astype(np.intp)
        self._offsets = shingle_sets.offsets
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def count(self, row: int, candidates: slice) -> np.ndarray:
        """Return the intersection size of set ``row`` with each candidate (none may be empty)."""
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        starts = self._offsets[candidates]
        self._marked[row_codes] = True
        is_shared = self._marked[
            self._codes[starts[0] : self._offsets[candidates.stop]]
        ]
        self._marked[row_codes] = False
        return np.add.reduceat(is_shared, starts - starts[0], dtype=np.int64)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct ``width``-word shingles of each text, ignoring ASCII case.

    A text with fewer words produces one shingle of all its words. A text with no words has none.
    """
    words, text_indices = split_lowercase_words(texts)
    n_words = np.bincount(text_indices, minlength=len(texts))

    # Zero padding stops shingles from crossing text boundaries and extends short texts to width.
    positions = np.arange(len(words)) + text_indices * (width - 1)
    padded = np.zeros(len(words) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[positions] = np.take(*hash_words(words))
    window_hashes = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        window_hashes = (
            mix64(window_hashes) ^ padded[shift : shift + len(window_hashes)]
        )

    n_shingles = np.maximum(n_words - width + 1, 1)
    is_start = (
        np.arange(len(words))
        < (lengths_to_offsets(n_words)[:-1] + n_shingles)[text_indices]
    )
    hashes = mix64(window_hashes[positions[is_start]])
    text_indices = text_indices[is_start]
    for start, end in pairwise(find_run_boundaries(text_indices).tolist()):
        hashes[start:end].sort()
    distinct_indices = find_run_boundaries(text_indices, hashes)[:-1]
    sizes = np.bincount(text_indices[distinct_indices], minlength=len(texts))
    return ShingleSets(hashes[distinct_indices], lengths_to_offsets(sizes))
