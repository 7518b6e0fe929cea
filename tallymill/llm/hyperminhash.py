"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The high bits of a hash select one of 256 buckets. Each bucket stores its minimum hash in
floating-point form, as a 16-bit register:

    1 bit    densified flag: set if the bucket is empty and its register was copied from another
    5 bits   number of leading zeros in the hash, plus one
    10 bits  mantissa: the bits after the first set bit

Densification (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017)
lets LSH banding work on short documents as well as long ones. The Jaccard estimate treats densified
registers as empty.
"""

import numpy as np

from tallymill.llm.batches import mix64
from tallymill.llm.shingles import ShingleSets

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_ZEROS = 30
REGISTER_DTYPE = np.dtype("<u2")

_DENSIFIED_FLAG = 0x8000
_FRACTION_BITS = MAX_ZEROS + 1 + MANTISSA_BITS


def compute_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Return one row of registers per shingle set. An empty set produces an all-zero row."""
    sizes = shingle_sets.sizes
    buckets = (shingle_sets.hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
    empty_sentinel = 1 << _FRACTION_BITS
    min_hashes = np.full(len(sizes) * N_BUCKETS, empty_sentinel)
    flat_indices = np.repeat(np.arange(len(sizes)) * N_BUCKETS, sizes) + buckets
    np.minimum.at(
        min_hashes,
        flat_indices,
        shingle_sets.hashes.view(np.int64) & (empty_sentinel - 1),
    )

    leading_zeros = np.clip(_FRACTION_BITS - np.frexp(min_hashes)[1], 0, MAX_ZEROS)
    mantissas = (min_hashes >> (MAX_ZEROS - leading_zeros)) & ((1 << MANTISSA_BITS) - 1)
    registers = np.where(
        min_hashes < empty_sentinel, (leading_zeros + 1) << MANTISSA_BITS | mantissas, 0
    )
    return _densify(registers.astype(REGISTER_DTYPE).reshape(-1, N_BUCKETS))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own probe sequence."""
    probe_hashes = mix64(np.arange(N_BUCKETS**2, dtype=np.uint64)).reshape(
        N_BUCKETS, -1
    )
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in probe_hashes.argsort(axis=1).T:
        candidates = registers[rows, source_buckets[buckets]]
        found = candidates > 0
        densified[rows[found], buckets[found]] = candidates[found] | _DENSIFIED_FLAG
        rows, buckets = rows[~found], buckets[~found]
        if not len(rows):
            break
    return densified


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from two sketches.

    The estimate is the number of matching registers, minus expected random collisions, divided by
    the number of buckets that are non-empty in either sketch.

    Registers are on the last axis. The other axes broadcast, as do those of the set sizes.
    """
    left_is_original = _is_original_register(left)
    right_is_original = _is_original_register(right)
    n_matches = (np.where(left_is_original, left, 1) == right).sum(
        axis=-1, dtype=np.uint16
    )
    occupied_bits = np.packbits(left_is_original, axis=-1) | np.packbits(
        right_is_original, axis=-1
    )
    n_occupied = np.bitwise_count(occupied_bits.view(np.uint64)).sum(axis=-1)
    return (n_matches - expected_collisions(left_sizes, right_sizes)) / np.maximum(
        n_occupied, 1
    )


def _is_original_register(registers: np.ndarray) -> np.ndarray:
    return (registers > 0) & (registers < _DENSIFIED_FLAG)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers for two disjoint sets of the given sizes."""
    p_same_zeros = np.vecdot(
        _leading_zero_probabilities(left_sizes),
        _leading_zero_probabilities(right_sizes),
    )
    return N_BUCKETS * p_same_zeros / (1 << MANTISSA_BITS)


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count for a bucket's minimum hash."""
    p_below_threshold = 0.5 ** (BUCKET_BITS + np.arange(MAX_ZEROS + 2))
    return np.diff(
        np.exp(np.multiply.outer(sizes, np.log1p(-p_below_threshold))), axis=-1
    )
