"""Bloom filter cascades (Larisch et al., "CRLite", 2017): exact membership in a few bits per key.

Level 0 is a Bloom filter of the member keys. Level 1 stores the false positives of level 0 within a
known universe, level 2 stores the members that are false positives of level 1, and so on until a
level has no false positives. A key is a member if it passes an odd number of levels. The result is
exact for all members and all keys in the universe, and undefined for any other key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import lengths_to_offsets, mix64
from tallymill.llm.sharing import share
from tallymill.sources.scratch import materialize, scratch_scope

_INNER_PROBES = 4
_MIN_WORDS = 8


def _fingerprint(key: Column) -> Column:
    """Hash a key to 128 bits, enough to make collisions negligible across trillions of keys."""
    return F.struct(
        F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter with a false positive rate of one in ``2**n_probes``."""

    seed: int
    n_probes: int
    n_words: int
    words: np.ndarray | None = None

    def probe(
        self, probe_index: int, high: np.ndarray, low: np.ndarray
    ) -> list[np.ndarray]:
        """Return each key's word index and bit mask for the given probe."""
        hashes = mix64(mix64(high + np.uint64(self.seed << 8 | probe_index)) ^ low)
        word_indices = (hashes >> np.uint64(6)) % np.uint64(self.n_words)
        return [
            word_indices.view(np.int64),
            (np.uint64(1) << (hashes & np.uint64(63))).view(np.int64),
        ]

    def passing(
        self, high: np.ndarray, low: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Return the subset of ``indices`` whose keys pass the filter."""
        for probe_index in range(self.n_probes):
            word_indices, masks = self.probe(probe_index, high[indices], low[indices])
            indices = indices[self.words[word_indices] & masks != 0]
        return indices


class BloomCascade:
    """Bloom filter cascade of ``members`` over ``universe``, each a single column of string keys.

    The universe is scanned once and never shuffled or joined, except for the few keys that pass
    level 0. It may contain duplicates, and ``universe_size`` need only be an upper bound on its key
    count. For ``n`` members, the cascade uses about ``1.44 * log2(universe_size / n) + 7`` bits per
    member. Null keys are ignored.
    """

    def __init__(self, members: DataFrame, universe: DataFrame, universe_size: int):
        self._levels: list[Broadcast] = []
        with scratch_scope():
            included_df = materialize(_fingerprint_keys(members).distinct())
            excluded_df = _fingerprint_keys(universe)
            while n_included := included_df.count():
                is_first_level = not self._levels
                # Size level 0 to yield about as many false positives as there are members.
                size_ratio = max(universe_size // n_included, 1)
                n_probes = size_ratio.bit_length() if is_first_level else _INNER_PROBES
                self._levels.append(
                    _build_bloom_filter(
                        included_df, n_included, n_probes, seed=len(self._levels)
                    )
                )
                apply_filter = partial(_apply_bloom_filter, self._levels[-1])
                false_positives = excluded_df.mapInArrow(
                    apply_filter, excluded_df.schema
                )
                if is_first_level:
                    false_positives = false_positives.distinct().exceptAll(included_df)
                included_df, excluded_df = materialize(false_positives), included_df

    @property
    def level_bytes(self) -> list[int]:
        """The size of each level in bytes."""
        return [level.value.words.nbytes for level in self._levels]

    def holds(self, keys: Column) -> Column:
        """Return a membership flag for each key in an array, or an empty array for null input."""
        levels = self._levels

        def check_membership(fingerprint_lists: pa.Array) -> pa.Array:
            high, low = _split_fingerprints(
                pa.RecordBatch.from_struct_array(fingerprint_lists.flatten())
            )
            indices = np.arange(len(high))
            is_member = np.zeros(len(high), bool)
            for level in levels:
                indices = level.value.passing(high, low, indices)
                is_member[indices] ^= True
            offsets = lengths_to_offsets(
                fingerprint_lists.value_lengths().fill_null(0).to_numpy()
            )
            return pa.ListArray.from_arrays(offsets.astype(np.int32), is_member)

        return F.arrow_udf(check_membership, "array<boolean>")(
            F.transform(keys, _fingerprint)
        )


def _fingerprint_keys(keys: DataFrame) -> DataFrame:
    return (
        keys.toDF("key")
        .dropna()
        .select(_fingerprint(F.col("key")).alias("key"))
        .select("key.*")
    )


def _split_fingerprints(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return batch["high"].to_numpy().view(np.uint64), batch["low"].to_numpy().view(
        np.uint64
    )


def _build_bloom_filter(
    keys: DataFrame, n_keys: int, n_probes: int, seed: int
) -> Broadcast:
    n_words = max(math.ceil(n_keys * n_probes / math.log(2) / 64), _MIN_WORDS)
    shape = _BloomFilter(seed, n_probes, n_words)
    probe_masks = keys.mapInArrow(
        partial(_compute_probe_masks, shape), "word bigint, bits bigint"
    )
    word_masks = (
        probe_masks.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    words = np.zeros(shape.n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return share(keys.sparkSession, replace(shape, words=words))


def _compute_probe_masks(
    shape: _BloomFilter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for probe_index in range(shape.n_probes):
            yield pa.record_batch(
                shape.probe(probe_index, *_split_fingerprints(batch)), ["word", "bits"]
            )


def _apply_bloom_filter(
    level: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(
            level.value.passing(*_split_fingerprints(batch), np.arange(len(batch)))
        )
