"""Exact corpus token counts and the smoothed unigram model derived from them.

Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token.
Tokens are identified by their 64-bit hashes. The counts table can be arbitrarily large; only the
most frequent tokens are sent to every task.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import lengths_to_offsets, slice_by_text_bytes
from tallymill.llm.words import hash_words, split_lowercase_words

SMOOTHING = 0.5
SYMBOL_DTYPE = np.dtype("<i4")
TAIL_SYMBOL = -1

_EOS_HASH = 0
_COUNT_BATCH_BYTES = 4 << 20
_TOKENS_PER_GROUP = 4


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens. Text ``i`` is ``distinct[places[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def tokenize_batch(texts: pa.Array) -> TokenBatch:
    """Tokenize a batch of texts. A null text produces only the EOS token."""
    words, text_indices = split_lowercase_words(texts)
    hashes, hash_indices = hash_words(words)
    n_words = np.bincount(text_indices, minlength=len(texts))
    return TokenBatch(
        np.append(hashes.view(np.int64), _EOS_HASH),
        np.insert(hash_indices, np.cumsum(n_words), len(hashes)),
        lengths_to_offsets(n_words + 1),
    )


def count_tokens(docs_df: DataFrame) -> DataFrame:
    """Return ``(token, count)`` aggregated over the ``text`` column."""
    counts_df = docs_df.select("text").mapInArrow(
        _count_batch_tokens, "token bigint, count bigint"
    )
    return counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _count_batch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches, _COUNT_BATCH_BYTES):
        tokens = tokenize_batch(batch["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.places)}
        )


class Shortlist:
    """Up to ``max_listed`` most frequent (head) tokens, plus totals for the full counts table.

    Each head token has its own symbol, as does the ``unknown`` token. The remaining (tail) tokens
    are hashed into at most ``n_symbols`` buckets, which are assigned the subsequent symbols.
    ``symbol_counts`` are smoothed and sum to ``denominator``.
    """

    def __init__(self, counts: DataFrame, max_listed: int, n_symbols: int):
        # A histogram with eight bins per doubling of the count has at most 512 rows to collect.
        count_bin = F.floor(8 * F.log2("count"))
        histogram = (
            counts.groupBy(count_bin).agg(F.count("*"), F.sum("count")).collect()
        )
        self.n_tokens = self.n_unlisted = n_distinct = 0
        head_bins = []
        for bin_id, bin_size, total in sorted(histogram, reverse=True):
            n_distinct += bin_size
            self.n_tokens += total
            if n_distinct <= max_listed:
                head_bins.append(bin_id)
            else:
                self.n_unlisted += total
        self.denominator = self.n_tokens + SMOOTHING * (n_distinct + 1)

        head_table = counts.filter(count_bin.isin(head_bins)).toArrow().sort_by("token")
        self._tokens = head_table["token"].to_numpy()
        self._counts = np.append(head_table["count"].to_numpy(), 0)
        self.unknown = len(head_table)
        self._n_groups = min(
            (n_distinct - len(head_table)) // _TOKENS_PER_GROUP + 1, n_symbols
        )
        total = F.sum(F.col("count") + SMOOTHING).alias("total")
        tail_totals = self.unlisted(counts).groupBy("symbol").agg(total).toArrow()
        self.symbol_counts = np.pad(self._counts + SMOOTHING, (0, self._n_groups))
        self.symbol_counts[tail_totals["symbol"].to_numpy()] = tail_totals[
            "total"
        ].to_numpy()

    def unlisted(self, counts: DataFrame) -> DataFrame:
        """Return ``(token, count, symbol)`` for each tail token, using its hash bucket's symbol."""
        if len(self._tokens):
            counts = counts.filter(F.col("count") < int(self._counts[:-1].min()))
        return counts.withColumn(
            "symbol", self.unknown + 1 + F.pmod("token", self._n_groups)
        )

    def tokens(self, symbols: np.ndarray, tail_tokens: np.ndarray) -> np.ndarray:
        """Map symbols from `look_up` back to tokens, filling in ``tail_tokens`` in order."""
        tokens = (
            self._tokens.take(symbols)
            if len(self._tokens)
            else symbols.astype(np.int64)
        )
        tokens[symbols == TAIL_SYMBOL] = tail_tokens
        return tokens

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count, or `TAIL_SYMBOL` and 0 if not in the shortlist."""
        # Search in sorted order for better CPU cache locality.
        sort_order = np.argsort(tokens)
        indices = np.empty(len(tokens), np.intp)
        indices[sort_order] = np.searchsorted(self._tokens, tokens[sort_order])
        found = (
            len(self._tokens) > 0 and self._tokens.take(indices, mode="clip") == tokens
        )
        symbols = np.where(found, indices, TAIL_SYMBOL).astype(SYMBOL_DTYPE)
        return symbols, self._counts[symbols]
