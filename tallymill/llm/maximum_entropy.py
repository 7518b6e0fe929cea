"""Scoring and gradient computation for a hashed maximum-entropy model, per batch of texts.

The softmax is factored by classes (Goodman, "Classes for fast maximum entropy training", 2001):
a symbol is predicted by choosing a class, then a subclass, and finally the symbol. The classes form
an 8-ary Huffman tree, so frequent tokens need few decisions. A symbol may represent a group of
tokens, in which case the decisions continue within the group until they reach a single token.

Each context feature is hashed together with the current class to a row of eight weights
(Mikolov et al., "Strategies for training large scale neural network language models", 2011). These
rows reweight the children's unigram probabilities. All-zero weights give the unigram model.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallymill.llm.batches import lengths_to_offsets, mix64
from tallymill.llm.row_tables import sum_rows
from tallymill.llm.vocabulary import TAIL_SYMBOL

_CLASS_BITS = 3
CLASS_SIZE = 1 << _CLASS_BITS

_TOKENS_PER_BATCH = 8192
# Small enough that a batch's rows are still in the CPU cache when their errors are accumulated.
_DECISIONS_PER_BATCH = 2048
_MAX_LEVELS = 16
_START_PADDING = np.uint64(1 << 16)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _Decisions:
    """Softmax decisions, each with a text index, weight rows, target and unigram probabilities."""

    texts: np.ndarray
    rows: np.ndarray
    chosen: np.ndarray
    unigram_shares: np.ndarray


@dataclass(frozen=True)
class TokenOccurrences:
    """Tokens extracted from texts, with contexts, group symbols and `build_group_paths` output."""

    contexts: np.ndarray
    symbols: np.ndarray
    places: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def build_group_paths(counts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build a class tree over adjacent tokens for each group ``counts[bounds[g]:bounds[g + 1]]``.

    Returns ``positions, sizes, offsets``. Token ``i`` has index ``positions[i]`` in its group, and
    ``sizes[offsets[i]:offsets[i + 1]]`` holds the child counts of its classes, from leaf to root.
    """
    starts, ends = (
        np.repeat(boundaries, np.diff(bounds))
        for boundaries in (bounds[:-1], bounds[1:])
    )
    positions = np.arange(len(counts)) - starts
    offsets = lengths_to_offsets(
        np.searchsorted(CLASS_SIZE ** np.arange(_MAX_LEVELS), ends - starts)
    )
    token_indices, levels = _levels(offsets)
    class_starts = token_indices - positions[token_indices] % CLASS_SIZE ** (levels + 1)
    child_bounds = class_starts[:, None] + np.outer(
        CLASS_SIZE**levels, np.arange(CLASS_SIZE + 1)
    )
    cumulative_counts = np.append(0, np.cumsum(counts))[
        np.minimum(child_bounds, ends[token_indices, None])
    ]
    return positions, np.diff(cumulative_counts).astype(np.float32), offsets


def _levels(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    token_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return token_indices, np.arange(len(token_indices)) - offsets[token_indices]


class HierarchicalSoftmax:
    """A class tree built from symbol counts, with the features used to predict each symbol.

    A feature lists the distances to the preceding tokens it uses: ``(1, 2)`` is a trigram and
    ``(3,)`` skips two tokens. Text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. Features use
    its 64-bit ``tokens`` if given, and its symbols otherwise. `TAIL_SYMBOL` entries are skipped
    and predicted separately as `TokenOccurrences`.
    """

    def __init__(
        self, counts: np.ndarray, features: Sequence[Sequence[int]], row_bits: int
    ):
        self.features, self.row_bits = features, row_bits
        n_classes = max(-(-(len(counts) - 1) // (CLASS_SIZE - 1)), 1)
        self._n_leaves = n_classes * (CLASS_SIZE - 1) + 1
        # Nodes are symbols, unused leaves, then classes. A slot encodes parent and child index.
        self._slots = np.zeros(self._n_leaves + n_classes, np.int32)
        self._shares = np.zeros((n_classes, CLASS_SIZE), np.float32)
        node_counts = np.pad(counts, (0, self._n_leaves - len(counts)))
        nodes, next_class = np.arange(self._n_leaves), 0
        while next_class < n_classes:
            sort_order = np.argsort(node_counts, kind="stable")
            node_counts = node_counts[sort_order]
            nodes = nodes[sort_order]
            # The first new class has the lowest count, so merge all nodes up to that count at once.
            n_new = (
                np.searchsorted(node_counts, node_counts[:CLASS_SIZE].sum(), "right")
                // CLASS_SIZE
            )
            n_merged = n_new * CLASS_SIZE
            classes = next_class + np.arange(n_new)
            child_counts = node_counts[:n_merged].reshape(n_new, CLASS_SIZE)
            totals = child_counts.sum(axis=1, keepdims=True)
            self._slots[nodes[:n_merged]] = next_class * CLASS_SIZE + np.arange(
                n_merged
            )
            self._shares[classes] = child_counts / np.where(totals > 0, totals, 1)
            node_counts = np.append(node_counts[n_merged:], totals)
            nodes = np.append(nodes[n_merged:], self._n_leaves + classes)
            next_class += n_new

    def gains(
        self,
        weights: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        tokens: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each text's log10 likelihood ratio relative to the unigram model."""
        return _compute_log_likelihood_gains(
            weights, self._text_choices(symbols, offsets, tokens), len(offsets) - 1
        )

    def occurrence_gains(
        self, weights: np.ndarray, occurrences: TokenOccurrences
    ) -> np.ndarray:
        """Return each occurrence's log10 likelihood ratio, as in `gains`."""
        return _compute_log_likelihood_gains(
            weights, self._occurrence_choices(occurrences), len(occurrences.symbols)
        )

    def error_sums(
        self,
        weights: np.ndarray,
        symbols: np.ndarray,
        offsets: np.ndarray,
        tokens: np.ndarray | None = None,
        into: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return error sums for `get_gradient_and_counts`, with the same shape as ``weights``.

        If ``into`` is given, the errors are added to it in place.
        """
        sums = np.zeros_like(weights) if into is None else into
        _accumulate_errors(weights, self._text_choices(symbols, offsets, tokens), sums)
        return sums

    def occurrence_errors(
        self, weights: np.ndarray, occurrences: TokenOccurrences, into: np.ndarray
    ) -> None:
        """Add the occurrences' errors in place to ``into``, an array returned by `error_sums`."""
        _accumulate_errors(weights, self._occurrence_choices(occurrences), into)

    def contexts(
        self, tokens: np.ndarray, positions: np.ndarray, positions_in_text: np.ndarray
    ) -> np.ndarray:
        """Hash each feature at ``positions``, given also as text-relative ``positions_in_text``."""
        contexts = np.empty((len(self.features), len(positions)), np.uint64)
        for feature_index, distances in enumerate(self.features):
            context = np.uint64(feature_index << 32)
            for distance in distances:
                prev_tokens = tokens.take(positions - distance, mode="clip").astype(
                    np.uint64
                )
                context = mix64(
                    context
                    ^ np.where(
                        positions_in_text < distance, _START_PADDING, prev_tokens
                    )
                )
            contexts[feature_index] = context
        return contexts

    def _text_choices(
        self, symbols: np.ndarray, offsets: np.ndarray, tokens: np.ndarray | None
    ) -> Iterator[_Decisions]:
        tokens = symbols if tokens is None else tokens
        for start in range(0, len(symbols), _TOKENS_PER_BATCH):
            positions = start + np.flatnonzero(
                symbols[start : start + _TOKENS_PER_BATCH] != TAIL_SYMBOL
            )
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            contexts = self.contexts(
                tokens, positions, positions - offsets[text_indices]
            )
            yield from self._symbol_choices(text_indices, contexts, symbols[positions])

    def _occurrence_choices(
        self, occurrences: TokenOccurrences
    ) -> Iterator[_Decisions]:
        occurrence_indices = np.arange(len(occurrences.symbols))
        yield from self._symbol_choices(
            occurrence_indices, occurrences.contexts, occurrences.symbols
        )
        token_indices, levels = _levels(occurrences.offsets)
        classes, targets = np.divmod(
            occurrences.places[token_indices] // CLASS_SIZE**levels, CLASS_SIZE
        )
        level_hashes = mix64(
            (occurrences.symbols[token_indices] * _MAX_LEVELS + levels).astype(
                np.uint64
            )
        )
        keys = occurrences.contexts[:, token_indices] ^ mix64(
            level_hashes ^ classes.astype(np.uint64)
        )
        unigram_probs = occurrences.sizes / occurrences.sizes.sum(axis=1, keepdims=True)
        yield self._choose(token_indices, keys, targets, unigram_probs)

    def _symbol_choices(
        self, text_indices: np.ndarray, contexts: np.ndarray, nodes: np.ndarray
    ) -> Iterator[_Decisions]:
        while len(nodes):
            slots = self._slots.take(nodes).astype(np.int64)
            classes = slots >> _CLASS_BITS
            targets = slots & (CLASS_SIZE - 1)
            keys = contexts ^ classes.view(np.uint64)
            unigram_probs = self._shares.take(classes, axis=0)
            yield self._choose(text_indices, keys, targets, unigram_probs)

            nodes = classes + self._n_leaves
            has_parent = classes < len(self._shares) - 1
            if not has_parent.all():
                active_indices = np.flatnonzero(has_parent)
                nodes = nodes.take(active_indices)
                text_indices = text_indices.take(active_indices)
                contexts = contexts.take(active_indices, axis=1)

    def _choose(
        self,
        text_indices: np.ndarray,
        keys: np.ndarray,
        targets: np.ndarray,
        unigram_probs: np.ndarray,
    ) -> _Decisions:
        row_indices = np.multiply(keys, _ODD_MULTIPLIER, order="C")
        row_indices >>= np.uint64(64 - self.row_bits)
        return _Decisions(
            text_indices, row_indices.view(np.int64), targets, unigram_probs
        )


def _batch_decisions(decisions: Iterator[_Decisions]) -> Iterator[_Decisions]:
    """Yield small batches of decisions, with ``chosen`` indexing the flattened probabilities."""
    row_offsets = np.arange(_DECISIONS_PER_BATCH) * CLASS_SIZE
    for batch in decisions:
        for start in range(0, len(batch.chosen), _DECISIONS_PER_BATCH):
            chunk = slice(start, start + _DECISIONS_PER_BATCH)
            flat_targets = (
                batch.chosen[chunk] + row_offsets[: len(batch.chosen) - start]
            )
            yield _Decisions(
                batch.texts[chunk],
                batch.rows[:, chunk],
                flat_targets,
                batch.unigram_shares[chunk],
            )


def _compute_unnormalized_probs(
    weights: np.ndarray, batch: _Decisions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unnormalized probabilities and their sum for each decision."""
    probs = sum_rows(weights, batch.rows)
    np.exp(probs, out=probs)
    probs *= batch.unigram_shares
    return probs, np.einsum("ij->i", probs)


def _compute_log_likelihood_gains(
    weights: np.ndarray, decisions: Iterator[_Decisions], n_texts: int
) -> np.ndarray:
    gains = np.zeros(n_texts)
    for batch in decisions:
        probs, normalizers = _compute_unnormalized_probs(weights, batch)
        flat_targets = batch.chosen + np.arange(0, probs.size, CLASS_SIZE)
        ratios = (
            probs.take(flat_targets)
            / normalizers
            / batch.unigram_shares.take(flat_targets)
        )
        gains += np.bincount(batch.texts, np.log10(ratios), n_texts)
    return gains


def _accumulate_errors(
    weights: np.ndarray, decisions: Iterator[_Decisions], sums: np.ndarray
) -> None:
    # View float32 pairs as complex64 to scatter-add two values at a time.
    sum_columns = list(sums.view(np.complex64).T)
    for batch in _batch_decisions(decisions):
        errors, normalizers = _compute_unnormalized_probs(weights, batch)
        errors /= normalizers[:, None]
        np.subtract.at(errors.ravel(), batch.chosen, np.float32(1))
        # A decision's errors sum to zero, so the redundant last column can hold the usage count.
        errors[:, -1] = 1
        error_columns = list(errors.view(np.complex64).T)
        for row_indices in batch.rows:
            for sum_column, error_column in zip(sum_columns, error_columns):
                np.add.at(sum_column, row_indices, error_column)


def get_gradient_and_counts(error_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradient and a column of usage counts, one per weight row."""
    errors, usage_counts = np.hsplit(error_sums.astype(np.float32), [CLASS_SIZE - 1])
    return np.hstack([-errors, errors.sum(axis=1, keepdims=True)]), usage_counts
