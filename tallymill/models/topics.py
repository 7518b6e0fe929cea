"""Topic modelling on word counts with probabilistic latent semantic analysis (Hofmann, 1999).

Each pass fits every document's topic mixture to the current topics within its task, and returns
only the expected topic-word counts to the driver. No per-document state is kept between passes. A
small pseudo-count smooths both distributions, like the priors of latent Dirichlet allocation; Spark
ML's LDA takes several times as long for the same number of passes over all documents.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.models.blocks import SparseBlock, to_list_array
from tallymill.models.document_matrix import (
    DocumentMatrix,
    build_count_matrix,
    word_weights,
)
from tallymill.models.passes import Passes
from tallymill.operators.joins import fits_broadcast, join_lookup
from tallymill.operators.sizing import repartition_if_large
from tallymill.sources.scratch import materialize

PSEUDO_COUNT = 0.1
STEPS_PER_DOCUMENT = 10
COUNTS_PER_BLOCK = 8192

# Documents with more than this many words in hashed columns are not collected into a single task.
MAX_GATHERED_WORDS = 2**18


class Topics(NamedTuple):
    """A fitted model: ``words (topic, term_id, term, weight)`` and ``mixes (doc, topic, share)``.

    Weights sum to 1 per topic, and shares sum to 1 per document.
    """

    words: DataFrame
    mixes: DataFrame


def fit_topics(
    corpus: DataFrame, n_topics: int = 8, tolerance: float = 0.002, seed: int = 0
) -> Topics:
    """Fit topics on the full word counts and infer a topic mixture for every non-empty document.

    Training stops once the gain in per-word log-likelihood is diminishing and the last pass
    improved it by less than ``tolerance``.
    """
    if n_topics < 1 or tolerance <= 0:
        raise ValueError("n_topics and tolerance must be positive")
    matrix = build_count_matrix(corpus, n_topics)
    topics = _run_em(matrix, n_topics, tolerance, seed)

    @F.arrow_udf("array<double>")
    def infer_mixtures(vectors: pa.Array) -> pa.Array:
        mixtures = [
            _fit_mixtures(block, topics).mixes
            for block in _iter_sparse_blocks(vectors, topics)
        ]
        return to_list_array(_normalize_rows(np.hstack(mixtures, dtype=float).T))

    mixtures = matrix.rows.select("doc", infer_mixtures("vector").alias("vector"))
    weights = _normalize_rows(topics.astype(float))
    words = matrix.word_vectors(weights)
    if matrix.is_folded:
        words = materialize(
            _unhash_topic_weights(matrix, words, materialize(mixtures), n_topics)
        )
        mixtures = _fit_exact_mixtures(matrix, words, weights[:, : matrix.n_own].copy())
    return Topics(
        word_weights(words, "topic"),
        mixtures.select("doc", F.posexplode("vector").alias("topic", "share")),
    )


def _run_em(
    matrix: DocumentMatrix, n_topics: int, tolerance: float, seed: int
) -> np.ndarray:
    """Fit each topic's column probabilities by expectation-maximization from a random start."""
    expected_counts = np.random.default_rng(seed).gamma(
        4, size=(n_topics, matrix.width)
    )
    log_likelihoods = []
    with Passes(matrix.rows.select("vector")) as passes:
        while True:
            active_columns = expected_counts.any(axis=0)
            topics = _normalize_rows(
                expected_counts + PSEUDO_COUNT * active_columns
            ).astype(np.float32)
            gains = np.diff(log_likelihoods[1:])
            if (
                not matrix.width
                or len(gains) > 1
                and gains[-1] < min(tolerance, gains[-2] + 1e-6)
            ):
                return topics
            sums = passes.sum(partial(_run_e_step, topics=topics), (topics.size + 1,))
            expected_counts = sums[:-1].reshape(topics.shape)
            log_likelihoods.append(sums[-1] / expected_counts.sum())


def _unhash_topic_weights(
    matrix: DocumentMatrix, words: DataFrame, mixtures: DataFrame, n_topics: int
) -> DataFrame:
    """Split each hashed column's topic weight among its words by their usage in that topic."""
    usage = (
        matrix.shared_part()
        .sum_by_word(mixtures, n_topics)
        .withColumnRenamed("vector", "uses")
    )
    column_window = Window.partitionBy("column")
    weights = [
        F.col("vector")[topic]
        * F.col("uses")[topic]
        / F.sum(F.col("uses")[topic]).over(column_window)
        for topic in range(n_topics)
    ]
    joined = words.join(matrix.vocabulary.drop("term"), "term_id").join(
        usage, "term_id"
    )
    hashed_words = joined.select("term_id", "term", F.array(weights).alias("vector"))
    return words.filter(F.col("term_id") < matrix.n_own).unionByName(hashed_words)


def _fit_exact_mixtures(
    matrix: DocumentMatrix, words: DataFrame, dedicated_weights: np.ndarray
) -> DataFrame:
    """Run the `_fit_mixtures` iterations on the unhashed cells, using per-word topic weights.

    ``dedicated_weights`` covers the words with a dedicated column and is sent to every task. The
    other words' weights are joined to their documents once, so all iterations run within the task.
    """
    cells = matrix.shared_part().cells
    likelihoods = words.select("term_id", F.col("vector").alias("likelihoods"))
    doc_sizes = cells.groupBy("doc").count()
    oversized_docs = materialize(
        doc_sizes.filter(F.col("count") > MAX_GATHERED_WORDS).select("doc")
    )
    join_oversized = partial(
        join_lookup,
        lookup=oversized_docs,
        on="doc",
        fits=fits_broadcast(oversized_docs),
    )

    @F.arrow_udf("array<double>")
    def infer_mixtures(vectors: pa.Array, rare_words: pa.Array) -> pa.Array:
        return to_list_array(
            _normalize_rows(
                np.hstack(
                    list(_refit_mixtures(vectors, rare_words, dedicated_weights))
                ).T
            )
        )

    weighted_cells = join_lookup(
        join_oversized(cells, how="left_anti"), likelihoods, "term_id"
    )
    rare_words = (
        repartition_if_large(weighted_cells, "doc")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("weight", "likelihoods")).alias("rare"))
    )
    joined = join_oversized(matrix.rows, how="left_anti").join(
        rare_words.withColumnRenamed("doc", "owner"),
        F.col("doc").eqNullSafe(F.col("owner")),
        "left",
    )
    mixtures = joined.select("doc", infer_mixtures("vector", "rare").alias("vector"))
    if oversized_docs.isEmpty():
        return mixtures
    oversized_cells = join_lookup(
        join_oversized(matrix.cells, how="left_semi"), likelihoods, "term_id"
    )
    return mixtures.unionByName(
        _fit_mixtures_with_joins(materialize(oversized_cells), len(dedicated_weights))
    )


def _refit_mixtures(
    vectors: pa.StructArray, rare_words: pa.ListArray, dedicated_weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield mixtures for each block of rows, with ``rare_words`` replacing the hashed columns."""
    n_topics, n_dedicated = dedicated_weights.shape
    n_rare = rare_words.value_lengths().fill_null(0).to_numpy()
    for start, end in _iter_block_ranges(
        vectors.field("indices").value_lengths().to_numpy() + n_rare
    ):
        block = SparseBlock(vectors[start:end], n_dedicated)
        rare_cells = rare_words[start:end].flatten()
        is_dedicated = block.columns < n_dedicated
        docs = np.arange(end - start)
        doc_indices = np.append(
            docs.repeat(block.lengths)[is_dedicated], docs.repeat(n_rare[start:end])
        )
        counts = np.append(
            block.values[is_dedicated], rare_cells.field("weight").to_numpy()
        )
        rare_likelihoods = (
            rare_cells.field("likelihoods").flatten().to_numpy().reshape(-1, n_topics).T
        )
        likelihoods = np.hstack(
            [
                dedicated_weights.take(block.columns[is_dedicated], axis=1),
                rare_likelihoods,
            ]
        )
        order = np.argsort(doc_indices, kind="stable")
        yield _fit_mixtures_from_counts(
            counts[order], likelihoods.take(order, axis=1), np.bincount(doc_indices)
        ).mixes


def _fit_mixtures_with_joins(cells: DataFrame, n_topics: int) -> DataFrame:
    """Fit mixtures on materialized ``(doc, weight, likelihoods)``, for documents of any size."""
    joint_probs = [
        F.col("vector")[topic] * F.col("likelihoods")[topic]
        for topic in range(n_topics)
    ]
    scale = F.col("weight") / F.aggregate(
        F.array(joint_probs), F.lit(0.0), lambda acc, x: acc + x
    )
    total = F.sum("weight") + n_topics * PSEUDO_COUNT
    shares = F.array(
        [(F.sum(prob * F.col("scale")) + PSEUDO_COUNT) / total for prob in joint_probs]
    )
    cells_with_mixtures = cells.withColumn(
        "vector", F.array_repeat(F.lit(1 / n_topics), n_topics)
    )
    can_broadcast = None
    for _ in range(STEPS_PER_DOCUMENT):
        by_document = cells_with_mixtures.withColumn("scale", scale).groupBy("doc")
        mixtures = materialize(by_document.agg(shares.alias("vector")))
        can_broadcast = can_broadcast or fits_broadcast(mixtures)
        cells_with_mixtures = join_lookup(cells, mixtures, "doc", fits=can_broadcast)
    return mixtures


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


def _iter_block_ranges(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split documents into small ranges, as intermediate arrays hold every count once per topic."""
    starts = np.unique(np.cumsum(lengths) // COUNTS_PER_BLOCK, return_index=True)[1]
    return pairwise([*starts, len(lengths)])


def _iter_sparse_blocks(
    vectors: pa.StructArray, topics: np.ndarray
) -> Iterator[SparseBlock]:
    for start, end in _iter_block_ranges(
        vectors.field("indices").value_lengths().to_numpy()
    ):
        yield SparseBlock(vectors.slice(start, end - start), topics.shape[1])


class _MixtureFit(NamedTuple):
    """Each topic's document weights (``mixes``) and expected word counts (``claims``)."""

    mixes: np.ndarray
    claims: np.ndarray
    log_likelihood: float


def _fit_mixtures(block: SparseBlock, topics: np.ndarray) -> _MixtureFit:
    return _fit_mixtures_from_counts(
        block.values, topics.take(block.columns, axis=1), block.lengths
    )


def _fit_mixtures_from_counts(
    values: np.ndarray, likelihoods: np.ndarray, lengths: np.ndarray
) -> _MixtureFit:
    counts = values.astype(likelihoods.dtype)
    starts = np.cumsum(lengths) - lengths
    mixtures = np.ones((len(likelihoods), len(starts)), likelihoods.dtype)
    for _ in range(STEPS_PER_DOCUMENT):
        expected_counts = np.repeat(mixtures / mixtures.sum(axis=0), lengths, axis=1)
        expected_counts *= likelihoods
        word_probs = expected_counts.sum(axis=0)
        expected_counts *= counts / word_probs
        mixtures = np.add.reduceat(expected_counts, starts, axis=1) + PSEUDO_COUNT
    return _MixtureFit(mixtures, expected_counts, (values * np.log(word_probs)).sum())


def _run_e_step(batch: pa.RecordBatch, topics: np.ndarray) -> np.ndarray:
    """Return the batch's flattened expected topic-column counts, followed by its log-likelihood."""
    totals = np.zeros(topics.shape)
    log_likelihood = 0.0
    for block in _iter_sparse_blocks(batch["vector"], topics):
        fit = _fit_mixtures(block, topics)
        log_likelihood += fit.log_likelihood
        for topic_totals, expected_counts in zip(totals, fit.claims.astype(float)):
            np.add.at(topic_totals, block.columns, expected_counts)
    return np.append(totals, log_likelihood)
