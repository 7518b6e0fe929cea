"""Tests for the language model: token counts, probability normalization and held-out gains."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries, row_sums
from tallymill.llm.language_model import LanguageModel, ModelSettings
from tallymill.llm.maximum_entropy import (
    CLASS_SIZE,
    HierarchicalSoftmax,
    get_gradient_and_counts,
)
from tallymill.llm.row_tables import interleaved_zeros
from tallymill.llm.stored import store_matrix
from tests.llm.support import DOCS_SCHEMA, create_docs_df, lower, read_table_rows, words
from tests.support import assert_same_rows, get_shared_tables_dir
from tests.support import settings as session_settings

FEATURES = ModelSettings().features


def tokens(text: str | None) -> list[str]:
    return [*words(lower(text)), "\n"]


def compute_unigram_stats(text: str | None, counts: Counter) -> tuple[int, int, float]:
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    freqs = [counts[token] for token in tokens(text)]
    return (
        len(freqs),
        sum(map(bool, freqs)),
        sum(math.log10((n + 0.5) / smoothed_total) for n in freqs),
    )


def generate_predictable_text(seed: int, n_words: int = 60) -> str:
    """Generate synthetic text in which each word is usually predictable from the previous one."""
    rng = random.Random(seed)
    word_id = seed % 30
    sequence = []
    for _ in range(n_words):
        word_id = (word_id + 1) % 30 if rng.random() < 0.9 else rng.randrange(30)
        sequence.append(
            f"W{word_id}" if rng.random() < 0.9 else f"rare{rng.randrange(400)}"
        )
    return " ".join(sequence)


def test_query_counts_exactly_and_beats_unigram_baseline_on_held_out_docs(spark):
    rows = read_table_rows("documents")
    held_out = {
        row["doc_id"]: zlib.crc32(b"%d" % row["doc_id"]) % 5 == 1 for row in rows
    }
    counts = Counter(
        t for row in rows if not held_out[row["doc_id"]] for t in tokens(row["text"])
    )
    actual = queries.language_model_scores(
        spark, get_shared_tables_dir("sf0.01")
    ).collect()

    assert {row.train_tokens for row in actual} == {counts.total()}
    assert_same_rows(
        [
            (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.base_score)
            for row in actual
        ],
        [
            (
                r["doc_id"],
                held_out[r["doc_id"]],
                *compute_unigram_stats(r["text"], counts),
            )
            for r in rows
        ],
    )
    eval_rows = [row for row in actual if row.held_out]
    gain = sum(row.score - row.base_score for row in eval_rows) / sum(
        row.n_tokens for row in eval_rows
    )
    assert 10**gain > 1.5
    assert sum(row.score > row.base_score for row in eval_rows) > 0.9 * len(eval_rows)


@pytest.mark.usefixtures("little_memory", "many_partitions")
def test_handles_edge_case_rows_and_vocabulary_larger_than_shortlist(spark, tmp_path):
    train_rows = [(seed, generate_predictable_text(seed)) for seed in range(200)] + [
        (None, None),
        *[(1, "é É")] * 2,
    ]
    settings = ModelSettings(
        row_bits=12, n_symbols=28, max_listed=40, n_batches=2, n_epochs=2
    )
    model = LanguageModel.train(create_docs_df(spark, train_rows), settings)

    ordered = generate_predictable_text(999, 20_000)
    shuffled = " ".join(random.Random(0).sample(ordered.split(), 20_000))
    rows = [(1, ordered), (2, shuffled), (3, None), (4, " ")]
    rows += [(5, "É\x0bnew"), (5, "w1"), (None, "w1")]
    docs = create_docs_df(
        spark, [(*row, 0, 0) for row in rows], f"{DOCS_SCHEMA}, row int, score int"
    )
    actual = model.score(docs).collect()

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    expected = [(doc_id, *compute_unigram_stats(text, counts)) for doc_id, text in rows]
    assert_same_rows([row[:4] for row in actual], expected)
    gains = {row.doc_id: (row.score - row.base_score) / row.n_tokens for row in actual}
    assert gains[1] > 0.5 and gains[2] < 0 and gains[3] == pytest.approx(gains[4])

    model.save(f"{tmp_path}/model")
    assert_same_rows(LanguageModel.load(spark, f"{tmp_path}/model").score(docs), actual)


@pytest.mark.parametrize(("max_listed", "n_symbols"), [(1000, 4), (1, 4), (0, 1)])
def test_distinguishes_every_word_as_context_and_target(spark, max_listed, n_symbols):
    # Synthetic pairs of equally rare words, where the first word determines the second.
    train_rows = [(n, f"key{n % 50} value{n % 50}") for n in range(1000)]
    settings = ModelSettings(
        row_bits=16, n_symbols=n_symbols, max_listed=max_listed, n_batches=2
    )
    model = LanguageModel.train(create_docs_df(spark, train_rows), settings)

    pairs = create_docs_df(
        spark, [(n, f"key{n // 50} value{n % 50}") for n in range(2500)]
    )
    scores = np.reshape(
        [row.score for row in sorted(model.score(pairs).collect())], (50, 50)
    )
    # Keys differ in their probability of starting a text, so compare P(value | key).
    scores -= np.log10((10**scores).sum(axis=1, keepdims=True))
    matched = scores.diagonal()
    mismatched = np.where(np.eye(50), -np.inf, scores)
    assert (matched > mismatched.max(axis=0) + 0.1).all() and (
        matched > mismatched.max(axis=1) + 0.1
    ).all()


def test_listed_unlisted_and_unknown_token_probabilities_sum_to_one(spark):
    text = " ".join(f"w{n}" for n in range(200) for _ in range(1 + 40 // (n + 1)))
    # This feature looks back past the start of a one-word text, so the end-of-sequence (EOS)
    # probability is constant.
    settings = ModelSettings(
        ((2,),), row_bits=10, n_symbols=2, max_listed=10, n_batches=1
    )
    model = LanguageModel.train(create_docs_df(spark, [(0, text)]), settings)
    model.weights = (
        np.random.default_rng(0).normal(size=model.weights.shape).astype(np.float32)
    )

    docs = create_docs_df(spark, list(enumerate(["", "unseen", *set(text.split())])))
    eos_prob, *one_word_probs = (
        10**row.score for row in sorted(model.score(docs).collect())
    )
    assert eos_prob + sum(one_word_probs) / eos_prob == pytest.approx(1, abs=1e-5)
    assert len(set(one_word_probs)) == 201


def test_weight_table_and_batch_count_scale_with_corpus_size(spark):
    auto_settings = [
        ModelSettings().sized_for(n) for n in (0, 10**3, 10**5, 10**8, 10**10)
    ]
    assert [settings.row_bits for settings in auto_settings] == [8, 14, 21, 22, 22]
    assert [settings.n_batches for settings in auto_settings] == [8, 8, 8, 10, 100]
    explicit_settings = ModelSettings(row_bits=12, n_batches=2)
    assert explicit_settings.sized_for(10**10) == explicit_settings

    counts = spark.range(2).selectExpr("id AS token", "200000000L AS count")
    model = LanguageModel(counts, ModelSettings())
    assert (len(model.weights), model.settings.n_batches) == (1 << 22, 20)


def test_empty_corpus_model_assigns_probability_one_to_unknown_tokens(spark):
    model = LanguageModel.train(
        create_docs_df(spark, []), ModelSettings(row_bits=8, n_batches=1)
    )
    assert_same_rows(
        model.score(create_docs_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )
    assert model.score(create_docs_df(spark, [])).isEmpty()


@pytest.mark.parametrize("n_symbols", [1, 8, 9, 300])
def test_probabilities_sum_to_one_for_any_context(n_symbols):
    rng = np.random.default_rng(n_symbols)
    counts = rng.zipf(1.5, n_symbols) + 0.5
    softmax = HierarchicalSoftmax(counts, FEATURES, 10)
    weights = rng.normal(size=(1 << 10, CLASS_SIZE)).astype(np.float32)
    context = rng.integers(n_symbols, size=4)
    sequences = np.column_stack(
        [np.tile(context, (n_symbols, 1)), np.arange(n_symbols)]
    )
    gains = softmax.gains(weights, sequences.ravel(), np.arange(n_symbols + 1) * 5)
    gains -= softmax.gains(weights, context, np.array([0, 4]))
    assert (10**gains * counts / counts.sum()).sum() == pytest.approx(1, abs=1e-4)


def test_log_likelihood_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    softmax = HierarchicalSoftmax(rng.random(40) + 0.5, FEATURES, 8)
    weights, direction = rng.normal(size=(2, 1 << 8, CLASS_SIZE)).astype(np.float32) / 4
    batch = rng.integers(40, size=500), np.array([0, 200, 500])
    gradient, _ = get_gradient_and_counts(softmax.error_sums(weights, *batch))
    gain_plus, gain_minus = (
        softmax.gains(weights + step * direction, *batch).sum()
        for step in (0.01, -0.01)
    )
    finite_difference = (gain_plus - gain_minus) * math.log(10) / 0.02
    assert (gradient * direction).sum() == pytest.approx(finite_difference, rel=0.01)


def test_weights_and_error_sums_share_cache_lines_without_copying(spark):
    rng = np.random.default_rng(0)
    softmax = HierarchicalSoftmax(rng.random(40) + 0.5, FEATURES, 19)
    reference_weights = rng.normal(size=(1 << 19, CLASS_SIZE)).astype(np.float32)
    batch = rng.integers(40, size=5000), np.array([0, 2000, 5000])
    stored, (weights, sums) = store_matrix(spark, reference_weights), interleaved_zeros(
        *reference_weights.shape
    )

    tracemalloc.start()
    softmax.error_sums(stored.read(into=weights), *batch, into=sums)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    assert peak_bytes < reference_weights.nbytes / 4
    assert [matrix.ctypes.data % 64 for matrix in (stored.read(), weights, sums)] == [
        0,
        0,
        32,
    ]
    assert (weights == reference_weights).all() and (
        stored.read() == reference_weights
    ).all()
    assert (sums == softmax.error_sums(reference_weights, *batch)).all()


@pytest.mark.usefixtures("many_partitions")
def test_gradient_aggregation_limits_tasks_per_core(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(row_sums, "scratch_path", lambda *_: str(tmp_path))
    row = np.arange(CLASS_SIZE, dtype=np.float32)[None]
    blocks = [
        block for n in range(40) for block in row_sums.encode_blocks(row, n << 13)
    ]
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(3 * blocks).combine_chunks()
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": 40}):
        totals = {
            row_ids.item(): sums
            for row_ids, sums in row_sums.iter_row_sums(blocks_df, CLASS_SIZE)
        }
    assert sorted(totals) == [n << 13 for n in range(40)]
    assert all((sums == 3 * row).all() for sums in totals.values())
    assert len(list(tmp_path.iterdir())) <= 2 * spark.sparkContext.defaultParallelism
