"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

Training hash-partitions the documents into batches and reads each once per epoch. For each batch,
tasks compute partial gradients over their documents, Spark aggregates them by block, and the
weights are updated once. Only the weights and the token shortlist are sent to every task, and the
settings bound the size of both.

Features use 64-bit token hashes, and every training token has its own path through the hierarchical
softmax. The paths of tail tokens (those outside the shortlist) are stored in a table and joined to
their occurrences. Probabilities therefore sum to one over the full vocabulary plus one unknown
token, regardless of vocabulary size.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    build_binary_array,
    slice_by_avg_row_size,
    find_run_boundaries,
    get_string_buffers,
    slice_by_text_bytes,
    rebatch_by_group,
)
from tallymill.llm.maximum_entropy import (
    CLASS_SIZE,
    HierarchicalSoftmax,
    TokenOccurrences,
    get_gradient_and_counts,
    build_group_paths,
)
from tallymill.llm.row_sums import BLOCK_SCHEMA, encode_blocks, iter_row_sums
from tallymill.llm.row_tables import interleaved_zeros, put_rows
from tallymill.llm.stored import (
    StoredValueRef,
    StoredMatrixRef,
    store_value,
    store_matrix,
)
from tallymill.llm.vocabulary import (
    SMOOTHING,
    SYMBOL_DTYPE,
    TAIL_SYMBOL,
    Shortlist,
    count_tokens,
    tokenize_batch,
)
from tallymill.models.blocks import to_list_array
from tallymill.models.passes import MAX_MODEL_VALUES
from tallymill.operators.joins import join_salted
from tallymill.sources import files
from tallymill.sources.parquet import write_partitioned_table
from tallymill.sources.scratch import materialize, scratch_path, scratch_scope

_TAIL_TOKENS_FIELD = "unlisted array<struct<token bigint, contexts binary>>"
_ENCODED_SCHEMA = f"batch bigint, symbols binary, tokens binary, {_TAIL_TOKENS_FIELD}"
_SCORED_SCHEMA = f"doc_id bigint, n_tokens bigint, n_listed bigint, log_counts double, gain double, {_TAIL_TOKENS_FIELD}"
_PATH_SCHEMA = "token bigint, count bigint, symbol bigint, place bigint, sizes binary"
_FORMAT_VERSION = 2
_ROW_BYTES = 4 * CLASS_SIZE
_DECISIONS_PER_TOKEN = 4
_MIN_BATCHES = 8
_MIN_TOKENS_PER_TASK = 2_500_000
_MAX_LOGIT = 40
_SAVED_PARTS = 256
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. Default features are bigram, trigram and two skip-grams.

    The weights take ``32 * 2**row_bits`` bytes, and the shortlist at most ``16 * max_listed``. Tail
    tokens are assigned to at most ``n_symbols`` groups. Neither limit caps the vocabulary size.
    ``prior_uses`` damps the weight updates of rarely seen features.
    Settings left as None are derived from the corpus size; see `sized_for`.
    """

    features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    row_bits: int | None = None
    n_symbols: int = 1 << 20
    max_listed: int = 1 << 20
    n_batches: int | None = None
    n_epochs: int = 1
    learning_rate: float = 0.7
    prior_uses: float = 32

    def __post_init__(self):
        if self.row_bits not in (None, *range(8, 24)) or self.n_symbols < 1:
            raise ValueError("row_bits must be 8 to 23, and n_symbols positive")
        if not self.features or any(
            distance < 1 for feature in self.features for distance in feature
        ):
            raise ValueError("The model needs features, and they may only look back")

    def sized_for(self, n_tokens: int) -> "ModelSettings":
        """Return a copy with unset values derived from the number of training tokens.

        Allocates one weight row per feature per training decision, up to the `MAX_MODEL_VALUES`
        that can be sent to a task (128 MB). Beyond that, more features hash to the same row.
        Batch count and batch size both scale with the square root of the token count in millions.
        """
        n_rows = n_tokens * _DECISIONS_PER_TOKEN * len(self.features)
        row_bits = max(
            (min(n_rows, MAX_MODEL_VALUES // CLASS_SIZE) - 1).bit_length(), 8
        )
        n_batches = max(math.ceil(math.sqrt(n_tokens / 1e6)), _MIN_BATCHES)
        return replace(
            self,
            row_bits=self.row_bits or row_bits,
            n_batches=self.n_batches or n_batches,
        )


class LanguageModel:
    """A table of token ``counts`` and an array of ``weights``. Create with `train` or `load`."""

    def __init__(self, counts: DataFrame, settings: ModelSettings):
        spark = counts.sparkSession
        self.shortlist = Shortlist(counts, settings.max_listed, settings.n_symbols)
        settings = settings.sized_for(self.shortlist.n_tokens)
        self.counts, self.settings = counts, settings
        self.weights = np.zeros((1 << settings.row_bits, CLASS_SIZE), np.float32)
        softmax = HierarchicalSoftmax(
            self.shortlist.symbol_counts, settings.features, settings.row_bits
        )
        self._classes = store_value(spark, (self.shortlist, softmax))
        tail_df = self.shortlist.unlisted(counts).repartition("symbol")
        tail_df = tail_df.sortWithinPartitions("symbol", "token")
        self._paths = materialize(tail_df.mapInArrow(_paths, _PATH_SCHEMA))

    @classmethod
    def train(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> "LanguageModel":
        """Train a model on all rows of ``(doc_id, text)``.

        Null text is treated as empty, duplicate rows all count, and other columns are ignored. A
        model trained on no rows has only the unknown token and assigns every text probability one.
        """
        model = cls(materialize(count_tokens(docs)), settings)
        with scratch_scope():
            model._fit(docs)
        return model

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        spark = self.counts.sparkSession
        shards = self.weights.reshape(_SAVED_PARTS, -1)
        weights_table = pa.table(
            {"part": np.arange(len(shards)), "weights": to_list_array(shards)}
        )
        with files.drafted(spark, path) as staging_path:
            self.counts.write.parquet(f"{staging_path}/counts")
            spark.createDataFrame(weights_table).write.parquet(
                f"{staging_path}/weights"
            )
            settings_json = json.dumps(
                asdict(self.settings) | {"format": _FORMAT_VERSION}
            )
            files.write_small_file(
                spark, f"{staging_path}/{_SETTINGS_FILE}", settings_json
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        settings = json.loads(files.read_small_file(spark, f"{path}/{_SETTINGS_FILE}"))
        if settings.pop("format", None) != _FORMAT_VERSION:
            raise ValueError(
                f"The weights in {path} are hashed another way; train the model again"
            )
        model = cls(spark.read.parquet(f"{path}/counts"), ModelSettings(**settings))
        shards = (
            spark.read.parquet(f"{path}/weights").toArrow().sort_by("part")["weights"]
        )
        model.weights = (
            shards.combine_chunks().flatten().to_numpy().reshape(-1, CLASS_SIZE)
        )
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` per ``(doc_id, text)`` row.

        ``score`` is the log10 probability of the full text, including its end token. ``base_score``
        is the same under the unigram model, and ``n_known`` counts the tokens seen in training.

        Null or empty text is scored as just the end token. Null and duplicate IDs are preserved,
        with each row scored separately. Other columns are ignored. Empty input gives empty output.
        """
        stored_weights = store_matrix(docs.sparkSession, self.weights)
        score_fn = partial(_score_batches, self._classes, stored_weights)
        scored_df = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            score_fn, _SCORED_SCHEMA
        )
        scored_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )
        tail_df = scored_df.select("row", F.inline("unlisted"))
        score_tail_fn = partial(_score_tail_tokens, self._classes, stored_weights)
        tail_scores_df = (
            join_salted(tail_df, self._paths, "token", "left")
            .mapInArrow(score_tail_fn, "row bigint, count bigint, gain double")
            .groupBy("row")
            .agg(
                F.count("count").alias("n_found"),
                F.sum(F.log10(F.col("count") + SMOOTHING)).alias("log_found"),
                F.sum("gain").alias("unlisted_gain"),
            )
        )
        n_known = F.col("n_listed") + F.zeroifnull("n_found")
        base_score = (
            F.col("log_counts")
            + F.zeroifnull("log_found")
            + (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
            - F.col("n_tokens") * math.log10(self.shortlist.denominator)
        )
        return scored_df.join(tail_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            base_score.alias("base_score"),
            (base_score + F.col("gain") + F.zeroifnull("unlisted_gain")).alias("score"),
        )

    def _fit(self, docs: DataFrame) -> None:
        spark, settings = docs.sparkSession, self.settings
        batch_id = F.pmod(F.xxhash64("doc_id", "text"), settings.n_batches).alias(
            "batch"
        )
        encode_fn = partial(_encode_batches, self._classes)
        encoded_df = docs.select(batch_id, "text").mapInArrow(
            encode_fn, _ENCODED_SCHEMA
        )
        encoded_df = write_partitioned_table(
            encoded_df, scratch_path(spark, "symbols"), "batch"
        )
        tail_df = encoded_df.select("batch", F.inline("unlisted"))
        tail_df = join_salted(
            tail_df, self._paths, "token", "left", rows_per_key="count"
        )
        tail_df = tail_df.drop("token", "count")
        tail_df = write_partitioned_table(
            tail_df, scratch_path(spark, "unlisted"), "batch"
        )

        def get_num_partitions(n_tokens: int) -> int:
            # Each task emits a full gradient, so it needs enough tokens to amortize that cost.
            n_full_tasks = n_tokens // (settings.n_batches * _MIN_TOKENS_PER_TASK)
            return min(max(n_full_tasks, 1), 4 * spark.sparkContext.defaultParallelism)

        def select_batch(df: DataFrame, n_tokens: int, step: int) -> DataFrame:
            df = df.filter(F.col("batch") == step % settings.n_batches)
            return df.coalesce(get_num_partitions(n_tokens))

        optimizer_state = np.full_like(self.weights, settings.prior_uses / CLASS_SIZE)
        for step in range(settings.n_epochs * settings.n_batches):
            batch_df = select_batch(
                encoded_df.drop("unlisted"), self.shortlist.n_tokens, step
            ).unionByName(
                select_batch(tail_df, self.shortlist.n_unlisted, step),
                allowMissingColumns=True,
            )
            with scratch_scope():
                self._update(
                    batch_df.coalesce(get_num_partitions(self.shortlist.n_tokens)),
                    optimizer_state,
                )

    def _update(self, batch_df: DataFrame, optimizer_state: np.ndarray) -> None:
        max_weight = _MAX_LOGIT / len(self.settings.features)
        stored_weights = store_matrix(batch_df.sparkSession, self.weights)
        errors_df = batch_df.mapInArrow(
            partial(_compute_error_sums, self._classes, stored_weights), BLOCK_SCHEMA
        )
        for row_indices, error_sums in iter_row_sums(errors_df, CLASS_SIZE):
            gradient, usage_counts = get_gradient_and_counts(error_sums)
            # As in AdaGrad, a weight's step size decays as its usage and gradients accumulate.
            new_state = (
                optimizer_state.take(row_indices, axis=0)
                + usage_counts / CLASS_SIZE
                + np.abs(gradient) / 2
            )
            new_weights = (
                self.weights.take(row_indices, axis=0)
                + self.settings.learning_rate * gradient / new_state
            )
            put_rows(optimizer_state, row_indices, new_state)
            put_rows(
                self.weights, row_indices, new_weights.clip(-max_weight, max_weight)
            )


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["symbol"]):
        group_bounds = find_run_boundaries(batch["symbol"].to_numpy())
        positions, child_counts, offsets = build_group_paths(
            batch["count"].to_numpy() + SMOOTHING, group_bounds
        )
        batch = batch.append_column("place", pa.array(positions))
        yield batch.append_column(
            "sizes", build_binary_array(child_counts.ravel(), offsets * _ROW_BYTES)
        )


def _extract_tail_tokens(
    softmax: HierarchicalSoftmax,
    symbols: np.ndarray,
    offsets: np.ndarray,
    tokens: np.ndarray,
) -> pa.ListArray:
    """Return each text's tail tokens with their context hashes."""
    positions = np.flatnonzero(symbols == TAIL_SYMBOL)
    tail_offsets = np.searchsorted(positions, offsets)
    contexts = softmax.contexts(
        tokens, positions, positions - np.repeat(offsets[:-1], np.diff(tail_offsets))
    )
    byte_offsets = np.arange(len(positions) + 1) * len(contexts) * contexts.itemsize
    fields = [
        pa.array(tokens[positions]),
        build_binary_array(contexts.T.ravel(), byte_offsets),
    ]
    tail_tokens = pa.StructArray.from_arrays(fields, ["token", "contexts"])
    return pa.ListArray.from_arrays(tail_offsets.astype(np.int32), tail_tokens)


def _build_occurrences(batch: pa.RecordBatch, unknown_symbol: int) -> TokenOccurrences:
    """Convert tail tokens joined to their paths. Unmatched tokens map to the unknown token."""
    child_count_bytes, byte_offsets = get_string_buffers(batch["sizes"].fill_null(b""))
    return TokenOccurrences(
        get_string_buffers(batch["contexts"])[0]
        .view(np.uint64)
        .reshape(len(batch), -1)
        .T,
        batch["symbol"].fill_null(unknown_symbol).to_numpy(),
        batch["place"].fill_null(0).to_numpy(),
        child_count_bytes.view(np.float32).reshape(-1, CLASS_SIZE),
        byte_offsets // _ROW_BYTES,
    )


def _encode_batches(
    classes: StoredValueRef, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shortlist, softmax = classes.read()
    for batch in slice_by_text_bytes(batches):
        tokens = tokenize_batch(batch["text"])
        symbols = shortlist.look_up(tokens.distinct)[0][tokens.places]
        tail_tokens = _extract_tail_tokens(
            softmax, symbols, tokens.offsets, tokens.distinct[tokens.places]
        )
        tail_hashes = tail_tokens.values.field("token").to_numpy()
        yield pa.record_batch(
            {
                "batch": batch["batch"],
                "symbols": build_binary_array(
                    symbols, tokens.offsets * SYMBOL_DTYPE.itemsize
                ),
                "tokens": build_binary_array(
                    tail_hashes, tail_tokens.offsets.to_numpy() * tail_hashes.itemsize
                ),
                "unlisted": tail_tokens,
            }
        )


def _compute_error_sums(
    classes: StoredValueRef,
    stored_weights: StoredMatrixRef,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (shortlist, softmax), (weights, error_sums) = classes.read(), interleaved_zeros(
        *stored_weights.shape
    )
    stored_weights.read(into=weights)
    for batch in slice_by_avg_row_size(batches):
        if len(text_rows := batch.filter(batch["symbols"].is_valid())):
            symbol_bytes, offsets = get_string_buffers(text_rows["symbols"])
            symbols = symbol_bytes.view(SYMBOL_DTYPE)
            offsets = offsets // SYMBOL_DTYPE.itemsize
            tail_hashes = get_string_buffers(text_rows["tokens"])[0].view(np.int64)
            tokens = shortlist.tokens(symbols, tail_hashes)
            softmax.error_sums(weights, symbols, offsets, tokens, into=error_sums)
        if len(tail_rows := batch.filter(batch["symbols"].is_null())):
            occurrences = _build_occurrences(tail_rows, shortlist.unknown)
            softmax.occurrence_errors(weights, occurrences, into=error_sums)
    yield from encode_blocks(error_sums)


def _score_batches(
    classes: StoredValueRef,
    stored_weights: StoredMatrixRef,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (shortlist, softmax), weights = classes.read(), stored_weights.read()
    for batch in slice_by_text_bytes(batches):
        tokens = tokenize_batch(batch["text"])
        symbols, counts = shortlist.look_up(tokens.distinct)
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0)
        encoded_texts = (
            symbols[tokens.places],
            tokens.offsets,
            tokens.distinct[tokens.places],
        )
        tail_tokens = _extract_tail_tokens(softmax, *encoded_texts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_listed": np.diff(tokens.offsets - tail_tokens.offsets.to_numpy()),
                "log_counts": np.add.reduceat(
                    log_counts[tokens.places], tokens.offsets[:-1]
                ),
                "gain": softmax.gains(weights, *encoded_texts),
                "unlisted": tail_tokens,
            }
        )


def _score_tail_tokens(
    classes: StoredValueRef,
    stored_weights: StoredMatrixRef,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    (shortlist, softmax), weights = classes.read(), stored_weights.read()
    for batch in filter(len, batches):
        occurrences = _build_occurrences(batch, shortlist.unknown)
        gains = softmax.occurrence_gains(weights, occurrences)
        yield pa.record_batch(
            {"row": batch["row"], "count": batch["count"], "gain": gains}
        )
