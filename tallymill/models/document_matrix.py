"""Sparse document-term matrices, for models with one parameter per column and component.

Every task gets a copy of the model, so the column count is capped, but the vocabulary size is not.
If the vocabulary fits, each term has a dedicated column. Otherwise the matrix is hashed
(``is_folded``): the most frequent terms keep dedicated columns, and the rest are hashed into the
remaining half (Weinberger et al., "Feature hashing for large scale multitask learning", 2009). No
term is dropped. A model is then fitted to the hashed rows, and its per-term and per-document
results are computed by joining with the exact, unhashed cells.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import inverse_document_frequency
from tallymill.models import passes
from tallymill.models.blocks import to_list_array
from tallymill.operators.joins import join_skewed_lookup, join_lookup
from tallymill.operators.ordering import number_rows
from tallymill.operators.sizing import repartition_if_large
from tallymill.operators.tfidf import document_frequency, with_normalized_weights
from tallymill.operators.words import term_frequency
from tallymill.sources.scratch import materialize

MAX_COLUMNS = 2**18


@dataclass(frozen=True)
class DocumentMatrix:
    """A sparse document-term matrix with ``width`` columns.

    Holds materialized ``rows (doc, vector)`` and a ``vocabulary (term_id, term, column)``. A hashed
    matrix also keeps its unhashed ``cells (doc, term_id, weight)``.
    """

    rows: DataFrame
    vocabulary: DataFrame
    width: int
    cells: DataFrame | None = None

    @property
    def is_folded(self) -> bool:
        """Whether some terms are hashed into shared columns."""
        return self.cells is not None

    @property
    def n_own(self) -> int:
        """The number of terms with a dedicated column, whose index is the term's ``term_id``."""
        return self.width // 2 if self.is_folded else self.width

    def shared_part(self) -> "DocumentMatrix":
        """Return a copy of a hashed matrix with ``cells`` filtered to terms in shared columns."""
        return replace(self, cells=self.cells.filter(F.col("term_id") >= self.n_own))

    def word_vectors(self, model: np.ndarray) -> DataFrame:
        """Return ``(term_id, term, vector)``, mapping each term to its column of ``model``."""
        columns = pa.table(
            {"column": np.arange(self.width), "vector": to_list_array(model.T)}
        )
        columns = self.rows.sparkSession.createDataFrame(columns)
        return self.vocabulary.join(columns, "column").drop("column")

    def sum_by_word(self, doc_vectors: DataFrame, length: int) -> DataFrame:
        """Multiply the transposed unhashed matrix by materialized ``(doc, vector)`` rows.

        Returns ``(term_id, vector)``.
        """
        return self._product(doc_vectors, "doc", "term_id", length)

    def sum_by_document(self, term_vectors: DataFrame, length: int) -> DataFrame:
        """Multiply the unhashed matrix by materialized ``(term_id, vector)`` rows.

        Returns ``(doc, vector)``.
        """
        return self._product(term_vectors, "term_id", "doc", length)

    def _product(
        self, vectors: DataFrame, join_key: str, group_key: str, length: int
    ) -> DataFrame:
        sums = [F.sum(F.col("weight") * F.col("vector")[i]) for i in range(length)]
        joined = join_lookup(self.cells, vectors, join_key)
        return materialize(joined.groupBy(group_key).agg(F.array(sums).alias("vector")))


def word_weights(word_vectors: DataFrame, name: str, first: int = 0) -> DataFrame:
    """Explode ``(term_id, term, vector)`` to ``(name, term_id, term, weight)``, dropping zeros."""
    return (
        word_vectors.select(
            "term_id", "term", F.posexplode("vector").alias("pos", "weight")
        )
        .filter(F.col("weight") != 0)
        .select((F.col("pos") + first).alias(name), "term_id", "term", "weight")
    )


def build_count_matrix(corpus: DataFrame, n_components: int = 1) -> DocumentMatrix:
    """Build a count matrix over all terms, sized for a model with ``n_components`` components."""
    return _build_matrix(
        corpus, n_components, min_df=0, weight=F.col("tf"), geometric=False
    )


def build_tf_idf_matrix(
    corpus: DataFrame, n_docs: int, min_df_percent: float = 1, n_components: int = 1
) -> DocumentMatrix:
    """Build L2-normalized TF-IDF vectors from terms in at least ``min_df_percent`` of documents.

    Documents with a zero vector are dropped.
    """
    weight = F.col("tf") * inverse_document_frequency(F.col("df"), n_docs)
    return _build_matrix(
        corpus, n_components, n_docs * min_df_percent / 100, weight, geometric=True
    )


def _build_matrix(
    corpus: DataFrame, n_components: int, min_df: float, weight: Column, geometric: bool
) -> DocumentMatrix:
    """Build a document-term matrix, using feature hashing if the vocabulary does not fit.

    With ``geometric``, rows are L2-normalized and hashing uses random signs to preserve angles.
    """
    term_counts = materialize(term_frequency(corpus))
    frequent_terms = document_frequency(term_counts).filter(F.col("df") >= min_df)
    indexed_terms = materialize(
        number_rows(frequent_terms, [F.desc("df"), "term"], "term_id", first=0)
    )
    vocab_size = indexed_terms.count()
    width = min(vocab_size, MAX_COLUMNS, passes.MAX_MODEL_VALUES // n_components)
    cells = (
        join_skewed_lookup(term_counts, indexed_terms, "term", rows_per_key="df")
        .select("doc", "term_id", weight.cast("double").alias("weight"))
        .filter(F.col("weight") != 0)
    )
    if width == vocab_size:
        rows = _rows(
            cells.withColumnRenamed("term_id", "column"), unit_length=geometric
        )
        vocabulary = indexed_terms.select(
            "term_id", "term", F.col("term_id").alias("column")
        )
        return DocumentMatrix(rows, vocabulary, width)

    if geometric:
        cells = with_normalized_weights(
            cells.withColumnRenamed("weight", "tfidf")
        ).drop("tfidf")
    cells = materialize(cells)
    n_dedicated = width // 2
    term_hash = F.xxhash64("term_id")
    is_hashed = F.col("term_id") >= n_dedicated
    column = F.when(
        is_hashed, n_dedicated + F.pmod(term_hash, width - n_dedicated)
    ).otherwise(F.col("term_id"))
    sign = F.when(is_hashed & (term_hash < 0) & F.lit(geometric), -1).otherwise(1)
    hashed_cells = (
        repartition_if_large(
            cells.filter(is_hashed).withColumn("column", column), "doc", "column"
        )
        .groupBy("doc", "column")
        .agg(F.sum(sign * F.col("weight")).alias("weight"))
    )
    combined_cells = (
        cells.filter(~is_hashed)
        .withColumnRenamed("term_id", "column")
        .unionByName(hashed_cells)
    )
    vocabulary = indexed_terms.select("term_id", "term", column.alias("column"))
    return DocumentMatrix(
        _rows(combined_cells, unit_length=False), vocabulary, width, cells
    )


def _rows(cells: DataFrame, unit_length: bool) -> DataFrame:
    entries = cells.select("doc", F.col("column").cast("int"), "weight").repartition(
        "doc"
    )
    vector = F.struct(
        F.array("column").alias("indices"), F.array("weight").alias("values")
    )
    schema = entries.select("doc", vector.alias("vector")).schema.toNullable()
    return materialize(
        repartition_if_large(entries, "doc").mapInArrow(
            partial(_assemble_vectors, unit_length), schema
        )
    )


def _assemble_vectors(
    unit_length: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one sparse vector with sorted indices for each document in a size-bounded partition."""
    non_empty_batches = list(filter(len, batches))
    if not non_empty_batches:
        return
    cells = pa.concat_batches(non_empty_batches)
    docs = cells["doc"].dictionary_encode(null_encoding="encode")
    doc_indices, columns = (
        docs.indices.to_numpy().astype(np.int64),
        cells["column"].to_numpy(),
    )
    order = np.argsort(doc_indices << 32 | columns)
    doc_indices, columns, values = (
        doc_indices[order],
        columns[order],
        cells["weight"].to_numpy()[order],
    )
    if unit_length:
        values /= np.sqrt(np.bincount(doc_indices, values * values))[doc_indices]
    offsets = np.append(0, np.cumsum(np.bincount(doc_indices))).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, array) for array in (columns, values)
    ]
    vectors = pa.StructArray.from_arrays(list_arrays, ["indices", "values"])
    yield pa.record_batch({"doc": docs.dictionary, "vector": vectors})
