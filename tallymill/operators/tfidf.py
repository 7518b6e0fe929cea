"""TF-IDF: a word's raw count in a document times ``log10(N / (df + 1))``.

Scores are neither rounded nor clamped: a word found in every document scores below zero. Spark
ML's IDF uses a different formula, so it is not used here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import inverse_document_frequency, ranking_score
from tallymill.operators.grouped import top_n_per_group_salted
from tallymill.operators.index import term_averages
from tallymill.operators.joins import join_skewed_lookup, join_lookup
from tallymill.operators.ordering import SEQUENCE_ID_COLUMN
from tallymill.operators.sizing import KeySample
from tallymill.operators.words import term_frequency
from tallymill.sources.scratch import materialize

_SALT_BUCKETS_PER_DOCUMENT = 8


def document_frequency(counts: DataFrame) -> DataFrame:
    """Return ``(term, df)`` from term frequencies: the number of documents containing each term."""
    return counts.groupBy("term").agg(F.count("*").alias("df"))


def with_idf(frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Add an ``idf`` column computed from the ``df`` column."""
    return frequencies.withColumn(
        "idf", inverse_document_frequency(F.col("df"), n_docs)
    )


def term_statistics(corpus: DataFrame, n_docs: int) -> DataFrame:
    """Return ``(term, total, df, avg_freq, n_docs, idf)`` for each term in the corpus."""
    averages = term_averages(term_frequency(corpus))
    return with_idf(averages.withColumn("n_docs", F.lit(n_docs).cast("bigint")), n_docs)


def score_counts(counts: DataFrame, n_docs: int) -> DataFrame:
    """Return ``(doc, term, tf, idf, tfidf)`` from materialized counts, keeping any sequence IDs."""
    # Most words occur in a single document. These all have the same IDF, so the lookup omits them.
    idf_lookup = materialize(
        with_idf(document_frequency(counts).filter(F.col("df") > 1), n_docs)
    )
    idf = F.coalesce("idf", inverse_document_frequency(F.lit(1), n_docs))
    sequence_cols = [SEQUENCE_ID_COLUMN] if SEQUENCE_ID_COLUMN in counts.columns else []
    return join_skewed_lookup(
        counts, idf_lookup, "term", rows_per_key="df", how="left"
    ).select(
        "doc",
        "term",
        "tf",
        idf.alias("idf"),
        (F.col("tf") * idf).alias("tfidf"),
        *sequence_cols
    )


def score_new_counts(
    counts: DataFrame, frequencies: DataFrame, n_docs: int, fits: bool | None = None
) -> DataFrame:
    """Add ``tfidf`` to materialized counts of new text, using existing corpus ``(term, df)``."""
    idf = inverse_document_frequency(F.zeroifnull("df"), n_docs)
    joined = join_lookup(counts, frequencies, "term", "left", fits=fits)
    return joined.select(*counts.columns, (F.col("tf") * idf).alias("tfidf"))


def tf_idf(
    corpus: DataFrame,
    n_docs: int,
    serials: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Return ``(doc, term, tf, idf, tfidf)`` for each word in each document, tokenizing only once.

    See `term_frequency` for ``serials`` and ``sample``.
    """
    counts = term_frequency(corpus, serials=serials, sample=sample)
    return score_counts(counts if serials else materialize(counts), n_docs)


def collection_tf_idf(corpus: DataFrame, listing: DataFrame, label: str) -> DataFrame:
    """Compute TF-IDF, treating all listed files with the same non-null label as one document."""
    labels = listing.filter(F.isnotnull(label)).select("doc", label)
    relabeled = join_lookup(corpus, labels, "doc").select(
        F.col(label).alias("doc"), "text"
    )
    return tf_idf(relabeled, labels.select(label).distinct().count()).withColumnRenamed(
        "doc", label
    )


def top_keywords(scores: DataFrame, n: int, by: str = "doc") -> DataFrame:
    """Return each document's top ``n`` words and their rank (``place``), ties in byte order."""
    # Each task sorts all its scores to find its top N. Salting splits a long document across tasks.
    salt = F.pmod(F.xxhash64("term"), _SALT_BUCKETS_PER_DOCUMENT)
    return top_n_per_group_salted(
        scores, by, [ranking_score("tfidf").desc(), "term"], n, salt
    )


def with_normalized_weights(scores: DataFrame) -> DataFrame:
    """Add ``weight``: ``tfidf`` L2-normalized per document, or 0 if the norm is zero."""
    norms = materialize(
        scores.groupBy("doc").agg(
            F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("length"),
            F.count("*").alias("n_terms"),
        )
    )
    weight = F.coalesce(F.try_divide("tfidf", "length"), F.lit(0.0))
    joined = join_skewed_lookup(scores, norms, "doc", rows_per_key="n_terms")
    return joined.select(*scores.columns, weight.alias("weight"))
