"""Indexes and score matrices stored as Parquet, for other jobs to query."""

from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import average_frequency
from tallymill.functions.text import line_terms
from tallymill.operators import tfidf
from tallymill.operators.grouped import collect_in_chunk_order, collect_sorted_chunks
from tallymill.operators.index import build_postings
from tallymill.operators.joins import join_skewed_lookup, join_lookup
from tallymill.operators.ordering import number_rows
from tallymill.operators.sizing import RANGE_COLUMN, KeySample, repartition_if_large
from tallymill.operators.words import corpus_size, term_frequency
from tallymill.sources import files
from tallymill.sources.corpus import CorpusDirectory
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.parquet import (
    write_partitioned_table,
    write_sorted_table,
    write_table,
)
from tallymill.sources.scratch import materialize

# A term lookup reads only the files covering its range, and a frequent term can span many files.
POSTING_SORT_COLUMNS = ("term", "doc")


class CorpusStatistics(NamedTuple):
    """Statistics needed to score new text: ``frequencies (term, df)`` and the document count."""

    frequencies: DataFrame
    n_docs: int


def write_corpus_statistics(corpus: DataFrame, n_docs: int, output: str) -> None:
    """Write each term's document frequency and the total document count."""
    spark = corpus.sparkSession
    files.require_new_path(spark, output)
    write_table(
        tfidf.document_frequency(term_frequency(corpus)), f"{output}/frequencies"
    )
    write_table(
        create_small_dataframe(spark, [[n_docs]], "n_docs bigint"), f"{output}/size"
    )


def run_corpus_statistics(spark: SparkSession, corpus_dir: str, output: str) -> None:
    """Write a directory's corpus statistics, which the keywords stream uses for scoring."""
    directory = CorpusDirectory(spark, corpus_dir)
    write_corpus_statistics(directory.lines(), corpus_size(directory.listing()), output)


def read_corpus_statistics(spark: SparkSession, path: str) -> CorpusStatistics:
    """Read the statistics written by `write_corpus_statistics`."""
    size_df = spark.read.schema("n_docs bigint").parquet(f"{path}/size")
    frequencies = spark.read.schema("term string, df bigint").parquet(
        f"{path}/frequencies"
    )
    return CorpusStatistics(frequencies, size_df.first().n_docs)


def write_search_index(corpus: DataFrame, output: str) -> DataFrame:
    """Write the postings ``(term, doc, tf)`` of all non-empty terms for boolean search."""
    return write_sorted_table(
        build_postings(corpus, keep_empty=False), output, POSTING_SORT_COLUMNS
    )


def write_score_index(corpus: DataFrame, n_docs: int, output: str) -> DataFrame:
    """Write ``(term, doc, tfidf)`` for ranked search."""
    sample = KeySample(*POSTING_SORT_COLUMNS)
    scores = tfidf.tf_idf(corpus, n_docs, sample=sample).select("term", "doc", "tfidf")
    partitioned_df = repartition_if_large(
        scores, *POSTING_SORT_COLUMNS, sample=sample
    ).drop(RANGE_COLUMN)
    return write_sorted_table(
        partitioned_df, output, POSTING_SORT_COLUMNS, in_ranges=True
    )


def write_index_segments(
    corpus: DataFrame, listing: DataFrame, segment_expr: Column, output: str
) -> DataFrame:
    """Write one index segment per value of ``segment_expr``, evaluated on the file listing.

    Each ``<output>/segment=<value>`` partition is a complete index of its own documents.
    """
    segments = listing.select("doc", segment_expr.alias("segment"))
    postings = term_frequency(
        join_lookup(corpus, segments, "doc"), line_terms, ["doc", "segment"]
    )
    return write_partitioned_table(postings, output, "segment")


def merge_index_segments(segments: DataFrame, output: str) -> DataFrame:
    """Merge ``(term, doc, tf, segment)`` segments over disjoint document sets into one index.

    Writes ``<output>/postings`` and ``<output>/terms``, and returns the latter:
    ``(term, total, df, avg_freq, n_segments)``.
    """
    files.require_new_path(segments.sparkSession, output)
    write_sorted_table(
        segments.select("term", "doc", "tf"), f"{output}/postings", POSTING_SORT_COLUMNS
    )
    term_stats = segments.groupBy("term").agg(
        F.sum("tf").alias("total"),
        F.count("*").alias("df"),
        average_frequency(F.sum("tf"), F.count("*")).alias("avg_freq"),
        F.count_distinct("segment").cast("int").alias("n_segments"),
    )
    return write_table(term_stats, f"{output}/terms")


def run_index_segment(
    spark: SparkSession, corpus_dir: str, segments_dir: str, name: str
) -> None:
    """Index a directory as a new segment, to be merged with the others later."""
    segment_path = f"{segments_dir}/segment={quote(name, safe='')}"
    files.require_new_path(spark, segment_path)
    write_table(
        build_postings(CorpusDirectory(spark, corpus_dir).lines()), segment_path
    )


def run_merge_segments(spark: SparkSession, segments_dir: str, output: str) -> None:
    """Merge segments over disjoint file sets into one index without rereading the source text."""
    schema = "term string, doc string, tf bigint, segment string"
    merge_index_segments(spark.read.schema(schema).parquet(segments_dir), output)


def write_tf_idf_vectors(corpus: DataFrame, n_docs: int, output: str) -> DataFrame:
    """Write L2-normalized TF-IDF vectors over the full vocabulary, with term IDs in byte order.

    ``<output>/vocabulary`` contains ``(term_id, term, df, idf)`` and ``<output>/vectors`` contains
    one sparse vector ``(doc, indices, values)`` per document. Returns the same matrix as
    ``(doc, term_id, term, weight)`` rows.
    """
    files.require_new_path(corpus.sparkSession, output)
    term_counts = materialize(term_frequency(corpus))
    indexed_terms = number_rows(
        tfidf.document_frequency(term_counts), ["term"], "term_id", first=0
    )
    vocabulary = write_table(
        tfidf.with_idf(indexed_terms.select("term_id", "term", "df"), n_docs),
        f"{output}/vocabulary",
    )
    scores = materialize(
        join_skewed_lookup(term_counts, vocabulary, "term", rows_per_key="df").select(
            "doc", "term_id", "term", (F.col("tf") * F.col("idf")).alias("tfidf")
        )
    )
    weights = materialize(tfidf.with_normalized_weights(scores).drop("tfidf"))
    vectors = (
        collect_sorted_chunks(
            weights,
            "doc",
            ["term_id"],
            indices=F.col("term_id"),
            values=F.col("weight"),
        )
        .groupBy("doc")
        .agg(
            *(
                F.flatten(collect_in_chunk_order(name)).alias(name)
                for name in ("indices", "values")
            )
        )
    )
    write_table(vectors, f"{output}/vectors")
    return weights
