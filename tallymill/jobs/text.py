"""Corpus jobs with sorted text output: word count, inverted index, frequency sort and TF-IDF."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.grouped import collect_adjacent_chunks
from tallymill.operators.index import build_postings
from tallymill.operators.ordering import SEQUENCE_ID_COLUMN
from tallymill.operators.sizing import KeySample, repartition_if_large
from tallymill.operators.tfidf import tf_idf
from tallymill.operators.words import corpus_size, word_count
from tallymill.sources import files
from tallymill.sources.corpus import CorpusDirectory
from tallymill.sources.index_text import read_index_averages, write_index_text
from tallymill.sources.scratch import scratch_scope
from tallymill.sources.text import TAB, write_sorted_lines, write_sorted_text


def write_word_count(corpus: DataFrame, output: str) -> None:
    """Write ``term TAB n`` lines, sorted by term in byte order."""
    write_sorted_text(word_count(corpus), output, ["term", "n"], order=["term"])


def run_word_count(spark: SparkSession, corpus_dir: str, output: str) -> None:
    """Count the words in a directory of text files."""
    write_word_count(CorpusDirectory(spark, corpus_dir).lines(), output)


def write_inverted_index(corpus: DataFrame, output: str) -> None:
    """Write one ``term TAB average,doc:count;...`` line per term, sorted by term in byte order."""
    sample = KeySample("term")
    write_index_text(
        build_postings(corpus, serials=True, sample=sample), output, sample
    )


def run_inverted_index(spark: SparkSession, corpus_dir: str, output: str) -> None:
    """Build the inverted index of a directory of text files."""
    write_inverted_index(CorpusDirectory(spark, corpus_dir).lines(), output)


def run_frequency_sort(
    spark: SparkSession,
    index_dir: str,
    output: str,
    descending: bool = False,
    unmarked: bool = False,
) -> None:
    """Sort the terms of a saved index by average frequency, ascending by default.

    Writes ``term TAB avg_freq`` lines, breaking ties by term in byte order. An index without a
    ``_SUCCESS`` marker is treated as incomplete unless ``unmarked`` is set.
    """
    files.require_new_path(spark, output)
    averages = read_index_averages(spark, index_dir, unmarked)
    sort_key = F.desc("avg_freq") if descending else F.asc("avg_freq")
    write_sorted_text(averages, output, ["term", "avg_freq"], order=[sort_key, "term"])


def write_tf_idf(
    corpus: DataFrame, n_docs: int, output: str, legacy: bool = False
) -> DataFrame:
    """Write ``doc, term, tfidf`` lines sorted by term and doc; return the scores with ``line``.

    The legacy format is ``doc, term, tf-idf`` with a trailing tab. The hyphen is a literal
    separator, and the consumer must multiply the two factors.
    """
    files.require_new_path(corpus.sparkSession, output)
    score = F.concat("tf", F.lit("-"), "idf", F.lit(TAB)) if legacy else F.col("tfidf")
    line = F.concat_ws(", ", "doc", "term", score.cast("string"))
    sample = KeySample("term", "doc")
    scores = tf_idf(corpus, n_docs, serials=True, sample=sample)
    # Combine adjacent lines into one row before sorting to greatly reduce shuffle size.
    chunks = collect_adjacent_chunks(scores, "term", "doc", lines=line)
    chunks = chunks.withColumn("lines", F.concat_ws("\n", "lines"))
    sort_columns = ["term", "piece"]
    partitioned_df = repartition_if_large(chunks, *sort_columns, sample=sample)
    write_sorted_lines(
        partitioned_df, output, F.col("lines"), sort_columns, in_ranges=True
    )
    return scores.drop(SEQUENCE_ID_COLUMN).withColumn("line", line)


def run_tf_idf(
    spark: SparkSession, corpus_dir: str, output: str, legacy: bool = False
) -> None:
    """Compute TF-IDF for every word of every file in a directory.

    Empty files count as documents. Legacy mode counts every directory entry, including hidden ones.
    """
    directory = CorpusDirectory(spark, corpus_dir)
    n_docs = directory.entries.count() if legacy else corpus_size(directory.listing())
    with scratch_scope():
        write_tf_idf(directory.lines(), n_docs, output, legacy)
