"""Search jobs for a directory of text files: build the indexes once, then query them repeatedly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.indexes import write_score_index, write_search_index
from tallymill.operators.search import search_boolean, search_ranked
from tallymill.operators.similarity import related_documents
from tallymill.operators.spelling import suggest_terms
from tallymill.operators.tfidf import tf_idf
from tallymill.operators.words import corpus_size
from tallymill.sources import files
from tallymill.sources.corpus import CorpusDirectory
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.parquet import write_table
from tallymill.sources.scratch import scratch_scope
from tallymill.sources.tables import SCHEMAS


def run_search_index(spark: SparkSession, corpus_dir: str, output: str) -> None:
    """Write the postings and TF-IDF scores used to search a directory."""
    files.require_new_path(spark, output)
    directory = CorpusDirectory(spark, corpus_dir)
    with scratch_scope():
        write_search_index(directory.lines(), f"{output}/postings")
        write_score_index(
            directory.lines(), corpus_size(directory.listing()), f"{output}/scores"
        )


def run_search(
    spark: SparkSession, index_dir: str, request: str, ranked: bool = False
) -> DataFrame:
    """Search a stored index for files that match a query.

    A file must contain every query term, except those prefixed with '-', which must be absent.
    Ranked search instead returns the top ten files by summed TF-IDF.
    """
    requests = create_small_dataframe(spark, [(1, request)], SCHEMAS["search_requests"])
    if ranked:
        results = search_ranked(spark.read.parquet(f"{index_dir}/scores"), requests)
        return results.drop("request_id").orderBy("place")
    results = search_boolean(spark.read.parquet(f"{index_dir}/postings"), requests)
    return results.drop("request_id").orderBy(F.desc("hits"), "doc")


def run_suggest(
    spark: SparkSession, index_dir: str, request: str, limit: int = 5
) -> DataFrame:
    """Return spelling suggestions from a stored index for the terms in a query."""
    requests = create_small_dataframe(spark, [(1, request)], SCHEMAS["search_requests"])
    postings = spark.read.parquet(f"{index_dir}/postings")
    return suggest_terms(postings, requests, limit).orderBy("term", "place")


def run_related_documents(
    spark: SparkSession,
    corpus_dir: str,
    output: str,
    n_keywords: int = 20,
    n_related: int = 5,
) -> None:
    """Write the most closely related files for each file in a directory, by keyword similarity."""
    files.require_new_path(spark, output)
    directory = CorpusDirectory(spark, corpus_dir)
    with scratch_scope():
        scores = tf_idf(directory.lines(), corpus_size(directory.listing()))
        write_table(related_documents(scores, n_keywords, n_related), output)
