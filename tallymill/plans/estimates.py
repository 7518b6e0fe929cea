"""Approximate queries that use fixed-size sketches with a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.fields import to_year_month
from tallymill.operators import sketches
from tallymill.operators.joins import join_lookup
from tallymill.operators.words import tokenize
from tallymill.plans import inputs
from tallymill.plans.results import cast_decimals_to_double
from tallymill.sources.parquet import write_table
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_corpus, load_listing, load_table


def approx_document_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each word's exact total count and approximate document frequency."""
    return sketches.approx_document_frequency(load_corpus(spark, sf_dir))


def approx_vocabulary_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write monthly vocabulary sketches and use them to estimate vocabulary growth."""
    months = load_listing(spark, sf_dir).select(
        "doc", to_year_month("modified_at").alias("file_month")
    )
    corpus_with_month = join_lookup(load_corpus(spark, sf_dir), months, "doc")
    monthly_sketches = sketches.vocabulary_sketches(corpus_with_month, "file_month")
    stored_sketches = write_table(
        monthly_sketches, scratch_path(spark, "vocabulary_sketches")
    )
    return sketches.vocabulary_growth(stored_sketches, "file_month")


def approx_frequent_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all occurrences, using fixed memory."""
    return sketches.frequent_words(load_corpus(spark, sf_dir))


def approx_word_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a count-min sketch of the word counts and estimate the count of each search term."""
    sketch = sketches.build_count_min_table(load_corpus(spark, sf_dir))
    stored_sketch = write_table(sketch, scratch_path(spark, "count_min"))
    requests = load_table(spark, sf_dir, "search_requests").withColumnRenamed(
        "request", "text"
    )
    return sketches.estimate_counts(
        stored_sketch, tokenize(requests, keep=()).distinct()
    )


def approx_balance_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of account balances in each nation."""
    customers = cast_decimals_to_double(inputs.customers(spark, sf_dir))
    balances = customers.withColumnRenamed("c_acctbal", "balance")
    return sketches.group_percentiles(
        balances, "c_nationkey", "balance", (25, 50, 75, 99)
    )
