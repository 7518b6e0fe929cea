"""Parsed inputs shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.clustering import read_centers
from tallymill.models.kmeans import Centers
from tallymill.operators.ordering import range_bucket
from tallymill.operators.words import corpus_size
from tallymill.sources import exports
from tallymill.sources.tables import load_corpus, load_listing, load_table


def corpus_and_size(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, int]:
    """Return the corpus and its document count, taken from the listing."""
    return load_corpus(spark, sf_dir), corpus_size(load_listing(spark, sf_dir))


def customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid records from the customer export."""
    return exports.read_customers(spark, load_table(spark, sf_dir, "customer_tbl"))


def orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid records from the orders export."""
    return exports.read_orders(spark, load_table(spark, sf_dir, "orders_tbl"))


def points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the valid points as ``(line_id, id, vector)``."""
    return exports.read_vectors(spark, load_table(spark, sf_dir, "point_lines")).drop(
        "landed_at"
    )


def initial_centers(spark: SparkSession, sf_dir: str) -> Centers:
    """Read the initial cluster centers."""
    return read_centers(spark, load_table(spark, sf_dir, "center_lines"))


def split_into_loads(
    spark: SparkSession, sf_dir: str, table: str, n_loads: int = 2
) -> list[DataFrame]:
    """Split a full export into consecutive incremental loads by line number."""
    lines = load_table(spark, sf_dir, table)
    load_number = range_bucket(lines, "line_id", n_loads)
    return [lines.filter(load_number == i) for i in range(n_loads)]
