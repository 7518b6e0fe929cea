"""Queries that train models on document text."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import document_models
from tallymill.operators.joins import join_lookup
from tallymill.plans.inputs import corpus_and_size
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_corpus, load_listing

TRAIN_CUTOFF_DATE = date(2024, 10, 1)


def document_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the documents into twenty clusters by their TF-IDF vectors."""
    output = scratch_path(spark, "document_clusters")
    return document_models.write_document_clusters(
        *corpus_and_size(spark, sf_dir), output
    )


def document_cluster_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the documents and tag each with its cluster center's ten highest-weighted terms."""
    output = scratch_path(spark, "document_clusters")
    document_models.write_document_clusters(*corpus_and_size(spark, sf_dir), output)
    return document_models.read_cluster_tags(spark, output)


def latent_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each document onto the top five latent factors of the TF-IDF matrix."""
    output = scratch_path(spark, "latent_factors")
    corpus, n_docs = corpus_and_size(spark, sf_dir)
    singular_values, doc_vectors = document_models.write_latent_factors(
        corpus, n_docs, output
    )
    singular_values_col = F.lit(singular_values).cast("array<double>")
    return doc_vectors.select(
        "doc", F.posexplode("vector").alias("pos", "coordinate")
    ).select(
        "doc",
        (F.col("pos") + 1).alias("factor"),
        F.get(singular_values_col, "pos").alias("singular_value"),
        "coordinate",
    )


def topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit eight topics; return per-document topic distributions and each topic's top ten terms."""
    output = scratch_path(spark, "topics")
    top_terms, doc_topics = document_models.write_topics(
        load_corpus(spark, sf_dir), output
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    labels = top_terms.groupBy("topic").agg(
        F.array_join(sorted_terms, " ").alias("leading_words")
    )
    return join_lookup(doc_topics, labels, "topic", "left")


def genre_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on older labeled documents and predict genres for newer and unlabeled ones."""
    corpus = load_corpus(spark, sf_dir)
    listing = load_listing(spark, sf_dir)
    output = scratch_path(spark, "genres")
    return document_models.write_genre_predictions(
        corpus, listing, TRAIN_CUTOFF_DATE, output
    )
