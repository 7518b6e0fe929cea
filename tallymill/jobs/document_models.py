"""Jobs that train a model on a corpus and save it alongside its per-document results.

Clustering and factorization use only words that appear in at least ``min_percent`` of documents.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import ranking_score
from tallymill.models.classifier import TextClassifier, compute_accuracy
from tallymill.models.document_clusters import cluster_documents
from tallymill.models.document_matrix import build_tf_idf_matrix, word_weights
from tallymill.models.factors import OVERSAMPLING_DIRECTIONS, factorize
from tallymill.models.topics import fit_topics
from tallymill.operators.grouped import top_n_per_group
from tallymill.operators.joins import join_lookup
from tallymill.operators.words import corpus_size, documents
from tallymill.sources import files
from tallymill.sources.corpus import CorpusDirectory
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.parquet import write_table
from tallymill.sources.scratch import scratch_scope

N_TOP_TERMS = 10


def _get_top_terms(weights: DataFrame, group_col: str, score: Column) -> DataFrame:
    positive = weights.withColumn("score", score).filter(F.col("weight") > 0)
    top_terms = top_n_per_group(
        positive, group_col, [F.desc("score"), "term"], N_TOP_TERMS
    )
    return top_terms.select(group_col, "place", "term", "weight")


def write_document_clusters(
    corpus: DataFrame, n_docs: int, output: str, k: int = 20, min_percent: float = 1.0
) -> DataFrame:
    """Cluster documents by their TF-IDF vectors.

    Writes ``centers``, ``leading_words`` and ``members``. Returns ``members`` as
    ``(doc, cid, distance)``.
    """
    files.require_new_path(corpus.sparkSession, output)
    with scratch_scope():
        clusters = cluster_documents(
            build_tf_idf_matrix(corpus, n_docs, min_percent, k), k
        )
        centers = write_table(clusters.centers, f"{output}/centers")
        top_terms = _get_top_terms(centers, "cid", ranking_score("weight"))
        write_table(top_terms, f"{output}/leading_words")
        return write_table(clusters.members, f"{output}/members")


def read_cluster_tags(spark: SparkSession, path: str) -> DataFrame:
    """Join each document to its cluster's top terms: ``(doc, cid, place, term, weight)``."""
    members = spark.read.parquet(f"{path}/members").select("doc", "cid")
    return join_lookup(members, spark.read.parquet(f"{path}/leading_words"), "cid")


def run_document_clusters(
    spark: SparkSession,
    corpus_dir: str,
    output: str,
    k: int = 20,
    min_percent: float = 1.0,
) -> None:
    """Cluster the files in a directory by their TF-IDF vectors."""
    directory = CorpusDirectory(spark, corpus_dir)
    n_docs = corpus_size(directory.listing())
    write_document_clusters(directory.lines(), n_docs, output, k, min_percent)


def write_latent_factors(
    corpus: DataFrame,
    n_docs: int,
    output: str,
    n_factors: int = 5,
    min_percent: float = 1.0,
) -> tuple[list[float], DataFrame]:
    """Factorize the TF-IDF matrix.

    Writes ``singular_values``, ``word_weights`` and ``documents``. Returns the singular values and
    ``documents`` as ``(doc, vector)``.
    """
    spark = corpus.sparkSession
    files.require_new_path(spark, output)
    with scratch_scope():
        matrix = build_tf_idf_matrix(
            corpus, n_docs, min_percent, n_factors + OVERSAMPLING_DIRECTIONS
        )
        factors = factorize(matrix, n_factors)
        values = factors.singular_values.tolist()
        write_table(
            create_small_dataframe(
                spark, enumerate(values, start=1), "factor int, singular_value double"
            ),
            f"{output}/singular_values",
        )
        write_table(
            word_weights(factors.words, "factor", first=1), f"{output}/word_weights"
        )
        return values, write_table(factors.documents, f"{output}/documents")


def run_latent_factors(
    spark: SparkSession,
    corpus_dir: str,
    output: str,
    n_factors: int = 5,
    min_percent: float = 1.0,
) -> None:
    """Compute a dense, low-dimensional embedding for each file in a directory."""
    directory = CorpusDirectory(spark, corpus_dir)
    n_docs = corpus_size(directory.listing())
    write_latent_factors(directory.lines(), n_docs, output, n_factors, min_percent)


def write_topics(
    corpus: DataFrame, output: str, n_topics: int = 8, tolerance: float = 0.002
) -> tuple[DataFrame, DataFrame]:
    """Fit a topic model.

    Writes ``words``, ``leading_words`` and ``mixes``. Returns the last two as
    ``(topic, place, term, weight)`` and ``(doc, topic, share)``.

    The most frequent words have high weights in every topic, so top terms are ranked by their
    contribution to the topic's divergence from the mean topic.
    """
    files.require_new_path(corpus.sparkSession, output)
    weight = F.col("weight")
    mean = F.avg(weight).over(Window.partitionBy("term_id"))
    divergence = F.when(weight > mean, weight * F.log(weight / mean) - weight + mean)
    with scratch_scope():
        topics = fit_topics(corpus, n_topics, tolerance)
        words = write_table(topics.words, f"{output}/words")
        top_terms = write_table(
            _get_top_terms(words, "topic", divergence), f"{output}/leading_words"
        )
        return top_terms, write_table(topics.mixes, f"{output}/mixes")


def run_topics(
    spark: SparkSession,
    corpus_dir: str,
    output: str,
    n_topics: int = 8,
    tolerance: float = 0.002,
) -> None:
    """Fit a topic model on the files in a directory."""
    write_topics(
        CorpusDirectory(spark, corpus_dir).lines(), output, n_topics, tolerance
    )


def write_genre_predictions(
    corpus: DataFrame, listing: DataFrame, train_before: date, output: str
) -> DataFrame:
    """Train on labelled documents modified before ``train_before`` and predict genres for the rest.

    Writes ``model``, ``predictions`` and ``accuracy``, which is measured on the held-out newer
    labelled documents. Returns the predictions as ``(doc, genre, predicted)``.
    """
    spark = corpus.sparkSession
    files.require_new_path(spark, output)
    is_train = F.isnotnull("genre") & (F.to_date("modified_at") < train_before)
    train_docs = (
        documents(listing).filter(is_train).select("doc", F.col("genre").alias("label"))
    )
    inference_docs = documents(listing).filter(~is_train).select("doc", "genre")
    with scratch_scope():
        TextClassifier.train(corpus, train_docs).save(f"{output}/model")
        model = TextClassifier.load(spark, f"{output}/model")
        predictions = write_table(
            model.predict(corpus, inference_docs), f"{output}/predictions"
        )
    write_table(compute_accuracy(predictions, "genre"), f"{output}/accuracy")
    return predictions
