"""Test clustering, latent factor, topic and genre models using invariants or held-out accuracy."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import groupby
from operator import attrgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.cli import main
from tallymill.jobs import document_models as jobs
from tallymill.models import document_matrix, passes
from tallymill.models.classifier import TextClassifier
from tallymill.models.document_clusters import cluster_documents
from tallymill.models.document_matrix import build_tf_idf_matrix
from tallymill.models.factors import factorize
from tallymill.models.topics import PSEUDO_COUNT, STEPS_PER_DOCUMENT
from tallymill.plans import document_models, inputs
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.tables import load_corpus, load_listing
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_corpus_df,
    collect_sorted_rows,
    get_shared_tables_dir,
    write_files,
)


def test_documents_are_assigned_to_nearest_centroid(spark, any_tables):
    doc_names, matrix = brute_force.tf_idf_matrix(any_tables)
    rows = sorted(document_models.document_clusters(spark, any_tables).collect())
    assert [row.doc for row in rows] == doc_names

    cluster_ids, labels = np.unique([row.cid for row in rows], return_inverse=True)
    centroids = np.array(
        [matrix[labels == k].mean(axis=0) for k in range(len(cluster_ids))]
    )
    distances = np.sqrt(brute_force.squared_distances(matrix, centroids))
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert 10 <= len(cluster_ids) and set(cluster_ids) <= set(range(20))
    assert np.bincount(labels).max() <= 0.8 * len(rows)


def test_no_cluster_dominates_across_seeds(spark):
    matrix = build_tf_idf_matrix(
        *inputs.corpus_and_size(spark, get_shared_tables_dir("sf0.01"))
    )
    for seed in range(3):
        sizes = Counter(
            row.cid for row in cluster_documents(matrix, seed=seed).members.collect()
        )
        assert max(sizes.values()) <= sizes.total() / 3


def test_cluster_top_terms_have_highest_centroid_weights(
    spark, awkward_tables, tmp_path
):
    corpus_df, n_docs = inputs.corpus_and_size(spark, awkward_tables)
    jobs.write_document_clusters(corpus_df, n_docs, f"{tmp_path}/o", k=3)
    centroids = spark.read.parquet(f"{tmp_path}/o/centers").collect()
    top_terms = (
        spark.read.parquet(f"{tmp_path}/o/leading_words").orderBy("place").collect()
    )
    for cid in range(3):
        top_weights = sorted(
            (row.weight for row in centroids if row.cid == cid), reverse=True
        )[:10]
        assert [row.weight for row in top_terms if row.cid == cid] == pytest.approx(
            top_weights
        )


def test_factors_match_dense_svd(spark, any_tables):
    doc_names, matrix = brute_force.tf_idf_matrix(any_tables)
    rows = sorted(document_models.latent_factors(spark, any_tables).collect())
    assert [(row.doc, row.factor) for row in rows] == [
        (n, f) for n in doc_names for f in range(1, 6)
    ]

    singular_values = np.array([row.singular_value for row in rows[:5]])
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:5], rel=0.003
    )
    left_vectors = (
        np.array([row.coordinate for row in rows]).reshape(-1, 5) / singular_values
    )
    assert left_vectors.T @ left_vectors == pytest.approx(np.eye(5), abs=1e-8)
    residuals = matrix @ (matrix.T @ left_vectors) / singular_values**2 - left_vectors
    assert np.linalg.norm(residuals, axis=0).max() < 0.01


@pytest.mark.parametrize("n_words", [1, 40])
def test_factor_count_does_not_exceed_matrix_rank(spark, n_words):
    texts = {
        f"{k}{n}": " ".join(f"{k}{w}" for w in range(n_words))
        for n, k in enumerate("aaaab")
    }
    factors = factorize(build_tf_idf_matrix(create_corpus_df(spark, texts), n_docs=10))
    assert factors.singular_values == pytest.approx([2, 1])


def test_every_document_is_tagged_with_its_cluster_top_terms(spark, awkward_tables):
    doc_names, matrix = brute_force.tf_idf_matrix(awkward_tables)
    rows = sorted(
        document_models.document_cluster_words(spark, awkward_tables).collect()
    )
    clusters = {row.doc: row.cid for row in rows}
    assert set(clusters) == set(doc_names)
    for doc, doc_rows in groupby(rows, attrgetter("doc")):
        centroid = matrix[[clusters[name] == clusters[doc] for name in doc_names]].mean(
            axis=0
        )
        top_weights = sorted(centroid[centroid > 0], reverse=True)[:10]
        ranks, weights = zip(*((row.place, row.weight) for row in doc_rows))
        assert ranks == tuple(range(1, len(top_weights) + 1))
        assert weights == pytest.approx(top_weights, abs=1e-6)


def test_clusters_and_factors_when_vocabulary_exceeds_column_limit(spark, monkeypatch):
    tables_dir = get_shared_tables_dir("sf0.01")
    doc_names, exact_matrix = brute_force.tf_idf_matrix(tables_dir)
    monkeypatch.setattr(passes, "MAX_MODEL_VALUES", exact_matrix.shape[1] // 3)
    matrix = build_tf_idf_matrix(*inputs.corpus_and_size(spark, tables_dir))
    assert matrix.is_folded

    clusters = cluster_documents(matrix, k=6)
    members = sorted(clusters.members.collect())
    cluster_ids, labels = np.unique([row.cid for row in members], return_inverse=True)
    centroids = np.array(
        [exact_matrix[labels == k].mean(axis=0) for k in range(len(cluster_ids))]
    )
    distances = np.sqrt(brute_force.squared_distances(exact_matrix, centroids))
    assert [row.distance for row in members] == pytest.approx(
        distances[range(len(doc_names)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert clusters.centers.count() == np.count_nonzero(centroids)

    factors = factorize(matrix)
    singular_values = factors.singular_values
    assert singular_values == pytest.approx(
        np.linalg.svd(exact_matrix, compute_uv=False)[:5], rel=0.01
    )
    for df, scale in ((factors.documents, singular_values), (factors.words, 1)):
        vectors = np.array([row.vector for row in df.collect()]) / scale
        assert vectors.T @ vectors == pytest.approx(np.eye(5), abs=1e-8)


@pytest.mark.parametrize("max_columns", [document_matrix.MAX_COLUMNS, 56])
def test_topics_recover_common_and_rare_synthetic_themes(
    spark, tmp_path, monkeypatch, max_columns
):
    monkeypatch.setattr(document_matrix, "MAX_COLUMNS", max_columns)
    # Each synthetic document samples one theme's vocabulary. Theme d covers under 1% of documents.
    rng = random.Random(0)
    doc_counts = {"a": 110, "b": 110, "c": 110, "d": 3}
    texts = {
        f"{theme}{n}": "the "
        + " ".join(f"{theme}{rng.randrange(15)}" for _ in range(4400 // n_docs))
        for theme, n_docs in doc_counts.items()
        for n in range(n_docs)
    }
    corpus_df = create_corpus_df(spark, texts | {"lone": "unheard-of"})
    top_terms_df, mixtures_df = jobs.write_topics(
        corpus_df, f"{tmp_path}/out", n_topics=4
    )

    themes = set(
        collect_sorted_rows(top_terms_df.select("topic", F.left("term", F.lit(1))))
    )
    assert sorted(theme for _, theme in themes) == list(doc_counts)
    dominant = collect_sorted_rows(
        mixtures_df.where("share > 0.9").select("topic", F.left("doc", F.lit(1)))
    )
    assert Counter(dominant) == {
        (topic, theme): doc_counts[theme] for topic, theme in themes
    }
    assert mixtures_df.where("doc = 'lone' AND share != 0.25").count() == 4
    terms_by_topic = spark.read.parquet(f"{tmp_path}/out/words").groupBy("topic")
    assert_same_rows(
        terms_by_topic.agg(F.count("*"), F.sum("weight")),
        [(n, 62, 1.0) for n in range(4)],
    )


def test_topic_mixtures_use_per_term_weights_when_columns_collide(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(document_matrix, "MAX_COLUMNS", 6)
    # Synthetic documents from two themes, whose rare terms collide in three columns.
    texts = {f"{t}{n}": f"{t} " * 20 + f"{t}{n} " * 3 for t in "ab" for n in range(20)}
    texts |= {f"rare {t}": " ".join(f"{t}{n}" for n in range(20)) for t in "ab"}
    _, mixtures_df = jobs.write_topics(
        create_corpus_df(spark, texts), f"{tmp_path}/out", n_topics=2
    )
    proportions = mixtures_df.toPandas().pivot(
        index="doc", columns="topic", values="share"
    )
    terms_pdf = spark.read.parquet(f"{tmp_path}/out/words").toPandas()
    weights = terms_pdf.pivot(index="term", columns="topic", values="weight")

    for doc, text in texts.items():
        mixture = np.ones(2)
        for _ in range(STEPS_PER_DOCUMENT):
            scores = mixture * weights.loc[text.split()].to_numpy()
            mixture = (scores / scores.sum(axis=1, keepdims=True)).sum(
                axis=0
            ) + PSEUDO_COUNT
        assert proportions.loc[doc].to_numpy() == pytest.approx(mixture / mixture.sum())


def test_unsupervised_topics_align_with_generated_corpus_genres(spark):
    tables_dir = get_shared_tables_dir("sf0.01")
    mixtures_pdf = document_models.topic_model(spark, tables_dir).toPandas()
    assert set(mixtures_pdf.doc) == {
        doc for doc, counts in brute_force.word_counts(tables_dir).items() if counts
    }
    assert mixtures_pdf.groupby("doc").share.sum().to_numpy() == pytest.approx(1)
    assert (mixtures_pdf.leading_words.str.split(" ").str.len() == 10).all()

    genres = {
        row["file_name"]: row["genre"]
        for row in brute_force.table(tables_dir, "corpus_files")
    }
    dominant = mixtures_pdf.loc[mixtures_pdf.groupby("doc").share.idxmax()]
    doc_counts = dominant.groupby(
        ["topic", dominant.doc.map(genres).rename("genre")]
    ).size()
    topic_correct = doc_counts.groupby("topic").max().sum()
    baseline_correct = doc_counts.groupby("genre").sum().max()
    assert topic_correct >= 1.5 * baseline_correct


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.55), ("sf0.1", 0.8)])
def test_genre_classifier_meets_held_out_accuracy_threshold(spark, scale, least):
    tables_dir = get_shared_tables_dir(scale)
    rows = document_models.genre_classifier(spark, tables_dir).collect()
    expected = [
        (file["file_name"], file["genre"])
        for file in brute_force.table(tables_dir, "corpus_files")
        if file["file_name"][0] not in "_."
        and (file["genre"] is None or file["modified_at"] >= datetime(2024, 10, 1))
    ]
    assert sorted((row.doc, row.genre) for row in rows) == sorted(expected)
    assert all(row.predicted is not None for row in rows)
    assert np.mean([row.genre == row.predicted for row in rows if row.genre]) >= least


def test_post_cutoff_labels_affect_accuracy_but_not_predictions(
    spark, awkward_tables, tmp_path
):
    corpus_df = load_corpus(spark, awkward_tables)
    listing_df = load_listing(spark, awkward_tables)
    cutoff = date(2024, 10, 1)
    genre = F.when(F.to_date("modified_at") < cutoff, F.col("genre")).otherwise(
        "relabelled"
    )
    before_df = jobs.write_genre_predictions(
        corpus_df, listing_df, cutoff, f"{tmp_path}/a"
    )
    relabelled_df = listing_df.withColumn("genre", genre)
    after_df = jobs.write_genre_predictions(
        corpus_df, relabelled_df, cutoff, f"{tmp_path}/b"
    )
    assert collect_sorted_rows(before_df.drop("genre")) == collect_sorted_rows(
        after_df.drop("genre")
    )
    n_relabelled = after_df.where("genre = 'relabelled'").count()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/b/accuracy")) == [
        (n_relabelled, 0, 0.0)
    ]


def test_out_of_vocabulary_documents_get_majority_label(spark):
    texts = {
        "1": "oak elm",
        "2": "oak",
        "3": "cod eel",
        "new": "eel cod oak",
        "strange": "zzz",
    }
    corpus_df = create_corpus_df(spark, texts)
    train_df = create_small_dataframe(
        spark, zip("123", ["tree", "tree", "fish"]), "doc string, label string"
    )
    test_df = create_small_dataframe(
        spark, [["new"], ["strange"], ["empty"]], "doc string"
    )
    predictions_df = TextClassifier.train(corpus_df, train_df).predict(
        corpus_df, test_df
    )
    assert collect_sorted_rows(predictions_df) == [
        ("empty", "tree"),
        ("new", "fish"),
        ("strange", "tree"),
    ]
    untrained_df = TextClassifier.train(corpus_df, train_df.limit(0)).predict(
        corpus_df, test_df
    )
    assert collect_sorted_rows(untrained_df) == [
        ("empty", None),
        ("new", None),
        ("strange", None),
    ]


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("document-clusters", "members"),
        ("latent-factors", "documents"),
        ("topics", "mixes"),
    ],
)
def test_cli_model_output_covers_every_input_file(spark, tmp_path, command, table):
    texts = {"a": "oak elm", "b": "oak elm elm", "c": "cod eel", "d": "eel eel cod"}
    main([command, write_files(tmp_path / "corpus", texts), f"{tmp_path}/out"])
    assert {
        row.doc for row in spark.read.parquet(f"{tmp_path}/out/{table}").collect()
    } == {*texts}
