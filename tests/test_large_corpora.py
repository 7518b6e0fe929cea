"""Force large-corpus plans with low size limits and verify identical results with bounded work."""

import random
from collections import Counter
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.jobs import audit, indexes
from tallymill.jobs import text as text_jobs
from tallymill.models import document_matrix, topics
from tallymill.operators import index, joins, similarity, tfidf, words
from tallymill.plans.lookup import get_named_queries
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.index_text import write_index_text
from tallymill.streaming.replay import replay
from tallymill.streaming.text import InvertedIndexStream
from tests import brute_force
from tests.awkward_tables import write_tables
from tests.support import (
    assert_same_rows,
    create_corpus_df,
    list_part_files,
    collect_sorted_rows,
    count_rows_read,
    settings,
    read_output_lines,
)

TASK_BYTES = {"spark.tallymill.taskBytes": 2500}


def generate_texts(n_docs: int) -> dict[str, str]:
    """Generate synthetic texts: a few common words, many rare ones and one very long document."""
    rng = random.Random(0)

    def generate_text(n_lines: int) -> str:
        lines = (
            [f"w{int(rng.paretovariate(0.4))}" for _ in range(8)]
            for _ in range(n_lines)
        )
        return "\n".join(map(" ".join, lines))

    texts = {f"{n}.txt": generate_text(4) for n in range(n_docs)}
    return texts | {
        "30 long.txt": generate_text(2 * n_docs) + "\n\n ,",
        "blank.txt": "\n ",
    }


@pytest.fixture
def corpus(spark):
    return create_corpus_df(spark, generate_texts(80))


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("budget", [30, 600, 10**6])
def test_skew_join_matches_regular_join(spark, how, budget):
    join_key = F.expr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE 'k' || int(sqrt(id)) END"
    )
    df = spark.range(2000).withColumn("key", join_key)
    lookup = df.groupBy("key").count().filter("count > 2")
    expected = joins.join_lookup(df, lookup, "key", how).collect()
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: budget}):
        assert_same_rows(
            joins.join_skewed_lookup(df, lookup, "key", "count", how), expected
        )


def test_only_oversized_documents_need_one_job_per_topic_inference_step(
    corpus, monkeypatch
):
    monkeypatch.setattr(document_matrix, "MAX_COLUMNS", 60)
    calls, materialize = [], topics.materialize
    monkeypatch.setattr(
        topics, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    expected = collect_sorted_rows(topics.fit_topics(corpus, n_topics=2).mixes)
    assert len(calls) < topics.STEPS_PER_DOCUMENT

    monkeypatch.setattr(topics, "MAX_GATHERED_WORDS", 8)
    assert_same_rows(topics.fit_topics(corpus, n_topics=2).mixes, expected)
    assert len(calls) > topics.STEPS_PER_DOCUMENT


@pytest.fixture
def shuffled_for_joins(spark, monkeypatch):
    """Limit broadcasts to part of the vocabulary and record each shuffle join's input row count."""
    row_counts, join_salted = [], joins.join_salted

    def join_salted_spy(df, *args):
        row_counts.append(df.count())
        return join_salted(df, *args)

    monkeypatch.setattr(joins, "join_salted", join_salted_spy)
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: 4000}):
        yield row_counts


def test_vectors_shuffle_only_rare_word_counts(
    spark, corpus, tmp_path, shuffled_for_joins
):
    rows = indexes.write_tf_idf_vectors(corpus, 100, f"{tmp_path}/split").collect()
    assert 0 < sum(shuffled_for_joins) < len(rows) / 2
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: 10**6}):
        assert_same_rows(
            indexes.write_tf_idf_vectors(corpus, 100, f"{tmp_path}/whole"), rows
        )


def count_rows_by_partition(df) -> Counter:
    return Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )


def test_postings_partition_size_stays_bounded_as_corpus_grows(spark):
    max_partition_sizes = []
    for n_docs in (80, 320):
        corpus = create_corpus_df(spark, generate_texts(n_docs) | {None: "w1 w1\nw1"})
        expected = index.build_postings(corpus).collect()
        with settings(spark, TASK_BYTES):
            postings = index.build_postings(corpus)
            assert_same_rows(postings, expected)
            max_partition_sizes.append(max(count_rows_by_partition(postings).values()))
    assert max_partition_sizes[1] < 2.5 * max_partition_sizes[0]


def generate_vectors(n_docs: int) -> dict[str, dict[str, float]]:
    """Generate synthetic vectors: random scores, one word in every document and many duplicates."""
    rng = random.Random(0)
    vectors = {
        f"{n}.txt": {
            f"w{k}": rng.uniform(1, 3) for k in [0, *rng.sample(range(n_docs), 3)]
        }
        for n in range(n_docs)
    }
    return vectors | {f"copy {n}.txt": vectors["0.txt"] for n in range(n_docs // 4)}


def create_scores_df(spark, vectors):
    rows = [
        (doc, word, score)
        for doc, vector in vectors.items()
        for word, score in vector.items()
    ]
    return create_small_dataframe(spark, rows, "doc string, term string, tfidf double")


def test_keyword_partition_size_stays_bounded_as_corpus_grows(spark):
    max_partition_sizes = []
    for n_docs in (200, 800):
        scores = create_scores_df(
            spark, generate_vectors(n_docs) | {None: {"w1": 1.0, "w2": 1.0}}
        )
        expected = tfidf.top_keywords(scores, 2).collect()
        with settings(spark, {"spark.tallymill.taskBytes": 10_000}):
            keywords = tfidf.top_keywords(scores, 2)
            assert_same_rows(keywords, expected)
            max_partition_sizes.append(max(count_rows_by_partition(keywords).values()))
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


def test_related_documents_are_exact_with_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PROBES_PER_CHUNK", 64)
    vectors = generate_vectors(600)
    with settings(spark, {"spark.tallymill.taskBytes": 12_000}):
        related = similarity.related_documents(
            create_scores_df(spark, vectors), tile_size=16
        )
        assert_same_rows(related, brute_force.nearest_by_cosine(vectors, 5))
        partition_sizes = count_rows_by_partition(related)
    assert max(partition_sizes.values()) < partition_sizes.total() / (
        2 * spark.sparkContext.defaultParallelism
    )


def test_streamed_postings_are_merged_in_bounded_partitions(spark):
    corpus = create_corpus_df(spark, generate_texts(160))
    with settings(spark, TASK_BYTES):
        job = replay(corpus, F.col("line_no") % 2, partial(InvertedIndexStream, spark))
    assert (
        len(job.postings.read().inputFiles())
        > 2 * spark.sparkContext.defaultParallelism
    )
    assert_same_rows(job.postings.read(), index.build_postings(corpus).collect())


def test_term_averages_join_does_not_shuffle_common_term_postings(
    spark, corpus, shuffled_for_joins
):
    postings = index.build_postings(corpus)
    rows = index.with_term_averages(postings).collect()
    assert 0 < sum(shuffled_for_joins) < len(rows) / 2
    with settings(spark, {joins.BROADCAST_BYTES_SETTING: 10**6}):
        assert_same_rows(index.with_term_averages(postings), rows)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    texts = generate_texts(240)
    lines = [
        (doc, *line)
        for doc in texts
        for line in enumerate(texts[doc].split("\n"), start=1)
    ]
    rows_by_table = {
        "corpus_files": [
            (doc, datetime(2024, 1, 1), None) for doc in [*texts, "unread", "empty"]
        ],
        "corpus_lines": [*lines, ("unread", 1, None)],
        "search_requests": [(1, "w1 w9"), (2, "w30")],
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), rows_by_table)


COUNTING_QUERIES = [
    "document_profile",
    "document_cluster_words",
    "document_clusters",
    "document_keywords",
    "export_tf_idf_legacy",
    "latent_factors",
    "related_documents",
    "search_ranked",
    "term_frequency",
    "tf_idf_job",
    "term_statistics",
    "top_words",
    "frequency_sort_job",
    "inverted_index_job",
    "read_index_postings",
]


@pytest.mark.parametrize("name", COUNTING_QUERIES)
def test_query_returns_same_rows_with_bounded_partitions(
    spark, tables, monkeypatch, name
):
    expected = get_named_queries()[name](spark, tables).collect()
    partition_counts = []

    def tokenize_spy(tokenize, corpus, *args, **kwargs):
        partition_counts.append(len(count_rows_by_partition(corpus)))
        return tokenize(corpus, *args, **kwargs)

    for function_name in ("tokenize", "positioned_tokens"):
        monkeypatch.setattr(
            words, function_name, partial(tokenize_spy, getattr(words, function_name))
        )
    with settings(spark, TASK_BYTES):
        assert_same_rows(get_named_queries()[name](spark, tables), expected)
    assert max(partition_counts) > 2 * spark.sparkContext.defaultParallelism


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "limits", [{}, TASK_BYTES | {joins.BROADCAST_BYTES_SETTING: 4000}]
)
def test_text_outputs_are_sorted_in_multiline_chunks(
    spark, corpus, tmp_path, monkeypatch, limits
):
    sorted_row_counts = []
    write = text_jobs.write_sorted_lines

    def write_spy(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        write(df, *args, **kwargs)

    monkeypatch.setattr(text_jobs, "write_sorted_lines", write_spy)
    with settings(spark, limits):
        scores = text_jobs.write_tf_idf(corpus, 100, f"{tmp_path}/scores")
        text_jobs.write_inverted_index(corpus, f"{tmp_path}/index")
    lines = [row.line for row in scores.orderBy("term", "doc").collect()]
    assert read_output_lines(tmp_path / "scores") == lines
    assert sorted_row_counts[0] < len(lines) / 2

    posting_lists = sorted(
        index.build_posting_lists(index.build_postings(corpus)).collect()
    )
    assert read_output_lines(tmp_path / "index") == [
        f"{term}\t{average:.2f}," + "".join(f"{doc}:{tf};" for doc, tf in postings)
        for term, average, postings in posting_lists
    ]


def test_sorting_text_outputs_does_not_rescan_counts(spark, corpus, tmp_path):
    n_counts = words.term_frequency(corpus).count()
    write_index = partial(text_jobs.write_inverted_index, corpus, f"{tmp_path}/index")
    write_scores = partial(text_jobs.write_tf_idf, corpus, 100, f"{tmp_path}/scores")
    assert n_counts <= count_rows_read(spark, write_index) < 2 * n_counts
    # TF-IDF needs one additional scan to compute document frequencies.
    assert 2 * n_counts <= count_rows_read(spark, write_scores) < 3 * n_counts


def test_common_word_scores_are_sorted_across_partitions(spark, tmp_path):
    corpus = create_corpus_df(spark, {f"{n}.txt": f"the w{n}" for n in range(1000)})
    with settings(spark, TASK_BYTES):
        text_jobs.write_tf_idf(corpus, 1000, f"{tmp_path}/scores")
    n_lines = [
        file.read_text().count("\n") for file in list_part_files(tmp_path / "scores")
    ]
    assert sum(n_lines) == 2000 and max(n_lines) < 400


# Synthetic data: nulls, duplicate and empty lines, and text that sorts differently in UTF-16.
EDGE_CASE_LINES = [
    (None, "x y"),
    ("a", None),
    ("a", ""),
    ("b", 'x "z\\'),
    ("b", 'x "z\\'),
]
EDGE_CASE_LINES += [("😀", "x 😀 \uffff"), ("\uffff", " x é")]


@pytest.mark.parametrize("limits", [{}, {"spark.tallymill.taskBytes": 12}])
@pytest.mark.parametrize(
    ("lines", "doc_type"),
    [
        (EDGE_CASE_LINES, "string"),
        ([], "string"),
        ([(n, f"x w{n}") for n in range(8, 13)], "bigint"),
    ],
)
def test_sampled_range_partitioning_preserves_edge_case_order(
    spark, tmp_path, lines, doc_type, limits
):
    corpus = create_small_dataframe(spark, lines, f"doc {doc_type}, text string")
    with settings(spark, limits):
        scores = text_jobs.write_tf_idf(corpus, 9, f"{tmp_path}/scores")
        text_jobs.write_inverted_index(corpus, f"{tmp_path}/index")
    sorted_rows = scores.orderBy("term", "doc").collect()
    assert read_output_lines(tmp_path / "scores") == [row.line for row in sorted_rows]
    write_index_text(index.build_postings(corpus), f"{tmp_path}/unsampled")
    assert read_output_lines(tmp_path / "index") == read_output_lines(
        tmp_path / "unsampled"
    )


def test_audit_partition_size_stays_bounded_as_corpus_grows(spark, tmp_path):
    max_partition_sizes = []
    for n_docs in (80, 320):
        removed_docs = {"removed.txt": " ".join(f"gone{n}" for n in range(10 * n_docs))}
        saved_index = index.build_postings(create_corpus_df(spark, removed_docs))
        corpus, output = create_corpus_df(
            spark, generate_texts(n_docs)
        ), tmp_path / str(n_docs)
        with settings(spark, TASK_BYTES):
            audit.write_index_audit(saved_index, corpus, str(output))
        n_rows = [
            pq.read_metadata(file).num_rows
            for file in list_part_files(output / "differences")
        ]
        assert (
            sum(n_rows)
            == 10 * n_docs + index.build_postings(corpus, keep_empty=False).count()
        )
        max_partition_sizes.append(max(n_rows))
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]


@pytest.mark.parametrize("limits", [{}, {"spark.tallymill.taskBytes": 9}])
def test_audit_handles_edge_case_rows(spark, tmp_path, limits):
    # Synthetic data: null names and texts, duplicate rows, and terms the tokenizer cannot produce.
    postings = [
        ("x", None, 2),
        ("x", "a", 1),
        ("x", "a", 1),
        ("", "b", 1),
        (None, "b", 1),
    ]
    saved_index = create_small_dataframe(
        spark, [*postings, ("x y", "c", 1)], "term string, doc string, tf bigint"
    )
    lines = [
        (None, "x y y y"),
        ("a", "x"),
        ("a", "x"),
        ("b", None),
        ("c", "x y"),
        ("d", " ,"),
    ]
    corpus = create_small_dataframe(spark, lines, "doc string, text string")
    with settings(spark, limits):
        report = audit.write_index_audit(saved_index, corpus, f"{tmp_path}/odd")
        assert audit.write_index_audit(
            saved_index.limit(0), corpus.limit(0), f"{tmp_path}/no"
        ).isEmpty()
    assert collect_sorted_rows(report) == [
        ("a", 0, 0, 0, 2, "current"),
        ("c", 2, 1, 0, 0, "outdated"),
        (None, 1, 0, 1, 0, "outdated"),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/odd/differences"),
        [
            ("x", "c", 0, 1),
            ("y", "c", 0, 1),
            ("x y", "c", 1, 0),
            ("x", None, 2, 1),
            ("y", None, 0, 3),
        ],
    )


def test_sorting_score_index_does_not_rescan_counts(spark, corpus, tmp_path):
    n_counts = words.term_frequency(corpus).count()
    write = partial(indexes.write_score_index, corpus, 100, f"{tmp_path}/scores")
    assert 2 * n_counts <= count_rows_read(spark, write) < 3 * n_counts


@pytest.mark.parametrize(
    "limits", [{}, {"spark.tallymill.taskBytes": 8, joins.BROADCAST_BYTES_SETTING: 40}]
)
@pytest.mark.parametrize("lines", [EDGE_CASE_LINES, []])
def test_score_index_is_globally_sorted_across_files(spark, tmp_path, lines, limits):
    corpus = create_small_dataframe(spark, lines, "doc string, text string")
    with settings(spark, limits):
        indexes.write_score_index(corpus, 9, f"{tmp_path}/scores")
    tables = map(pq.read_table, list_part_files(tmp_path / "scores"))
    expected = (
        tfidf.tf_idf(corpus, 9).select("term", "doc", "tfidf").orderBy("term", "doc")
    )
    assert [
        row for table in tables for row in table.to_pylist()
    ] == expected.toArrow().to_pylist()
