"""Tests for stored indexes and vectors, legacy scores, search and document similarity."""

import math
import random
import re
from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallymill.functions.text import line_terms
from tallymill.jobs import indexes
from tallymill.jobs.changes import TermFrequencyTable
from tallymill.jobs.text import write_tf_idf
from tallymill.operators import grouped, index, search, similarity, tfidf
from tallymill.plans import scoring
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.tables import SCHEMAS, load_corpus, load_listing
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_corpus_df,
    get_physical_plan,
    collect_sorted_rows,
    read_output_lines,
)


def test_legacy_scores(spark, any_tables):
    counts = brute_force.word_counts(any_tables)
    frequencies = brute_force.document_frequencies(counts)
    n_entries = len(brute_force.table(any_tables, "corpus_files"))
    expected = [
        (doc, word, tf, math.log10(n_entries / (frequencies[word] + 1)))
        for doc, term_counts in counts.items()
        for word, tf in term_counts.items()
    ]
    rows = scoring.export_tf_idf_legacy(spark, any_tables).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    for doc, word, tf, idf, line in rows:
        idf_text = line.removeprefix(f"{doc}, {word}, {tf}-")
        assert re.fullmatch(r"-?\d\.\d+(E-\d+)?\t", idf_text) and float(idf_text) == idf


def test_legacy_format_handles_negative_tiny_and_zero_idf(spark, tmp_path):
    texts = {
        f"{n:04}": "all" + " most" * (n > 0) + " many" * (n > 1) for n in range(1000)
    }
    write_tf_idf(create_corpus_df(spark, texts), 1000, f"{tmp_path}/out", legacy=True)
    doc_lines = [
        line for line in read_output_lines(tmp_path / "out") if line.startswith("0999")
    ]
    truncated = [re.sub(r"(\.\d)\d+", r"\1", line) for line in doc_lines]
    assert truncated == [
        "0999, all, 1--4.3E-4\t",
        "0999, many, 1-4.3E-4\t",
        "0999, most, 1-0.0\t",
    ]


def test_empty_terms_can_be_dropped(spark):
    occurrences = index.tokenize_index(
        create_corpus_df(spark, {"d": " a,b\n"}), keep_empty=False
    )
    assert collect_sorted_rows(occurrences) == [("d", 1, 1, "a"), ("d", 1, 2, "b")]


def test_posting_lists_from_whole_documents_are_sorted_by_doc(spark):
    documents = create_small_dataframe(
        spark, [(10, "a\r\na\n"), (9, "a")], "doc bigint, text string"
    )
    posting_lists = index.build_posting_lists(
        index.build_postings(index.split_into_lines(documents))
    )
    assert collect_sorted_rows(posting_lists) == [("a", 1.5, [(9, 1), (10, 2)])]


def test_tf_idf_does_not_rescan_corpus_or_shuffle_counts(spark, awkward_tables):
    plan = get_physical_plan(tfidf.tf_idf(load_corpus(spark, awkward_tables), 50))
    assert "Generate" not in plan and "hashpartitioning" not in plan


def test_stored_vectors_and_vocabulary_match_returned_matrix(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(grouped, "PIECE_ROWS", 2)
    corpus = create_corpus_df(spark, {"a": "z x x y", "b": "z y", "flat": "z"})
    matrix_entries = indexes.write_tf_idf_vectors(corpus, 4, f"{tmp_path}/out")
    vocabulary = spark.read.parquet(f"{tmp_path}/out/vocabulary").select(
        "term_id", "term", "idf"
    )
    expected = [(0, "x", math.log10(2)), (1, "y", math.log10(4 / 3)), (2, "z", 0.0)]
    assert_same_rows(vocabulary, expected)

    vectors = sorted(spark.read.parquet(f"{tmp_path}/out/vectors").collect())
    assert [math.hypot(*row["values"]) for row in vectors] == pytest.approx([1, 1, 0])
    stored_entries = [
        (row.doc, *entry)
        for row in vectors
        for entry in zip(row.indices, row["values"])
    ]
    assert_same_rows(matrix_entries.drop("term"), stored_entries)


def test_merged_segments_contain_all_postings(spark, awkward_tables, tmp_path):
    corpus = load_corpus(spark, awkward_tables)
    listing = load_listing(spark, awkward_tables)
    indexes.write_index_segments(
        corpus, listing, F.year("modified_at"), f"{tmp_path}/segments"
    )
    assert len(list(tmp_path.glob("segments/segment=*"))) == 2
    indexes.merge_index_segments(
        spark.read.parquet(f"{tmp_path}/segments"), f"{tmp_path}/merged"
    )
    expected = index.build_postings(corpus.join(listing, "doc", "left_semi"))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/merged/postings")
    ) == collect_sorted_rows(expected)


def test_term_filter_is_pushed_down_only_within_limit(spark, tmp_path, monkeypatch):
    corpus = create_corpus_df(spark, {"a": "cat dog cat", "b": "cat\nbird, dog"})
    search_index = indexes.write_search_index(corpus, f"{tmp_path}/index")
    requests = create_small_dataframe(
        spark, [(1, "dog cat -bird cat")], "request_id bigint, request string"
    )
    for limit, expect_pushdown in ((3, True), (2, False)):
        monkeypatch.setattr(search, "MAX_PUSHED_TERMS", limit)
        matches = search.search_boolean(search_index, requests)
        assert (
            "PushedFilters: [In(term" in get_physical_plan(matches)
        ) == expect_pushdown
        assert collect_sorted_rows(matches) == [(1, "a", 3)]


def test_changes_are_idempotent_and_late_update_does_not_undo_delete(spark, tmp_path):
    def create_changes_df(*rows):
        schema = SCHEMAS["corpus_changes"].replace("file_name", "doc")
        records = [
            (change_id, doc, datetime(2025, 1, day), is_deleted, body)
            for change_id, doc, day, is_deleted, body in rows
        ]
        return create_small_dataframe(spark, records, schema)

    corpus = create_corpus_df(
        spark, {"kept": "k", "gone": "g", "edited": "old", "emptied": "e"}
    )
    table = TermFrequencyTable(spark, str(tmp_path), line_terms)
    table.build(corpus, corpus.select("doc"))
    first_batch = create_changes_df(
        (1, "gone", 9, True, None), (2, "edited", 9, False, "new\r\n\r\n")
    )
    table.apply(first_batch)
    table.compact()
    table.apply(
        create_changes_df(
            (3, "gone", 2, False, "ghost"), (4, "emptied", 2, False, None)
        )
    )

    paths_before_replay = set(tmp_path.rglob("*"))
    table.apply(first_batch)
    table.build(corpus)
    assert set(tmp_path.rglob("*")) == paths_before_replay
    expected = [("", "edited", 1, 2), ("k", "kept", 1, None), ("new", "edited", 1, 2)]
    assert collect_sorted_rows(table.counts()) == expected
    assert collect_sorted_rows(table.listing()) == [
        ("edited",),
        ("emptied",),
        ("kept",),
    ]


def generate_keyword_vectors(kind: str, n_docs: int) -> dict[str, dict[str, float]]:
    """Generate random vectors, making every third one an adversarial case for similarity search."""
    rng = random.Random(kind)
    make_adversarial_vector = {
        "copies": lambda doc: {"w1": 3.0, "w2": 2.0, "w3": 1.0},
        "near copies": lambda doc: {f"w{k}": rng.uniform(1, 1.01) for k in range(5)},
        "one leading word": lambda doc: {"w1": rng.uniform(5, 9), f"own{doc}": 1.0},
        "ties": lambda doc: {f"w{k}": 1.0 for k in rng.sample(range(8), 3)},
    }[kind]
    return {
        f"doc{doc}": (
            {
                f"w{rng.randrange(n_docs // 2)}": rng.uniform(0.1, 5)
                for _ in range(rng.randint(1, 7))
            }
            if doc % 3
            else make_adversarial_vector(doc)
        )
        for doc in range(n_docs)
    }


def create_scores_df(spark, vectors):
    rows = [
        (doc, word, score)
        for doc, vector in vectors.items()
        for word, score in vector.items()
    ]
    return create_small_dataframe(spark, rows, "doc string, term string, tfidf double")


@pytest.mark.parametrize("kind", ["copies", "near copies", "one leading word", "ties"])
def test_related_documents_are_exact_when_keyword_spans_many_tiles(
    spark, kind, monkeypatch
):
    monkeypatch.setattr(similarity, "PROBES_PER_CHUNK", 16)
    vectors = generate_keyword_vectors(kind, 240)
    related = similarity.related_documents(
        create_scores_df(spark, vectors), tile_size=7
    )
    assert_same_rows(related, brute_force.nearest_by_cosine(vectors, 5))


@pytest.mark.parametrize("tile_size", [2, similarity.TILE_SIZE])
def test_related_documents_are_exact_for_long_and_varied_vectors(spark, tile_size):
    rng = random.Random(0)
    vectors = {
        f"doc{doc}": {
            f"w{k}": rng.uniform(1, 3) for k in [*rng.sample(range(250), 18), 250]
        }
        for doc in range(400)
    }
    related = similarity.related_documents(
        create_scores_df(spark, vectors), tile_size=tile_size
    )
    assert_same_rows(related, brute_force.nearest_by_cosine(vectors, 5))


@pytest.mark.usefixtures("little_memory", "many_partitions")
def test_related_documents_are_exact_when_tiles_cannot_be_broadcast(spark):
    vectors = generate_keyword_vectors("ties", 120)
    related = similarity.related_documents(
        create_scores_df(spark, vectors), tile_size=3
    )
    assert_same_rows(related, brute_force.nearest_by_cosine(vectors, 5))


def count_probes_by_phase(scores, tile_size: int) -> list[int]:
    with mock.patch.object(similarity, "_probe", wraps=similarity._probe) as probe_spy:
        similarity.related_documents(scores, tile_size=tile_size)
    return [call.args[0].count() for call in probe_spy.call_args_list]


@pytest.mark.parametrize("kind", ["copies", "one leading word"])
def test_probe_count_is_linear_for_frequent_keyword(spark, kind):
    scores = create_scores_df(spark, generate_keyword_vectors(kind, 3000))
    assert sum(count_probes_by_phase(scores, tile_size=8)) < 1.5 * scores.count()


def test_probe_count_is_subquadratic_for_near_duplicates(spark):
    small_probe_count, large_probe_count = (
        sum(
            count_probes_by_phase(
                create_scores_df(spark, generate_keyword_vectors("near copies", n)),
                tile_size=8,
            )[1:]
        )
        for n in (3000, 6000)
    )
    assert large_probe_count < 3.2 * small_probe_count
