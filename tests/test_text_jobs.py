"""End-to-end CLI tests for the text jobs, from input directory to output files."""

import math
import re
from datetime import datetime

import pytest

from tallymill.cli import main
from tallymill.functions.text import line_terms
from tallymill.jobs import text_sequence
from tallymill.jobs.changes import TermFrequencyTable
from tallymill.jobs.indexes import read_corpus_statistics
from tallymill.jobs.search import run_search
from tallymill.operators import grouped
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.index_text import read_index_postings
from tallymill.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    write_files,
    read_output_lines,
)

pytestmark = pytest.mark.usefixtures("spark", "many_partitions")

DOCUMENTS = {
    "a.txt": "the cat, the dog\n\n the Cat\n",
    "b.txt": "the dog dog\n,,\n",
    "c.txt": "the bird.",
}
EXPECTED_INDEX = [
    "\t2.00,a.txt:2;",
    "Cat\t1.00,a.txt:1;",
    "bird.\t1.00,c.txt:1;",
    "cat\t1.00,a.txt:1;",
    "dog\t1.50,a.txt:1;b.txt:2;",
    "the\t1.67,a.txt:3;b.txt:1;c.txt:1;",
]
EXPECTED_BY_FREQUENCY = [
    "Cat\t1.0",
    "bird.\t1.0",
    "cat\t1.0",
    "dog\t1.5",
    "the\t1.67",
    "\t2.0",
]


@pytest.fixture
def corpus(tmp_path) -> str:
    return write_files(tmp_path / "corpus", DOCUMENTS)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def test_word_count(corpus, output):
    main(["word-count", corpus, output])
    assert read_output_lines(output) == [
        ",,\t1",
        "Cat\t1",
        "bird.\t1",
        "cat,\t1",
        "dog\t3",
        "the\t5",
    ]


def test_output_is_in_utf8_byte_order(tmp_path, output):
    main(["word-count", write_files(tmp_path / "in", {"a": "😀 \uffff é z Z"}), output])
    assert [line[0] for line in read_output_lines(output)] == [
        "Z",
        "z",
        "é",
        "\uffff",
        "😀",
    ]


def test_inverted_index_and_frequency_sort(corpus, output):
    main(["inverted-index", corpus, output])
    assert read_output_lines(output) == EXPECTED_INDEX
    main(["frequency-sort", output, f"{output}-sorted"])
    assert read_output_lines(f"{output}-sorted") == EXPECTED_BY_FREQUENCY


@pytest.mark.parametrize(
    ("options", "expected"), [([], "bca"), (["--descending"], "abc")]
)
def test_frequency_sort_orders_averages_numerically(
    tmp_path, output, options, expected
):
    index_dir = write_files(
        tmp_path / "index", {"part": "a\t10.00,x:10;\nc\t9.50,\nb\t9.50,\n"}
    )
    main(["frequency-sort", index_dir, output, "--unmarked", *options])
    assert "".join(line[0] for line in read_output_lines(output)) == expected


def test_chunked_posting_list_is_written_as_one_line(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(grouped, "PIECE_ROWS", 3)
    names = sorted(f"{i}.txt" for i in range(40))
    main(
        [
            "inverted-index",
            write_files(tmp_path / "in", {n: f"the {n}" for n in names}),
            output,
        ]
    )
    lines = read_output_lines(output)
    assert lines[:-1] == [f"{name}\t1.00,{name}:1;" for name in names]
    assert lines[-1] == "the\t1.00," + "".join(f"{name}:1;" for name in names)
    assert read_index_postings(spark, output).count() == 80


def test_tf_idf(corpus, output):
    main(["tf-idf", corpus, output])
    rare_idf = math.log10(3 / 2)
    common_idf = math.log10(3 / 4)
    expected = {
        "b.txt, ,,": rare_idf,
        "a.txt, Cat": rare_idf,
        "c.txt, bird.": rare_idf,
        "a.txt, cat,": rare_idf,
        "a.txt, dog": 0.0,
        "b.txt, dog": 0.0,
        "a.txt, the": 3 * common_idf,
        "b.txt, the": common_idf,
        "c.txt, the": common_idf,
    }
    keys, scores = zip(*(line.rsplit(", ", 1) for line in read_output_lines(output)))
    assert list(keys) == list(expected)
    assert list(map(float, scores)) == pytest.approx(list(expected.values()))


def test_doc_count_includes_empty_files_and_legacy_mode_adds_hidden_files(
    tmp_path, output
):
    corpus = write_files(
        tmp_path / "in", {"book_2": "x x x", "empty": "", "_SUCCESS": ""}
    )
    main(["tf-idf", corpus, output])
    assert read_output_lines(output) == ["book_2, x, 0.0"]
    main(["tf-idf", corpus, f"{output}-legacy", "--legacy"])
    (line,) = read_output_lines(f"{output}-legacy")
    assert line.startswith("book_2, x, 3-0.176091259055") and line.endswith("\t")


@pytest.mark.parametrize(
    "command", ["word-count", "inverted-index", "frequency-sort", "tf-idf"]
)
def test_rejects_existing_output_directory(corpus, tmp_path, command):
    existing_dir = write_files(tmp_path / "taken", {"part-0": "keep me\n"})
    with pytest.raises(SystemExit, match="already exists"):
        main([command, corpus, existing_dir])
    assert read_output_lines(existing_dir) == ["keep me"]


def test_frequency_sort_rejects_missing_or_incomplete_index(tmp_path, output):
    with pytest.raises(SystemExit, match="No index"):
        main(["frequency-sort", str(tmp_path / "index"), output])
    write_files(tmp_path / "index", {"part-0": "x\t9.00,a:9;\n"})
    with pytest.raises(SystemExit, match="half written"):
        main(["frequency-sort", str(tmp_path / "index"), output])


def test_search_queries_stored_index(spark, corpus, output, capsys):
    main(["search-index", corpus, output])
    main(["search", output, "dog -Cat"])
    assert re.findall(r"\w\.txt", capsys.readouterr().out) == ["b.txt"]
    ranked_rows = run_search(spark, output, "the bird.", ranked=True).collect()
    assert [row.doc for row in ranked_rows] == ["c.txt", "b.txt", "a.txt"]


def test_related_documents_and_corpus_statistics(spark, tmp_path, output):
    corpus = write_files(
        tmp_path / "in", {"a": "oak elm", "b": "elm oak", "c": "eel", "d": ""}
    )
    main(["related-documents", corpus, output])
    assert_same_rows(
        spark.read.parquet(output), [("a", 1, "b", 1.0), ("b", 1, "a", 1.0)]
    )
    main(["corpus-statistics", corpus, f"{output}-statistics"])
    doc_freq_df, n_docs = read_corpus_statistics(spark, f"{output}-statistics")
    assert (collect_sorted_rows(doc_freq_df), n_docs) == (
        [("eel", 1), ("elm", 2), ("oak", 2)],
        4,
    )


def test_apply_changes_leaves_only_current_postings_on_disk(
    spark, corpus, tmp_path, output
):
    changed_at = datetime(2025, 1, 1)
    changes = [
        (1, "a.txt", changed_at, True, None),
        (2, "b.txt", changed_at, False, "new new"),
    ]
    create_small_dataframe(spark, changes, SCHEMAS["corpus_changes"]).write.parquet(
        f"{tmp_path}/changes"
    )
    main(
        [
            "apply-changes",
            output,
            "--corpus-dir",
            corpus,
            "--changes",
            f"{tmp_path}/changes",
        ]
    )
    (live_dir,) = TermFrequencyTable(spark, output, line_terms).table.live_folders()
    postings_df = spark.read.parquet(f"{live_dir}/kind=posting").select(
        "term", "doc", "tf"
    )
    assert collect_sorted_rows(postings_df) == [
        ("bird.", "c.txt", 1),
        ("new", "b.txt", 2),
        ("the", "c.txt", 1),
    ]


def test_index_audit_writes_all_mismatched_postings(spark, corpus, tmp_path, output):
    main(["inverted-index", corpus, f"{tmp_path}/index"])
    current_docs = {
        "a.txt": "Cat the\ndog the cat the",
        "b.txt": "dog eel",
        "d.txt": "new",
    }
    main(
        [
            "index-audit",
            f"{tmp_path}/index",
            write_files(tmp_path / "now", current_docs),
            output,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output}/report")) == [
        ("a.txt", 0, 0, 0, 4, "current"),
        ("b.txt", 1, 1, 1, 0, "outdated"),
        ("c.txt", 0, 2, 0, 0, "orphaned"),
        ("d.txt", 1, 0, 0, 0, "unindexed"),
    ]
    differences_df = (
        spark.read.parquet(f"{output}/differences").filter("doc = 'b.txt'").drop("doc")
    )
    assert collect_sorted_rows(differences_df) == [
        ("dog", 2, 1),
        ("eel", 0, 1),
        ("the", 1, 0),
    ]
    assert read_output_lines(tmp_path / "index") == EXPECTED_INDEX


def test_segments_are_built_incrementally_and_merged(spark, corpus, tmp_path, output):
    second_corpus = write_files(tmp_path / "later", {"d.txt": "dog dog dog"})
    main(["index-segment", corpus, f"{tmp_path}/segments", "2024/1"])
    main(["index-segment", second_corpus, f"{tmp_path}/segments", "2024/2"])
    main(["merge-segments", f"{tmp_path}/segments", output])
    assert ("dog", 6, 3, 2.0, 2) in collect_sorted_rows(
        spark.read.parquet(f"{output}/terms")
    )


def test_restart_reruns_only_incomplete_jobs(
    spark, corpus, tmp_path, output, monkeypatch
):
    def fail_after_partial_write(corpus, n_docs, folder):
        write_files(tmp_path / "output" / "tf_idf", {"part-00000": "a.txt, th"})
        raise OSError("disk full")

    partial_index_dir = write_files(
        tmp_path / "output" / "inverted_index", {"part-0": "x\t9.00,a:9;\n"}
    )
    with monkeypatch.context() as patch, pytest.raises(
        text_sequence.JobFailedError, match="tf_idf"
    ):
        patch.setattr(text_sequence, "write_tf_idf", fail_after_partial_write)
        main(["text-jobs", corpus, output])

    index_result, sort_result, tf_idf_result = text_sequence.run_text_jobs(
        spark, corpus, output
    )
    assert [index_result.reused, sort_result.reused, tf_idf_result.reused] == [
        True,
        True,
        False,
    ]
    assert read_output_lines(index_result.output) == EXPECTED_INDEX
    assert read_output_lines(sort_result.output) == EXPECTED_BY_FREQUENCY
    assert len(read_output_lines(tf_idf_result.output)) == 9
    assert read_output_lines(partial_index_dir) == ["x\t9.00,a:9;"]
    assert all(
        result.reused for result in text_sequence.run_text_jobs(spark, corpus, output)
    )
