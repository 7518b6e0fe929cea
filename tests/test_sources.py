"""Tests for corpus directories, delimited text, catalog tables and versioned tables."""

import gzip
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.operators.joins import prefilter_by_keys
from tallymill.sources import corpus as corpus_source
from tallymill.sources import files, scratch, versioned
from tallymill.sources import text as text_source
from tallymill.sources.catalog import (
    DDL_FILE_NAME,
    dropped_afterwards,
    publish_table,
    register_result_table,
    restore_table,
)
from tallymill.sources.corpus import CorpusDirectory, read_corpus, write_corpus
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.index_text import read_index_averages, read_index_postings
from tallymill.sources.journal import Journal
from tallymill.sources.task_files import TaskFolder
from tallymill.sources.text import BYTE_ORDER_MARK, read_lines, write_sorted_text
from tests.support import (
    assert_same_rows,
    create_corpus_df,
    list_part_files,
    collect_sorted_rows,
    settings,
    write_files,
    read_output_lines,
)


def test_read_corpus_accepts_all_line_endings_and_keeps_empty_files(spark, tmp_path):
    contents = {
        "a b+%41,.txt": "1\r\n2\r3\n\n 4\x0c5",
        "empty": "",
        "_SUCCESS": "x",
        ".swp": "x",
    }
    folder = write_files(
        tmp_path / "a corpus", contents | {"_k=v": "x", "_metadata": "x"}
    )
    expected = [("a b+%41,.txt", line) for line in ["1", "2", "3", "", " 4\x0c5"]]
    assert_same_rows(read_corpus(spark, folder), [*expected, ("empty", None)])
    assert collect_sorted_rows(CorpusDirectory(spark, folder).listing()) == [
        ("a b+%41,.txt",),
        ("empty",),
    ]


@hypothesis_settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("ab %+,;=é#?*[{", min_size=1, max_size=6),
        st.lists(
            st.text(st.characters(codec="utf-8", exclude_characters="\r\n")), min_size=1
        ),
        min_size=6,
    )
)
def test_corpus_write_read_round_trip(spark, tmp_path_factory, documents):
    corpus = create_corpus_df(
        spark, {name: "\n".join(lines) for name, lines in documents.items()}
    )
    folder = tmp_path_factory.mktemp("trip") / "new corpus"
    write_corpus(corpus.select("doc").distinct(), corpus, str(folder))
    assert sorted(file.name for file in folder.iterdir()) == sorted(documents)
    assert_same_rows(read_corpus(spark, str(folder)), corpus.drop("line_no").collect())


def test_files_spark_would_skip_or_decompress_are_read_as_plain_text(spark, tmp_path):
    names = ["notes.gz", "x.bz2", "X.ZSTD", "draft._COPYING_", "a %41.gz", "plain"]
    corpus = create_corpus_df(
        spark, {name: f"{BYTE_ORDER_MARK}{name}\n\né" for name in names}
    )
    listing = create_small_dataframe(
        spark, [[name] for name in [*names, "empty.gz"]], "doc string"
    )
    write_corpus(listing, corpus, f"{tmp_path}/out")
    (tmp_path / "out" / "subfolder").mkdir()
    expected = [*corpus.drop("line_no").collect(), ("empty.gz", None)]
    assert_same_rows(read_corpus(spark, f"{tmp_path}/out"), expected)
    assert collect_sorted_rows(
        CorpusDirectory(spark, f"{tmp_path}/out").listing()
    ) == collect_sorted_rows(listing)


def test_raw_reader_splits_lines_like_spark_across_buffer_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_source, "BYTES_PER_READ", 2)
    content = "1\r\n22\r\n3\r\r\n\n\ré😀\r4"
    lines = read_corpus(
        spark, write_files(tmp_path / "in", {"a": content, "a.gz": content})
    )
    expected = ["1", "22", "3", "", "", "", "é😀", "4"]
    assert_same_rows(
        lines, [(name, line) for name in ("a", "a.gz") for line in expected]
    )


def test_read_corpus_decompresses_files_when_enabled(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    lines = read_corpus(spark, str(tmp_path), decompress=True)
    assert collect_sorted_rows(lines) == [("a.gz", "one"), ("a.gz", "two")]


def test_task_folder_uses_session_s3_config(spark, monkeypatch):
    monkeypatch.setattr(files, "qualified", lambda spark, path: path)
    # The credentials and bucket are dummy test values.
    s3_config = {
        "access.key": "id",
        "secret.key": "secret",
        "endpoint.region": "eu-north-1",
    }
    with settings(
        spark, {f"fs.s3a.{name}": value for name, value in s3_config.items()}
    ):
        folder = TaskFolder.of(spark, "s3a://made-up/a corpus")
    filesystem, path = folder.open()
    assert (filesystem.region, path) == ("eu-north-1", "made-up/a corpus")
    assert folder.settings["secret_key"] == "secret" and "secret" not in repr(folder)


@pytest.mark.usefixtures("many_partitions")
def test_sorted_text_limits_file_count_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_source, "MAX_FILES", 2)
    write_sorted_text(spark.range(100), f"{tmp_path}/out", ["id"], [F.desc("id")])
    assert len(list_part_files(tmp_path / "out")) == 2
    assert read_output_lines(tmp_path / "out") == [
        str(number) for number in reversed(range(100))
    ]


def test_write_corpus_preserves_line_order_in_long_document(spark, tmp_path):
    lines = spark.range(10_000).repartition(7)
    corpus = lines.selectExpr("'long' AS doc", "id AS line_no", "string(id) AS text")
    write_corpus(
        create_small_dataframe(spark, [["long"]], "doc string"),
        corpus,
        str(tmp_path / "out"),
    )
    assert (tmp_path / "out" / "long").read_text() == "".join(
        f"{n}\n" for n in range(10_000)
    )


def test_write_corpus_rejects_path_traversal(spark, tmp_path):
    corpus = create_corpus_df(spark, {"../escaped": "text"})
    with pytest.raises(Exception, match="Not a file name"):
        write_corpus(corpus.select("doc"), corpus, str(tmp_path / "out"))
    assert not (tmp_path / "escaped").exists()


@pytest.mark.parametrize(
    ("separator", "expected"),
    [
        ("\t", ["\tx|y", "9\t", '10\t"a b  c']),
        ("|", ["|x y", "9|", '10|"a\tb  c']),
        (" ", [" x|y", "9 ", '10 "a\tb__c']),
    ],
)
def test_sorted_text_always_has_one_field_per_column(
    spark, tmp_path, separator, expected
):
    df = create_small_dataframe(
        spark, [(10, '"a\tb\r\nc'), (9, None), (None, "x|y")], "k int, v string"
    )
    write_sorted_text(df, str(tmp_path / "out"), ["k", "v"], ["k"], separator)
    assert read_output_lines(tmp_path / "out") == expected
    with pytest.raises(FileExistsError):
        write_sorted_text(df, str(tmp_path / "out"), ["k"], ["k"])


@pytest.mark.usefixtures("many_partitions")
def test_bom_in_data_is_preserved_at_start_of_file(spark, tmp_path):
    bom_rows = [(f"{BYTE_ORDER_MARK}{n}",) for n in range(20)]
    write_sorted_text(
        create_small_dataframe(spark, bom_rows, "v string"),
        f"{tmp_path}/out",
        ["v"],
        ["v"],
    )
    assert_same_rows(read_lines(spark, f"{tmp_path}/out"), bom_rows)


def test_result_table_is_external_and_reads_text_verbatim(spark, tmp_path):
    terms = ['"a', '""', "\\N", "null", "#x", "\x00a", "\x0b", "a\\"]
    folder = write_files(
        tmp_path / "an output", {"part-0": "".join(f"{t};1\n" for t in terms)}
    )
    register_result_table(
        spark, "literal_terms", folder, "term string, n int", separator=";"
    )
    assert_same_rows(
        spark.sql("SELECT * FROM literal_terms"), [(term, 1) for term in terms]
    )
    assert spark.catalog.getTable("literal_terms").tableType == "EXTERNAL"
    spark.sql("DROP TABLE literal_terms")
    assert len(read_output_lines(folder)) == len(terms)


def test_table_publish_restore_round_trip(spark, tmp_path):
    texts = [
        "",
        None,
        " a ",
        '"',
        '""',
        'a"b\\"',
        "\\",
        "\\N",
        "NULL",
        "#x",
        BYTE_ORDER_MARK,
    ]
    rows = [*enumerate(texts), (None, "a\tb")]
    folder = f"{tmp_path}/it's 100% $x"
    publish_table(
        create_small_dataframe(spark, rows, "n int, text string"), "kept", folder
    )
    assert not spark.catalog.tableExists("kept")
    with dropped_afterwards(spark, restore_table(spark, folder)):
        assert restore_table(spark, folder) == "kept"
        assert_same_rows(spark.table("kept"), [*rows[:-1], (None, "a b")])

        publish_table(spark.range(1), "kept", f"{tmp_path}/rival")
        with pytest.raises(FileExistsError, match="already called"):
            restore_table(spark, f"{tmp_path}/rival")
    incomplete_folder = write_files(
        tmp_path / "half", {DDL_FILE_NAME: Path(folder, DDL_FILE_NAME).read_text()}
    )
    with pytest.raises(FileNotFoundError, match="half written"):
        restore_table(spark, incomplete_folder)


# These index lines are intentionally malformed.
@pytest.mark.parametrize(
    ("read", "line"),
    [
        (read_index_averages, ""),
        (read_index_averages, "cat\tmany,a:1;"),
        (read_index_averages, "cat\t1.5x,a:1;"),
        (read_index_postings, "cat\t1.00,"),
        (read_index_postings, "cat\t1.00,a:1;b:2"),
        (read_index_postings, "cat\t1.00,a:x;b:2;"),
    ],
)
def test_malformed_index_line_raises(spark, tmp_path, read, line):
    contents = {"part-0": f"dog\t1.00,a:1;\n{line}\n", "_SUCCESS": ""}
    folder = write_files(tmp_path / "index", contents)
    with pytest.raises(Exception, match="Malformed index line"):
        read(spark, folder).count()


def test_reads_very_long_index_line(spark, tmp_path):
    line = "the\t1.00," + "".join(f"doc;{n}, x:1;" for n in range(200_000))
    folder = write_files(tmp_path / "index", {"part-0": line, "_SUCCESS": ""})
    assert read_index_postings(spark, folder).count() == 200_000


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scoped_file = Path(
            urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_journal_ignores_partial_entries_and_detects_write_conflicts(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    assert first_writer.latest() is None
    first_writer.append({"step": 1})
    with pytest.raises(FileExistsError):
        second_writer.append({"step": "rival"})
    (tmp_path / "0000000002.json").write_text('{"step": ')
    assert second_writer.latest() == {"step": 1}
    second_writer.append({"step": 2})
    assert first_writer.latest() == {"step": 2}


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_merged_table_compacts_and_skips_duplicate_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)
    table = versioned.MergedTable(spark, str(tmp_path), "key string, n bigint", add_up)
    assert collect_sorted_rows(table.read()) == []
    batch = create_small_dataframe(spark, [("a", 1)], "key string, n int")
    unmerged_counts = []
    for batch_id in (0, 0, 1, 2, 2, 3, 4):
        table.append(batch, batch_id)
        unmerged_counts.append(table.read_unmerged().count())
    assert unmerged_counts == [1, 1, 1, 2, 2, 1, 2]

    snapshot = table.read()
    table.compact()
    table.append(batch, batch_id=4)
    assert collect_sorted_rows(spark.read.parquet(*table.live_folders())) == [("a", 5)]
    table.append(batch)
    assert collect_sorted_rows(snapshot) == [("a", 5)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("n_keys", [3, 500])
def test_prefilter_by_keys_enables_data_skipping_on_merged_table(
    spark, tmp_path, n_keys
):
    table = versioned.MergedTable(
        spark, str(tmp_path), "key bigint, n bigint", add_up, ["key"]
    )
    table.append(spark.range(40_000).selectExpr("id * 7919 % 40000 AS key", "1 AS n"))
    table.compact()
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        filtered = prefilter_by_keys(table.read(), spark.range(n_keys).toDF("key"))
        assert len(filtered.collect()) == n_keys
    scan = filtered._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 40_000 / 3


def test_failed_write_leaves_partitioned_table_unchanged(spark, tmp_path):
    schema = "n int, part string"
    table = versioned.PartitionedTable(spark, str(tmp_path), schema, "part", key="n")
    table.replace_partitions(
        ["a:1", "b"], create_small_dataframe(spark, [(1, "a:1"), (2, "b")], schema)
    )
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(
            ["b"], table.read().withColumn("n", F.raise_error("lost"))
        )
    assert collect_sorted_rows(table.read()) == [(1, "a:1"), (2, "b")]
    table.replace_partitions(
        ["a:1", "c"], create_small_dataframe(spark, [(3, "c")], schema)
    )
    assert collect_sorted_rows(table.read()) == [(2, "b"), (3, "c")]
    assert sorted(Path(folder).name for folder in table.live_folders()) == [
        "part=b",
        "part=c",
    ]
