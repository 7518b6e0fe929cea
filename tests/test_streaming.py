"""Streaming results match batch results regardless of arrival order or crashes around commits.

All records are synthetic and all crashes are simulated.
"""

from datetime import datetime
from functools import partial
from operator import attrgetter
from unittest import mock

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tallymill.cli import main
from tallymill.jobs.indexes import read_corpus_statistics, write_corpus_statistics
from tallymill.models.kmeans import Centers
from tallymill.plans import inputs, streams, words
from tallymill.plans.results import cast_decimals_to_double
from tallymill.sources import files
from tallymill.sources.exports import parse_vectors, rejected_records
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.tables import (
    EXPORT_LINES_SCHEMA,
    SCHEMAS,
    load_changes,
    load_corpus,
    load_table,
)
from tallymill.sources.versioned import spent_folders
from tallymill.streaming import exports, points, text
from tallymill.streaming.inbox import run_stream
from tests.support import assert_matches_sql, crash_before_commit, collect_sorted_rows

load_customers = partial(load_table, name="customer_tbl")
load_orders = partial(load_table, name="orders_tbl")
load_points = partial(load_table, name="point_lines")


class BatchFeeder:
    """Feeds micro-batches to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder, job_class, *arguments):
        self._spark = spark
        self._inbox = f"{folder}/inbox"
        self.open_job = partial(job_class, spark, f"{folder}/job", *arguments)

    def put(self, df) -> None:
        self._schema = df.schema
        df.write.mode("append").parquet(self._inbox)

    def run(self, job=None) -> None:
        stream = self._spark.readStream.schema(self._schema).parquet(self._inbox)
        writer = (job or self.open_job()).writer(stream)
        writer.trigger(availableNow=True).start().awaitTermination()

    def run_and_crash_before_the_checkpoint(self) -> None:
        """Commit the batch to the job's tables, then crash before checkpointing to force a replay."""
        job = self.open_job()
        commit = job.commit

        def commit_and_crash(batch, batch_id):
            commit(batch, batch_id)
            raise OSError("made-up crash")

        with mock.patch.object(job, "commit", commit_and_crash):
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self.run(job)


def deliver_with_crash(feeder: BatchFeeder, df):
    first_batch, second_batch = df.randomSplit([1.0, 1.0], seed=3)
    feeder.put(first_batch)
    feeder.run()
    feeder.put(second_batch)
    feeder.run_and_crash_before_the_checkpoint()
    feeder.run()
    return feeder.open_job()


@pytest.mark.parametrize(
    ("job_class", "load", "sql", "main_table"),
    [
        (text.WordCountStream, load_corpus, words.WORD_COUNT_SQL, "counts"),
        (text.InvertedIndexStream, load_corpus, streams.TERM_AVERAGES_SQL, "postings"),
        (
            text.IndexChangesStream,
            load_changes,
            streams.LATEST_POSTINGS_SQL,
            "index.table",
        ),
        (
            exports.NationBalanceStream,
            load_customers,
            streams.CURRENT_BALANCES_SQL,
            "customers",
        ),
        (exports.TopOrdersStream, load_orders, streams.LEADING_ORDERS_SQL, "leaders"),
        (
            exports.DailyShipPriorityStream,
            load_orders,
            streams.DAILY_ORDERS_SQL,
            "days",
        ),
    ],
    ids=["words", "index", "changes", "balances", "top_orders", "daily_orders"],
)
def test_batch_replay_is_idempotent_and_compaction_preserves_current_rows(
    spark, awkward_tables, tmp_path, job_class, load, sql, main_table
):
    job = deliver_with_crash(
        BatchFeeder(spark, tmp_path, job_class), load(spark, awkward_tables)
    )
    assert_matches_sql(cast_decimals_to_double(job.result()), sql, awkward_tables)

    table = attrgetter(main_table)(job)
    snapshot = table.read()
    job.compact()
    compacted = spark.read.parquet(*table.live_folders())
    assert collect_sorted_rows(
        compacted.select(snapshot.columns)
    ) == collect_sorted_rows(snapshot)


def test_cluster_traffic_quarantines_invalid_lines_exactly_once(
    spark, awkward_tables, tmp_path
):
    lines = load_points(spark, awkward_tables)
    centers = inputs.initial_centers(spark, awkward_tables)
    job = deliver_with_crash(
        BatchFeeder(spark, tmp_path, points.ClusterTrafficStream, centers), lines
    )
    assert_matches_sql(job.result(), streams.DAILY_TRAFFIC_SQL, awkward_tables)
    invalid = rejected_records(parse_vectors(lines))
    assert collect_sorted_rows(job.rejected.read()) == collect_sorted_rows(invalid)


def test_keyword_stream_deduplicates_redelivered_changes(
    spark, awkward_tables, tmp_path
):
    write_corpus_statistics(
        *inputs.corpus_and_size(spark, awkward_tables), f"{tmp_path}/saved"
    )
    statistics = read_corpus_statistics(spark, f"{tmp_path}/saved")
    feeder = BatchFeeder(spark, tmp_path, text.KeywordStream, statistics)
    deliver_with_crash(feeder, load_changes(spark, awkward_tables))
    feeder.put(load_changes(spark, awkward_tables))
    feeder.run()
    assert_matches_sql(
        feeder.open_job().result(), streams.CHANGE_KEYWORDS_SQL, awkward_tables
    )


def create_export_lines_df(spark, *lines: tuple[int, int, str]):
    rows = [(line_id, datetime(2024, month, 1), line) for line_id, month, line in lines]
    return create_small_dataframe(spark, rows, EXPORT_LINES_SCHEMA)


@pytest.mark.parametrize("table", ["totals", "customers"])
def test_customer_update_applies_once_after_crash_between_table_commits(
    spark, tmp_path, table
):
    feeder = BatchFeeder(spark, tmp_path, exports.NationBalanceStream)
    feeder.put(
        create_export_lines_df(spark, (1, 1, "1|A||7||10|S|n"), (2, 5, "2|B||8||1|S|n"))
    )
    feeder.run()
    nation_update = (3, 2, "1|A||8||20|S|n")
    stale_update = (4, 2, "2|B||9||5|S|n")
    feeder.put(
        create_export_lines_df(
            spark, nation_update, stale_update, (5, 2, "x|||1||1||n")
        )
    )
    with crash_before_commit(table), pytest.raises(StreamingQueryException):
        feeder.run()
    feeder.run()
    assert collect_sorted_rows(feeder.open_job().result()) == [(8, 2, 21)]
    assert collect_sorted_rows(feeder.open_job().rejected.read()) == [
        (5, "bad_key", "x|||1||1||n")
    ]


def test_centers_update_monthly_regardless_of_batch_boundaries(spark, tmp_path):
    initial_centers = Centers(np.arange(3), np.array([[0.0], [10.0], [99.0]]))
    feeder = BatchFeeder(spark, tmp_path, points.MonthlyKMeansStream, initial_centers)
    feeder.put(create_export_lines_df(spark, (1, 1, "1\t4")))
    feeder.run()
    # 6 is closer to the updated center 4 than to 10, but January still uses the initial centers.
    feeder.put(
        create_export_lines_df(spark, (2, 1, "2\t6"), (3, 2, "3\t9"), (4, 3, "4\t5.5"))
    )
    feeder.run_and_crash_before_the_checkpoint()
    feeder.run()
    assert collect_sorted_rows(feeder.open_job().result()) == [
        (0, [4.75], 2),
        (1, [7.5], 2),
        (2, [99.0], 0),
    ]

    feeder.put(create_export_lines_df(spark, (5, 1, "5\t90")))
    feeder.run()
    assert collect_sorted_rows(feeder.open_job().result())[2] == (2, [90.0], 1)


def test_crash_between_months_in_one_batch_does_not_double_count(spark, tmp_path):
    initial_centers = Centers(np.arange(2), np.array([[0.0], [10.0]]))
    feeder = BatchFeeder(spark, tmp_path, points.MonthlyKMeansStream, initial_centers)
    feeder.put(
        create_export_lines_df(spark, (1, 1, "1\t4"), (2, 2, "2\t6"), (3, 3, "3\t9"))
    )
    write_small_file = files.write_small_file

    def crash_on_third_step(spark, path, content):
        if path.endswith("3.json"):
            raise OSError("made-up crash")
        write_small_file(spark, path, content)

    with mock.patch.object(files, "write_small_file", crash_on_third_step):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            feeder.run()
    feeder.run()
    assert collect_sorted_rows(feeder.open_job().result()) == [
        (0, [5.0], 2),
        (1, [9.0], 1),
    ]


def test_run_stream_processes_only_new_files(spark, tmp_path):
    for total, line in enumerate(["a b", "a"], start=1):
        batch = create_small_dataframe(
            spark, [("doc", total, line)], SCHEMAS["corpus_lines"]
        )
        batch.write.mode("append").parquet(f"{tmp_path}/inbox")
        counts = run_stream(spark, "word-count", f"{tmp_path}/inbox", f"{tmp_path}/job")
        assert collect_sorted_rows(counts) == [("a", total), ("b", 1)]
    data_folders = set(map(str, tmp_path.glob("job/counts/data/*")))
    (live_folder,) = data_folders - set(spent_folders(spark, f"{tmp_path}/job/counts"))
    assert collect_sorted_rows(spark.read.parquet(live_folder)) == [("a", 2), ("b", 1)]
    with pytest.raises(SystemExit, match="needs a model"):
        main(["stream", "kmeans", f"{tmp_path}/inbox", f"{tmp_path}/other"])
