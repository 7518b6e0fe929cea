"""Helpers for building small inputs and comparing results."""

import io
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import files
from tallymill.sources.frames import create_small_dataframe

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def get_shared_tables_dir(scale: str) -> str:
    """Return the directory of generated tables for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that column names, types and rows match the result of running the SQL in DuckDB."""
    with connect_duckdb(tables_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def list_part_files(output_dir: Path | str) -> list[Path]:
    """List the part files in an output directory, sorted by name."""
    return sorted(Path(output_dir).glob("part-*"))


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of an output directory in part-file order, without using Spark."""
    return (
        b"".join(file.read_bytes() for file in list_part_files(output_dir))
        .decode()
        .split("\n")[:-1]
    )


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Create a directory of text files, preserving their line endings."""
    directory.mkdir(parents=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = (tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds()}
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def create_corpus_df(spark: SparkSession, texts: dict[str, str]) -> DataFrame:
    """Create a ``(doc, line_no, text)`` DataFrame by splitting each document's text into lines."""
    rows = [
        (doc, line_no, line)
        for doc, text in texts.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    return create_small_dataframe(
        spark, rows, "doc string, line_no bigint, text string"
    )


@contextmanager
def crash_before_commit(table: str) -> Iterator[None]:
    """Simulate a crash after a table's data is written but before its journal entry commits it."""
    write_small_file = files.write_small_file

    def write_or_crash(spark, path, content):
        if f"/{table}/" in path:
            raise OSError("made-up crash")
        write_small_file(spark, path, content)

    with mock.patch.object(files, "write_small_file", write_or_crash):
        yield
