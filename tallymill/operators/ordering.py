"""Row numbers and running totals without moving all rows, or a whole group, to a single task.

The rows are sorted into files, each holding one key range. A row's global number is its index
within its file plus the row counts of the preceding files. Only those counts, one per file, are
collected. Writing the files first also pins the range boundaries, which Spark picks by sampling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookup
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.parquet import write_sorted_partitions, write_sorted_table
from tallymill.sources.scratch import materialize, scratch_path
from tallymill.sources.text import read_lines

SortOrder = Sequence[Column | str]

SEQUENCE_ID_COLUMN = "_serial"


def _file_number() -> Column:
    """Parse the number in ``part-00012-...``, as file names sort incorrectly past 99,999 files."""
    return F.substr(F.substring_index("_metadata.file_name", "-", 2), F.lit(6)).cast(
        "int"
    )


def _materialize_sorted(
    rows: DataFrame, order: SortOrder, path: str | None = None
) -> DataFrame:
    sorted_rows = write_sorted_table(
        rows, path or scratch_path(rows.sparkSession, "sorted"), order
    )
    return sorted_rows.withColumns(
        {"_file": _file_number(), "_row": F.col("_metadata.row_index")}
    )


def materialize_with_sequence_ids(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Write sorted partitions and add `SEQUENCE_ID_COLUMN`, consecutive only within a partition."""
    sorted_rows = write_sorted_partitions(
        rows, scratch_path(rows.sparkSession, "runs"), order
    )
    file_base_id = F.shiftleft(_file_number().cast("bigint"), 40)
    return sorted_rows.withColumn(
        SEQUENCE_ID_COLUMN, file_base_id + F.col("_metadata.row_index")
    )


def _with_file_offsets(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Add a column for each named integer aggregate, holding its sum over all preceding files."""
    running_totals = [0] * len(aggregates)
    offsets = []
    for file_number, *values in sorted(
        rows.groupBy("_file").agg(*aggregates.values()).collect()
    ):
        offsets.append([file_number, *running_totals])
        running_totals = [
            total + (value or 0) for total, value in zip(running_totals, values)
        ]
    schema = ", ".join(["_file int", *(f"{name} bigint" for name in aggregates)])
    # Safe to broadcast: one small row per file is less than Spark's file listing for the same scan.
    return rows.join(
        F.broadcast(create_small_dataframe(rows.sparkSession, offsets, schema)), "_file"
    )


def number_rows(
    rows: DataFrame, order: SortOrder, name: str = "place", first: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given order."""
    with_offsets = _with_file_offsets(
        _materialize_sorted(rows, order), _before=F.count("*")
    )
    return with_offsets.select(
        *rows.columns, (F.col("_before") + F.col("_row") + first).alias(name)
    )


def running_total(rows: DataFrame, order: SortOrder, value: str) -> DataFrame:
    """Add the row number ``place`` and ``running_<value>``, an integer column's cumulative sum."""
    with_offsets = _with_file_offsets(
        _materialize_sorted(rows, order), _before=F.count("*"), _sum_before=F.sum(value)
    )
    running_window = (
        Window.partitionBy("_file")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_offsets.select(
        *rows.columns,
        (F.col("_before") + F.col("_row") + 1).alias("place"),
        (F.col("_sum_before") + F.zeroifnull(F.sum(value).over(running_window))).alias(
            f"running_{value}"
        ),
    )


def secondary_sort(
    rows: DataFrame, group_key: str, order: SortOrder, path: str | None = None
) -> DataFrame:
    """Write the rows sorted by group, then ``order``, and add the per-group row number ``place``.

    A large group spans consecutive files. If no path is given, a scratch directory is used.
    """
    sorted_rows = _materialize_sorted(rows, [group_key, *order], path)
    runs = sorted_rows.groupBy("_file", group_key).agg(
        F.min("_row").alias("_first_row"), F.count("*").alias("_length")
    )
    # Each window partition has only one row per file that the group spans.
    run_end = F.sum("_length").over(Window.partitionBy(group_key).orderBy("_file"))
    runs = materialize(runs.withColumn("_before", run_end - F.col("_length")))
    row_number = F.col("_before") + F.col("_row") - F.col("_first_row") + 1
    with_offsets = join_lookup(
        sorted_rows, runs, ["_file", group_key], rows_per_key="_length"
    )
    return with_offsets.select(*rows.columns, row_number.alias("place"))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Spark text output directory as ``(place, line)``, numbered from 1 across its files."""
    lines = read_lines(spark, path).withColumn("_file", _file_number())
    indexed_lines = lines.withColumns(
        {
            "_split": F.col("_metadata.file_block_start"),
            "_row": F.monotonically_increasing_id(),
        }
    )
    row_number_in_file = F.row_number().over(
        Window.partitionBy("_file").orderBy("_split", "_row")
    )
    with_offsets = _with_file_offsets(indexed_lines, _before=F.count("*"))
    return with_offsets.select(
        (F.col("_before") + row_number_in_file).alias("place"), "line"
    )


def range_bucket(rows: DataFrame, column: str, n_buckets: int) -> Column:
    """Return each row's 0-based bucket, splitting a numeric column at approximate quantiles."""
    boundaries = rows.approxQuantile(
        column, [bucket / n_buckets for bucket in range(1, n_buckets)], 0.01
    )
    return sum(
        ((F.col(column) > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
