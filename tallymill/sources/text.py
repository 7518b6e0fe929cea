"""Read and write delimited text, with output globally sorted across part files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import files

TAB = "\t"

# Readers strip a file's leading BOM, so data that starts with one needs a second to preserve it.
BYTE_ORDER_MARK = "\ufeff"

# Spark pads part numbers to five digits, so more files than this would not sort by name.
MAX_FILES = 100_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def delimited_line(columns: Sequence[Column | str], separator: str = TAB) -> Column:
    """Concatenate values into a delimited line with exactly one field per column.

    Nulls become empty fields. A separator, CR or LF inside a value is replaced with a space, or
    with an underscore if the separator contains a space. No other quoting or escaping is applied.
    """
    replacement = F.lit("_" if " " in separator else " ")
    fields = []
    for column in columns:
        field = (F.col(column) if isinstance(column, str) else column).cast("string")
        for reserved in ("\r", "\n", separator):
            field = F.replace(field, F.lit(reserved), replacement)
        fields.append(F.coalesce(field, F.lit("")))
    return F.concat_ws(separator, *fields)


def _preserve_leading_bom(line: Column) -> Column:
    partition_row_index = F.monotonically_increasing_id() % 2**33
    needs_extra_bom = (partition_row_index == 0) & line.startswith(BYTE_ORDER_MARK)
    return F.concat(F.when(needs_extra_bom, BYTE_ORDER_MARK).otherwise(""), line)


def write_sorted_lines(
    rows: DataFrame,
    path: str,
    line: Column,
    order: Sequence[Column | str],
    in_ranges: bool = False,
) -> None:
    """Write one UTF-8 line per row to a new directory, globally sorted across files in name order.

    Each file holds a range of the full sort key. If the leading key is skewed, append a
    high-cardinality column to distribute its rows across files. Set ``in_ranges`` if the input is
    already range-partitioned by the key and only needs sorting within partitions.
    """
    files.require_new_path(rows.sparkSession, path)
    n_partitions = (
        rows.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()
    )
    if n_partitions > MAX_FILES and not in_ranges:
        rows = rows.repartitionByRange(MAX_FILES, *order)
    sort = rows.sortWithinPartitions if in_ranges else rows.orderBy
    (
        sort(*order)
        .select(_preserve_leading_bom(line))
        .write.option("maxRecordsPerFile", 0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .text(path)
    )


def write_sorted_text(
    rows: DataFrame,
    path: str,
    columns: Sequence[Column | str],
    order: Sequence[Column | str],
    separator: str = TAB,
) -> None:
    """Write columns as delimited text; see `delimited_line` and `write_sorted_lines`."""
    write_sorted_lines(rows, path, delimited_line(columns, separator), order)


def parse_key_value(**types: str) -> list[Column]:
    """Parse a ``key TAB value`` line into columns given as ``key_name=type, value_name=type``."""
    (key_name, key_type), (value_name, value_type) = types.items()
    return [
        F.substring_index("line", TAB, 1).cast(key_type).alias(key_name),
        F.substring_index("line", TAB, -1).cast(value_type).alias(value_name),
    ]


def read_key_values(spark: SparkSession, path: str, **types: str) -> DataFrame:
    """Read ``key TAB value`` lines into two typed columns; see `parse_key_value`."""
    return read_lines(spark, path).select(parse_key_value(**types))
