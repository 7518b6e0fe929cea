"""Parquet writers that fail if the path exists and return a DataFrame over the written files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame without repartitioning it."""
    df.write.parquet(path)
    return _read_back(df, path)


def write_partitioned_table(
    df: DataFrame, path: str, partition_col: str, spread_by: str | None = None
) -> DataFrame:
    """Write the DataFrame partitioned by ``partition_col``.

    By default, each task writes one file per partition value it holds, which suits low-cardinality
    columns. Set ``spread_by`` to a high-cardinality column to repartition by range first, so small
    partitions produce a single file while large ones are still written by multiple tasks.
    """
    output_df = df.repartitionByRange(partition_col, spread_by) if spread_by else df
    output_df.write.partitionBy(partition_col).parquet(path)
    return _read_back(df, path).select(df.columns)


def write_sorted_partitions(
    df: DataFrame, path: str, order: Sequence[Column | str]
) -> DataFrame:
    """Sort within partitions and write one file per partition."""
    df.sortWithinPartitions(*order).write.option("maxRecordsPerFile", 0).parquet(path)
    return _read_back(df, path)


def write_sorted_table(
    df: DataFrame, path: str, order: Sequence[Column | str], in_ranges: bool = False
) -> DataFrame:
    """Write globally sorted output with one file per key range.

    Filters on the leading sort key can skip files outside their range. Set ``in_ranges`` if the
    input is already range-partitioned by the key and only needs sorting within partitions.
    """
    if in_ranges:
        return write_sorted_partitions(df, path, order)
    df.orderBy(*order).write.option("maxRecordsPerFile", 0).parquet(path)
    return _read_back(df, path)
