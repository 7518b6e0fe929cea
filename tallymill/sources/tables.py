"""Input tables for the named queries, stored in a directory as one ``<name>.parquet`` per table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_LINES_SCHEMA = "line_id bigint, landed_at timestamp_ntz, line string"

SCHEMAS = {
    "corpus_files": "file_name string, modified_at timestamp_ntz, genre string",
    "corpus_lines": "file_name string, line_no bigint, line string",
    "corpus_changes": (
        "change_id bigint, file_name string, changed_at timestamp_ntz, deleted boolean, body string"
    ),
    "search_requests": "request_id bigint, request string",
    "customer_tbl": EXPORT_LINES_SCHEMA,
    "orders_tbl": EXPORT_LINES_SCHEMA,
    "point_lines": EXPORT_LINES_SCHEMA,
    "center_lines": "line_id bigint, line string",
}

# Operators expect the document name in ``doc`` and its content in ``text``, regardless of source.
RENAMED_COLUMNS = {
    "corpus_files": {"file_name": "doc"},
    "corpus_lines": {"file_name": "doc", "line": "text"},
    "corpus_changes": {"file_name": "doc"},
}

# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 128 * 2**20


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    df = reader.parquet(f"{folder}/{name}.parquet")
    return df.withColumnsRenamed(RENAMED_COLUMNS.get(name, {}))


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema."""
    df = spark.readStream.schema(SCHEMAS[name]).parquet(input_dir)
    return df.withColumnsRenamed(RENAMED_COLUMNS.get(name, {}))


def ensure_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan that would use at most half the cores. Larger inputs are not shuffled.

    The check uses only file listing metadata and does not trigger a Spark job.
    """
    half_cores = df.sparkSession.sparkContext.defaultParallelism / 2
    n_bytes = (
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    if (
        n_bytes > half_cores * _ROW_GROUP_BYTES
        or len(df._jdf.inputFiles()) > half_cores
    ):
        return df
    return df.repartition(round(2 * half_cores), *keys)


def load_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Load the corpus as ``(doc, line_no, text)``, one row per line."""
    corpus_df = load_table(spark, folder, "corpus_lines")
    # Co-locate adjacent lines so partial aggregation does most counting before the next shuffle.
    return ensure_parallelism(corpus_df, "doc", F.shiftright("line_no", 9))


def load_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Load the corpus file listing as ``(doc, modified_at, genre)``, including hidden entries."""
    return load_table(spark, folder, "corpus_files")


def load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the change feed as ``(change_id, doc, changed_at, deleted, body)``."""
    return load_table(spark, folder, "corpus_changes")
