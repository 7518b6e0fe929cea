"""External SQL tables over the text output of jobs.

Spark's default catalog is in memory and is lost when the application exits. To persist a table,
its ``CREATE TABLE`` statement is saved as ``_table.sql`` in the table directory, from which any
session can restore it.
"""

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import files
from tallymill.sources.text import TAB

DDL_FILE_NAME = "_table.sql"

# The CSV reader requires a quote character, so use one that cannot appear within a line.
_UNQUOTED_CSV_OPTIONS = {"quote": "\r"}
# Quoting every field and using a null marker that no value can contain preserves empty strings.
_QUOTED_CSV_OPTIONS = {"sep": TAB, "quote": '"', "escape": '"', "nullValue": TAB}
_CREATE_TABLE_PREFIX = "CREATE TABLE IF NOT EXISTS"
_TABLE_NAME_PATTERN = r"\w+(?:\.\w+)*"


def _to_sql_literal(text: str) -> str:
    return (
        "'"
        + re.sub(r"[\\'$\x00-\x1f]", lambda match: f"\\u{ord(match[0]):04x}", text)
        + "'"
    )


def _build_table_ddl(
    spark: SparkSession, name: str, path: str, schema: str, options: Mapping[str, str]
) -> str:
    if not re.fullmatch(_TABLE_NAME_PATTERN, name):
        raise ValueError(f"Not a table name: {name!r}")
    options_sql = ", ".join(
        f"{option} {_to_sql_literal(value)}" for option, value in options.items()
    )
    location = _to_sql_literal(files.qualified(spark, path))
    return (
        f"{_CREATE_TABLE_PREFIX} {name} ({schema})\nUSING csv OPTIONS ({options_sql}, mode 'FAILFAST')\n"
        f"LOCATION {location}\nCOMMENT {location}\n"
    )


def _create_table(spark: SparkSession, ddl: str) -> str:
    match = re.match(f"{_CREATE_TABLE_PREFIX} ({_TABLE_NAME_PATTERN}) ", ddl)
    if not match:
        raise ValueError(f"A table's definition must start with {_CREATE_TABLE_PREFIX}")
    spark.sql(ddl)
    if (
        f"COMMENT {_to_sql_literal(spark.catalog.getTable(match[1]).description or '')}"
        not in ddl
    ):
        raise FileExistsError(f"Another table is already called {match[1]}")
    return match[1]


def register_result_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    separator: str = TAB,
    save: bool = False,
) -> None:
    """Register a directory of delimited text as an external table. Dropping it keeps the files.

    Quotes and backslashes are read literally, and empty fields are read as null. With ``save``,
    the DDL is also written to the directory for `restore_table`.
    """
    ddl = _build_table_ddl(
        spark, name, path, schema, {"sep": separator, **_UNQUOTED_CSV_OPTIONS}
    )
    if save:
        files.write_small_file(spark, f"{path}/{DDL_FILE_NAME}", ddl)
    _create_table(spark, ddl)


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Write a DataFrame to a new directory as quoted TSV, along with its table DDL.

    Each tab, CR or LF within a value is replaced by a space. All other text round-trips unchanged.
    """
    files.require_new_path(df.sparkSession, path)
    schema = df.schema.toNullable().toDDL()
    ddl = _build_table_ddl(df.sparkSession, name, path, schema, _QUOTED_CSV_OPTIONS)
    string_cols = [column for column, dtype in df.dtypes if dtype == "string"]
    sanitized = df.withColumns(
        {column: F.translate(column, "\t\r\n", "   ") for column in string_cols}
    )
    sanitized.write.csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_QUOTED_CSV_OPTIONS,
    )
    files.write_small_file(df.sparkSession, f"{path}/{DDL_FILE_NAME}", ddl)


def restore_table(spark: SparkSession, path: str) -> str:
    """Register a table from the DDL saved in an output directory, and return its name.

    Restoring is idempotent. Incomplete output is rejected.
    """
    if not files.is_write_complete(spark, path) or not files.exists(
        spark, f"{path}/{DDL_FILE_NAME}"
    ):
        raise FileNotFoundError(f"{path} is half written, or was not saved as a table")
    return _create_table(spark, files.read_small_file(spark, f"{path}/{DDL_FILE_NAME}"))


def generate_table_name(prefix: str) -> str:
    """Generate a unique table name with the given prefix."""
    return f"{prefix}_{uuid.uuid4().hex}"


@contextmanager
def dropped_afterwards(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield the name of an external table, and drop the table on exit.

    A query planned inside the context can still run afterwards, since the files are not deleted.
    """
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")


def temporary_result_table(
    spark: SparkSession, path: str, schema: str
) -> AbstractContextManager[str]:
    """Register a uniquely named result table; the context yields its name and drops it on exit."""
    name = generate_table_name("result")
    register_result_table(spark, name, path, schema)
    return dropped_afterwards(spark, name)
