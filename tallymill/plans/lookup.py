"""Look up and run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    balances,
    clustering,
    document_models,
    estimates,
    exports,
    index,
    orders,
    scoring,
    search,
    streams,
    tables,
    words,
)
from tallymill.sources import files
from tallymill.sources.parquet import write_table

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    words,
    index,
    scoring,
    search,
    document_models,
    estimates,
    exports,
    balances,
    orders,
    tables,
    clustering,
    streams,
)


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, tables_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a directory of tables.

    If ``output`` is given, the full result is written to that directory as Parquet.
    """
    queries = get_named_queries()
    if name not in queries:
        raise ValueError(
            f"No query is called {name!r}; choose from {', '.join(sorted(queries))}"
        )
    if output is None:
        return queries[name](spark, tables_dir)
    files.require_new_path(spark, output)
    return write_table(queries[name](spark, tables_dir), output)
