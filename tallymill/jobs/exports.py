"""Jobs that process raw text exports: balances, top orders and validation.

Invalid lines are quarantined with their rejection reasons as Parquet in ``<output>/_rejected``.
Readers of the output directory skip it because of the leading underscore.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import shortest_text
from tallymill.operators.accounts import TOP_ORDER_COLUMNS, nation_balances, top_orders
from tallymill.sources import exports, files
from tallymill.sources.catalog import (
    publish_table,
    register_result_table,
    restore_table,
)
from tallymill.sources.frames import create_small_dataframe
from tallymill.sources.parquet import write_table
from tallymill.sources.scratch import materialize, scratch_scope
from tallymill.sources.text import (
    delimited_line,
    read_lines,
    write_sorted_lines,
    write_sorted_text,
)

REJECTED_DIR = "_rejected"
BALANCE_TABLE_SCHEMA = "c_nationkey string, c_acctbal_sum string"


def write_nation_balance(lines: DataFrame, output: str, strict: bool = False) -> None:
    """Write ``c_nationkey TAB sum`` lines in numeric key order."""
    with files.drafted(lines.sparkSession, output) as staging_dir, scratch_scope():
        parsed = exports.parse_customers(lines, strict)
        customers, rejected = exports.split_valid_and_rejected(
            parsed, ["c_nationkey", "c_acctbal"]
        )
        columns = ["c_nationkey", shortest_text(F.col("c_acctbal_sum").cast("double"))]
        write_sorted_text(
            nation_balances(customers), staging_dir, columns, order=["c_nationkey"]
        )
        write_table(rejected, f"{staging_dir}/{REJECTED_DIR}")


def run_nation_balance(
    spark: SparkSession,
    customers: str,
    output: str,
    strict: bool = False,
    table: str | None = None,
) -> None:
    """Sum the account balances in a customer export by nation.

    If a table name is given, the output is also registered as an external table with two string
    columns. Without a metastore the table is session-scoped, so its definition is saved as well.
    """
    write_nation_balance(read_lines(spark, customers), output, strict)
    if table:
        register_result_table(spark, table, output, BALANCE_TABLE_SCHEMA, save=True)


def write_top_orders(
    lines: DataFrame, output: str, strict: bool = False, legacy: bool = False
) -> DataFrame:
    """Write the top orders sorted bytewise by priority, and return them with a ``line`` column.

    Each line contains the tab-separated order key, order priority and ship priority. The legacy
    format has no delimiter, negates the ship priority and excludes empty order priorities.
    """
    files.require_new_path(lines.sparkSession, output)
    # A unique row id allows even identical lines to be partitioned across multiple output files.
    parsed = exports.parse_orders(lines, strict).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    orders, rejected = exports.split_valid_and_rejected(
        parsed, [*TOP_ORDER_COLUMNS, "serial"]
    )
    top_df = top_orders(orders)
    line = delimited_line(TOP_ORDER_COLUMNS)
    if legacy:
        top_df = top_df.filter(F.col("o_orderpriority") != "")
        line = F.concat(
            "o_orderkey", "o_orderpriority", -F.col("o_shippriority").cast("bigint")
        )
    with files.drafted(lines.sparkSession, output) as staging_dir:
        write_sorted_lines(
            top_df, staging_dir, line, order=["o_orderpriority", "o_orderkey", "serial"]
        )
        write_table(rejected, f"{staging_dir}/{REJECTED_DIR}")
    return top_df.select(*TOP_ORDER_COLUMNS, line.alias("line"))


def run_top_orders(
    spark: SparkSession,
    orders: str,
    output: str,
    strict: bool = False,
    legacy: bool = False,
) -> None:
    """Find the orders with the highest ship priority within each order priority."""
    with scratch_scope():
        write_top_orders(read_lines(spark, orders), output, strict, legacy)


def publish_results(
    customer_lines: DataFrame, order_lines: DataFrame, output: str, prefix: str = ""
) -> None:
    """Publish ``<output>/nation_balance`` and ``<output>/top_orders`` as tables of those names."""
    spark = customer_lines.sparkSession
    files.require_new_path(spark, output)
    with scratch_scope():
        orders = materialize(
            exports.read_orders(spark, order_lines).select(*TOP_ORDER_COLUMNS)
        )
        balances = nation_balances(exports.read_customers(spark, customer_lines))
        for name, df in {
            "nation_balance": balances,
            "top_orders": top_orders(orders),
        }.items():
            publish_table(df, prefix + name, f"{output}/{name}")


def run_publish_results(
    spark: SparkSession, customers: str, orders: str, output: str, prefix: str = ""
) -> None:
    """Save the nation balances and top orders from the two exports as persistent SQL tables."""
    publish_results(
        read_lines(spark, customers), read_lines(spark, orders), output, prefix
    )


def run_sql(
    spark: SparkSession, outputs: str, statement: str = "SHOW TABLES"
) -> DataFrame:
    """Restore tables from a comma-separated list of output directories and run a SQL statement."""
    for output in outputs.split(","):
        restore_table(spark, output)
    return spark.sql(statement)


class ExportSource(NamedTuple):
    """The raw lines of an export and the ``parse_*`` function that validates them."""

    name: str
    lines: DataFrame
    parse: Callable[[DataFrame], DataFrame]


class QuarantineResult(NamedTuple):
    """Rejected ``lines (source, [line_id,] reason, line)`` and a ``report`` of counts by source."""

    lines: DataFrame
    report: DataFrame


def write_quarantine(sources: Sequence[ExportSource], output: str) -> QuarantineResult:
    """Write the invalid lines of the exports to ``<output>/lines``, and the read, accepted and
    rejected counts for each source to ``<output>/report``.
    """
    if not sources:
        raise ValueError("Name at least one export to validate")
    spark = sources[0].lines.sparkSession
    files.require_new_path(spark, output)
    rejected_dfs = (
        exports.rejected_records(parse(lines)).select(F.lit(name).alias("source"), "*")
        for name, lines, parse in sources
    )
    quarantined = write_table(
        reduce(lambda a, b: a.unionByName(b), rejected_dfs), f"{output}/lines"
    )

    rejected_by_source = dict(quarantined.groupBy("source").count().collect())
    counts = []
    for source in sources:
        n_read = source.lines.count()
        n_rejected = rejected_by_source.get(source.name, 0)
        counts.append((source.name, n_read, n_read - n_rejected, n_rejected))
    schema = "source string, n_read bigint, n_accepted bigint, n_rejected bigint"
    return QuarantineResult(
        quarantined,
        write_table(create_small_dataframe(spark, counts, schema), f"{output}/report"),
    )


def run_validation(
    spark: SparkSession,
    output: str,
    customers: str | None = None,
    orders: str | None = None,
    points: str | None = None,
    dimension: int = exports.DEFAULT_DIMENSION,
) -> DataFrame:
    """Quarantine the invalid lines of the given exports and report the counts."""
    source_specs = [
        ("customers", customers, exports.parse_customers),
        ("orders", orders, exports.parse_orders),
        ("points", points, partial(exports.parse_vectors, dimension=dimension)),
    ]
    sources = [
        ExportSource(name, read_lines(spark, path), parse)
        for name, path, parse in source_specs
        if path
    ]
    return write_quarantine(sources, output).report
