"""Queries that apply the generic operators to typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import grouped
from tallymill.operators.ordering import read_numbered_lines
from tallymill.plans.results import cast_decimals_to_double
from tallymill.sources import text
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_table


def group_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum balances per nation; the result is deterministic regardless of row order."""
    customers = load_table(spark, sf_dir, "customer")
    return cast_decimals_to_double(
        grouped.group_sum(customers, "c_nationkey", "c_acctbal")
    )


BALANCE_SUMS_SQL = """
    SELECT c_nationkey,
           sum(if(isfinite(c_acctbal), c_acctbal, NULL)::VARCHAR::DECIMAL(38, 2))::DOUBLE
               AS c_acctbal_sum
    FROM customer GROUP BY ALL
"""


def top_per_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line items with the largest quantity in each order, including ties."""
    line_items = load_table(spark, sf_dir, "lineitem")
    line_items = line_items.select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity"
    )
    return grouped.top_per_group(line_items, "l_orderkey", "l_quantity")


LARGEST_LINE_ITEMS_SQL = """
    SELECT l_orderkey, l_linenumber, l_partkey, l_quantity FROM lineitem WHERE NOT isnan(l_quantity)
    QUALIFY l_quantity = max(l_quantity) OVER (PARTITION BY l_orderkey)
"""


def write_sorted_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write customers as text sorted by nation and customer key, and return the numbered lines."""
    output_path = scratch_path(spark, "customers")
    columns = ["c_nationkey", "c_custkey", "c_name", "c_mktsegment"]
    text.write_sorted_text(
        load_table(spark, sf_dir, "customer"), output_path, columns, columns[:2]
    )
    return read_numbered_lines(spark, output_path)


SORTED_CUSTOMER_LINES_SQL = r"""
    SELECT row_number() OVER (ORDER BY c_nationkey NULLS FIRST, c_custkey) AS place,
           concat(c_nationkey, chr(9), c_custkey, chr(9),
                  regexp_replace(c_name, '[\t\r\n]', ' ', 'g'), chr(9),
                  regexp_replace(c_mktsegment, '[\t\r\n]', ' ', 'g')) AS line
    FROM customer
"""
