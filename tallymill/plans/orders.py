"""Queries on orders and their ship priorities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.exports import write_top_orders
from tallymill.operators import accounts, grouped, ordering
from tallymill.plans import inputs, sql
from tallymill.sources.scratch import materialize, scratch_path
from tallymill.sources.tables import load_table


def top_orders_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return all orders with the highest ship priority within each order priority."""
    lines = load_table(spark, sf_dir, "orders_tbl")
    return write_top_orders(lines, scratch_path(spark, "top_orders")).drop("line")


TOP_ORDERS_SQL = f"""
    WITH {sql.ORDERS} SELECT o_orderkey, o_orderpriority, o_shippriority FROM top_orders
"""


def export_top_orders_legacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the top orders in the legacy format and return the output lines."""
    lines = load_table(spark, sf_dir, "orders_tbl")
    return write_top_orders(
        lines, scratch_path(spark, "top_orders"), legacy=True
    ).select("line")


LEGACY_TOP_ORDER_LINES_SQL = f"""
    WITH {sql.ORDERS}
    SELECT concat(o_orderkey, o_orderpriority, -(o_shippriority::BIGINT)) AS line
    FROM top_orders WHERE o_orderpriority <> ''
"""


def group_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum ship priority per order priority and the order count at that maximum."""
    maxima = grouped.group_max(
        inputs.orders(spark, sf_dir), "o_orderpriority", "o_shippriority"
    )
    return maxima.withColumnRenamed("n_rows", "n_orders")


HIGHEST_SHIP_PRIORITIES_SQL = f"""
    WITH {sql.ORDERS}
    SELECT o_orderpriority, max(o_shippriority) AS o_shippriority_max,
           count(*) FILTER (line_id IN (SELECT line_id FROM top_orders)) AS n_at_max,
           count(*) AS n_orders
    FROM valid_orders GROUP BY o_orderpriority
"""


def secondary_sort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort, write and number the orders within each order priority by descending ship priority."""
    parsed = inputs.orders(spark, sf_dir).select("line_id", *accounts.TOP_ORDER_COLUMNS)
    # Materialize to avoid parsing every line twice, since a range sort samples its input first.
    orders = materialize(parsed)
    sort_keys = [F.desc("o_shippriority"), "o_orderkey", "line_id"]
    return ordering.secondary_sort(
        orders, "o_orderpriority", sort_keys, scratch_path(spark, "orders")
    )


ORDER_PLACES_SQL = f"""
    WITH {sql.ORDERS}
    SELECT line_id, o_orderkey, o_orderpriority, o_shippriority,
           row_number() OVER (PARTITION BY o_orderpriority
                              ORDER BY o_shippriority DESC, o_orderkey, line_id) AS place
    FROM valid_orders
"""


def top_orders_by_nation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the orders with the highest ship priority per customer nation and order priority."""
    orders = inputs.orders(spark, sf_dir)
    customers = inputs.customers(spark, sf_dir)
    return accounts.top_orders_by_nation(orders, customers)


TOP_ORDERS_BY_NATION_SQL = f"""
    WITH {sql.ORDERS}, {sql.CUSTOMERS}
    SELECT o.line_id, c_nationkey, o_orderkey, o_orderpriority, o_shippriority
    FROM valid_orders o LEFT JOIN current_customers ON o_custkey = c_custkey
    QUALIFY o_shippriority = max(o_shippriority) OVER (PARTITION BY c_nationkey, o_orderpriority)
"""
