"""Reports over the valid records of the customer and orders exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import exact_sum
from tallymill.operators.grouped import latest_per_key, top_per_large_group
from tallymill.operators.joins import join_lookup
from tallymill.sources.scratch import materialize

# The most recently ingested record for a key is current; the line number breaks ties.
RECORD_VERSION_COLUMNS = ("landed_at", "line_id")

TOP_ORDER_COLUMNS = ("o_orderkey", "o_orderpriority", "o_shippriority")


def _sum_balance(condition: Column | None = None) -> Column:
    amount = F.col("c_acctbal")
    return exact_sum(
        amount if condition is None else F.when(condition, amount).otherwise(0)
    )


def nation_balances(customers: DataFrame) -> DataFrame:
    """Return ``(c_nationkey, c_acctbal_sum)`` over all records, exact to the cent."""
    return customers.groupBy("c_nationkey").agg(_sum_balance().alias("c_acctbal_sum"))


def current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest record for each customer, excluding records with a null key."""
    return latest_per_key(
        customers.filter(F.isnotnull("c_custkey")), "c_custkey", RECORD_VERSION_COLUMNS
    )


def reconcile_balances(customers: DataFrame) -> DataFrame:
    """Break down each nation's total balance into current, null-key and superseded records.

    Each record counts towards the nation on that record, even if the customer has since moved.
    """
    overall_totals = customers.groupBy("c_nationkey").agg(
        F.count("*").alias("n_lines"),
        _sum_balance().alias("total"),
        _sum_balance(F.isnull("c_custkey")).alias("keyless_total"),
    )
    current_totals = (
        current_customers(
            customers.select(
                "c_custkey", *RECORD_VERSION_COLUMNS, "c_nationkey", "c_acctbal"
            )
        )
        .groupBy("c_nationkey")
        .agg(F.count("*").alias("n_current"), _sum_balance().alias("current_total"))
    )
    current_total = F.zeroifnull("current_total")
    return overall_totals.join(current_totals, "c_nationkey", "left").select(
        "c_nationkey",
        "n_lines",
        F.zeroifnull("n_current").alias("n_current"),
        "total",
        current_total.alias("current_total"),
        "keyless_total",
        (F.col("total") - current_total - F.col("keyless_total")).alias(
            "superseded_total"
        ),
    )


def top_orders(orders: DataFrame) -> DataFrame:
    """Return the orders with the highest ship priority per order priority, including ties."""
    return top_per_large_group(orders, "o_orderpriority", "o_shippriority")


def top_orders_by_nation(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the top orders per order priority and customer's current nation (null if unknown)."""
    customer_nations = current_customers(
        customers.select("c_custkey", *RECORD_VERSION_COLUMNS, "c_nationkey")
    )
    customer_nations = materialize(
        customer_nations.select(F.col("c_custkey").alias("o_custkey"), "c_nationkey")
    )
    orders = materialize(orders.select("line_id", "o_custkey", *TOP_ORDER_COLUMNS))
    orders_with_nation = materialize(
        join_lookup(orders, customer_nations, "o_custkey", "left").select(
            "line_id", "c_nationkey", *TOP_ORDER_COLUMNS
        )
    )
    return top_per_large_group(
        orders_with_nation, ["c_nationkey", "o_orderpriority"], "o_shippriority"
    )
