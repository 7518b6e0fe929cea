"""Queries on customer account balances."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.exports import (
    BALANCE_TABLE_SCHEMA,
    publish_results,
    write_nation_balance,
)
from tallymill.operators.accounts import nation_balances, reconcile_balances
from tallymill.plans import inputs, sql
from tallymill.plans.results import cast_decimals_to_double
from tallymill.sources.catalog import (
    dropped_afterwards,
    restore_table,
    temporary_result_table,
    generate_table_name,
)
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_table
from tallymill.sources.text import read_key_values, write_sorted_text


def _write_balances(spark: SparkSession, sf_dir: str) -> str:
    output = scratch_path(spark, "nation_balance")
    write_nation_balance(load_table(spark, sf_dir, "customer_tbl"), output)
    return output


def nation_balance_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each nation's total balance as text and read it back."""
    output = _write_balances(spark, sf_dir)
    return read_key_values(spark, output, c_nationkey="int", c_acctbal_sum="double")


NATION_BALANCES_SQL = f"""
    WITH {sql.CUSTOMERS}
    SELECT c_nationkey, sum(c_acctbal)::DOUBLE AS c_acctbal_sum FROM customers GROUP BY ALL
"""


def balance_result_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the written totals as an external table with two string columns, and query it."""
    with temporary_result_table(
        spark, _write_balances(spark, sf_dir), BALANCE_TABLE_SCHEMA
    ) as balances:
        return spark.sql(
            f"SELECT *, CAST(c_acctbal_sum AS DOUBLE) AS total FROM {balances}"
        )


PUBLISHED_BALANCES_SQL = f"""
    SELECT c_nationkey::VARCHAR AS c_nationkey,
           if(abs(total) < 1e7, total::VARCHAR,
              printf('%.14e', total).split_part('e', 1)::DOUBLE
              || 'E' || floor(log10(greatest(abs(total), 1)))::INT) AS c_acctbal_sum,
           total
    FROM ({NATION_BALANCES_SQL}) totals(c_nationkey, total)
"""


def result_tables_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the balances and top orders, restore both tables from their files, and query them."""
    output = scratch_path(spark, "published")
    raw_exports = (
        load_table(spark, sf_dir, name) for name in ("customer_tbl", "orders_tbl")
    )
    publish_results(*raw_exports, output, prefix=f"{generate_table_name('published')}_")
    with (
        dropped_afterwards(
            spark, restore_table(spark, f"{output}/nation_balance")
        ) as balances,
        dropped_afterwards(
            spark, restore_table(spark, f"{output}/top_orders")
        ) as orders,
    ):
        return spark.sql(f"""
            SELECT 'nation_balance' AS result_name, c_nationkey,
                   CAST(c_acctbal_sum AS DOUBLE) AS c_acctbal_sum,
                   NULL AS o_orderkey, NULL AS o_orderpriority, NULL AS o_shippriority
            FROM {balances}
            UNION ALL
            SELECT 'top_orders', NULL, NULL, o_orderkey, o_orderpriority, o_shippriority
            FROM {orders}
        """)


RESTORED_RESULTS_SQL = f"""
    SELECT 'nation_balance' AS result_name, * FROM ({NATION_BALANCES_SQL})
    UNION ALL BY NAME
    (WITH {sql.ORDERS}
     SELECT 'top_orders' AS result_name, replace(o_orderkey, chr(9), ' ') AS o_orderkey,
            replace(o_orderpriority, chr(9), ' ') AS o_orderpriority, o_shippriority
     FROM top_orders)
"""


def balance_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the totals as a table and query them by nation name, with subtotals per region.

    Balances are stored as decimals so that subtotals are also exact to the cent. The grand total
    row is always present, and is 0 if there are no valid records.
    """
    output = scratch_path(spark, "nation_totals")
    totals = nation_balances(inputs.customers(spark, sf_dir))
    write_sorted_text(totals, output, totals.columns, order=["c_nationkey"])
    with temporary_result_table(
        spark, output, "c_nationkey int, balance decimal(38,2)"
    ) as balances:
        return spark.sql(
            f"""
            WITH named AS (
                SELECT coalesce(r_name, 'UNKNOWN') AS region, coalesce(n_name, 'UNKNOWN') AS nation,
                       balance
                FROM {balances}
                LEFT JOIN {{nations}} ON c_nationkey = n_nationkey
                LEFT JOIN {{regions}} ON n_regionkey = r_regionkey)
            SELECT region AS r_name, coalesce(nation, 'ALL') AS n_name,
                   CAST(sum(balance) AS DOUBLE) AS total
            FROM named GROUP BY region, ROLLUP (nation)
            UNION ALL
            SELECT 'ALL', 'ALL', CAST(coalesce(sum(balance), 0) AS DOUBLE) FROM {balances}
            """,
            nations=load_table(spark, sf_dir, "nation"),
            regions=load_table(spark, sf_dir, "region"),
        )


REGION_BALANCES_SQL = f"""
    WITH {sql.CUSTOMERS}
    SELECT coalesce(r, 'ALL') AS r_name, coalesce(n, 'ALL') AS n_name,
           coalesce(sum(c_acctbal), 0)::DOUBLE AS total
    FROM (SELECT coalesce(r_name, 'UNKNOWN') AS r, coalesce(n_name, 'UNKNOWN') AS n, c_acctbal
          FROM customers LEFT JOIN nation ON c_nationkey = n_nationkey
          LEFT JOIN region ON n_regionkey = r_regionkey)
    GROUP BY ROLLUP (r, n)
"""


def balance_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each nation's total balance by current, null-key and superseded records."""
    return cast_decimals_to_double(reconcile_balances(inputs.customers(spark, sf_dir)))


RECONCILED_BALANCES_SQL = f"""
    WITH {sql.CUSTOMERS},
    classed AS (
        SELECT *, CASE WHEN c_custkey IS NULL THEN 'keyless'
                       WHEN line_id IN (SELECT line_id FROM current_customers) THEN 'current'
                       ELSE 'superseded' END AS kind
        FROM customers)
    SELECT c_nationkey, count(*) AS n_lines, count(*) FILTER (kind = 'current') AS n_current,
           sum(c_acctbal)::DOUBLE AS total,
           sum(if(kind = 'current', c_acctbal, 0))::DOUBLE AS current_total,
           sum(if(kind = 'keyless', c_acctbal, 0))::DOUBLE AS keyless_total,
           sum(if(kind = 'superseded', c_acctbal, 0))::DOUBLE AS superseded_total
    FROM classed GROUP BY ALL
"""
