"""Queries that read, validate and upsert the raw text exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.exports import ExportSource, QuarantineResult, write_quarantine
from tallymill.jobs.loads import CurrentCustomers, CurrentOrders
from tallymill.plans import inputs, sql
from tallymill.plans.results import explode_vector, cast_decimals_to_double
from tallymill.sources import exports
from tallymill.sources.scratch import scratch_path
from tallymill.sources.tables import load_table


def read_customer_tbl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the valid lines of the customer export into typed columns."""
    return cast_decimals_to_double(inputs.customers(spark, sf_dir).drop("landed_at"))


CUSTOMER_RECORDS_SQL = f"""
    WITH {sql.CUSTOMERS}
    SELECT * EXCLUDE (landed_at) REPLACE (c_acctbal::DOUBLE AS c_acctbal) FROM customers
"""


def read_orders_tbl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the valid lines of the orders export into typed columns."""
    return cast_decimals_to_double(inputs.orders(spark, sf_dir).drop("landed_at"))


ORDER_RECORDS_SQL = f"WITH {sql.ORDERS} SELECT * EXCLUDE (landed_at) FROM valid_orders"


def read_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the coordinates of all valid points and initial centers."""
    points, centers = (
        explode_vector(
            exports.read_vectors(spark, load_table(spark, sf_dir, table))
        ).select(F.lit(table).alias("source"), "line_id", "pos", "id", "x")
        for table in ("point_lines", "center_lines")
    )
    return points.union(centers)


COORDINATES_SQL = f"""
    SELECT source, line_id, (generate_subscripts(vector, 1) - 1)::INT AS pos, id,
           unnest(vector) AS x
    FROM (SELECT 'point_lines' AS source, line_id, id, vector FROM {sql.vectors("point_lines")}
          UNION ALL
          SELECT 'center_lines', line_id, id, vector FROM {sql.vectors("center_lines")})
"""


def _quarantine_exports(spark: SparkSession, sf_dir: str) -> QuarantineResult:
    parsers = {
        "customer_tbl": exports.parse_customers,
        "orders_tbl": exports.parse_orders,
        "point_lines": exports.parse_vectors,
    }
    sources = [
        ExportSource(name, load_table(spark, sf_dir, name), parsers[name])
        for name in parsers
    ]
    return write_quarantine(sources, scratch_path(spark, "quarantine"))


def rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the invalid lines of the three exports and return them with rejection reasons."""
    return _quarantine_exports(spark, sf_dir).lines


REJECTED_LINES_SQL = rf"""
    WITH {sql.CUSTOMERS}, {sql.ORDERS}
    SELECT source, line_id, if(coalesce(line, '') = '', 'blank', fault) AS reason, line FROM (
        SELECT 'customer_tbl' AS source, line_id, line,
               if(len(string_split(rtrim(line, '|'), '|')) <> 8,
                  'field_count', 'bad_number') AS fault
        FROM customer_tbl ANTI JOIN customers USING (line_id)
        UNION ALL
        SELECT 'orders_tbl', line_id, line,
               if(len(string_split(regexp_replace(line, '\|\z', ''), '|')) < 8,
                  'field_count', 'bad_number')
        FROM orders_tbl ANTI JOIN valid_orders USING (line_id)
        UNION ALL
        SELECT 'point_lines', line_id, line,
               CASE WHEN len(string_split(line, chr(9))) <> 2 THEN 'field_count'
                    WHEN len(string_split(split_part(line, chr(9), 2), ',')) <> 16 THEN 'dimension'
                    ELSE 'bad_number' END
        FROM point_lines ANTI JOIN {sql.vectors("point_lines")} USING (line_id))
"""


def export_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the number of lines read, accepted and rejected for each export."""
    return _quarantine_exports(spark, sf_dir).report


VALIDATION_COUNTS_SQL = f"""
    SELECT source, n_read, n_read - count(line_id) AS n_accepted, count(line_id) AS n_rejected
    FROM (SELECT 'customer_tbl' AS source, count(*) AS n_read FROM customer_tbl
          UNION ALL SELECT 'orders_tbl', count(*) FROM orders_tbl
          UNION ALL SELECT 'point_lines', count(*) FROM point_lines)
    LEFT JOIN ({REJECTED_LINES_SQL}) USING (source) GROUP BY source, n_read
"""


def customer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the customer export in batches into a table of current customers."""
    table = CurrentCustomers(spark, scratch_path(spark, "customers"))
    for batch in inputs.split_into_loads(spark, sf_dir, "customer_tbl"):
        table.load(batch)
    return cast_decimals_to_double(table.records()).select(
        "c_custkey", "line_id", "c_name", "c_nationkey", "c_acctbal", "c_mktsegment"
    )


CURRENT_CUSTOMERS_SQL = f"""
    WITH {sql.CUSTOMERS}
    SELECT c_custkey, line_id, c_name, c_nationkey, c_acctbal::DOUBLE AS c_acctbal, c_mktsegment
    FROM current_customers
"""


def orders_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the orders export in batches into a table of current orders partitioned by month."""
    table = CurrentOrders(spark, scratch_path(spark, "orders"))
    for batch in inputs.split_into_loads(spark, sf_dir, "orders_tbl"):
        table.load(batch)
    return table.records().select(
        "o_orderkey",
        "line_id",
        "order_month",
        "o_orderstatus",
        "o_orderpriority",
        "o_shippriority",
    )


CURRENT_ORDERS_SQL = f"""
    WITH {sql.ORDERS}
    SELECT o_orderkey, line_id, coalesce(strftime(o_orderdate, '%Y-%m'), 'unknown') AS order_month,
           o_orderstatus, o_orderpriority, o_shippriority
    FROM valid_orders WHERE o_orderkey <> ''
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY landed_at DESC, line_id DESC) = 1
"""
