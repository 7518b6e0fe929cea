"""Streaming jobs over raw customer and order lines ``(line_id, landed_at, line)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numeric import exact_sum
from tallymill.jobs.loads import parse_keyed_customers, open_rejected_lines_table
from tallymill.operators.accounts import (
    RECORD_VERSION_COLUMNS,
    TOP_ORDER_COLUMNS,
    current_customers,
    top_orders,
)
from tallymill.operators.grouped import get_newer_rows
from tallymill.sources import exports
from tallymill.sources.scratch import materialize
from tallymill.sources.versioned import MergedTable
from tallymill.streaming.base import StreamJob

LATE_AFTER_DAYS = 3


class NationBalanceStream(StreamJob):
    """Maintain ``(c_nationkey, n_customers, c_acctbal_sum)`` over each customer's latest record.

    Totals are updated incrementally: each batch adds its new records and subtracts the ones they
    supersede, which avoids a full recomputation.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.rejected = open_rejected_lines_table(spark, f"{path}/rejected")
        self.customers = MergedTable(
            spark,
            f"{path}/customers",
            """c_custkey bigint, landed_at timestamp_ntz, line_id bigint,
               c_nationkey int, c_acctbal decimal(18,2)""",
            merge=current_customers,
            key=["c_custkey"],
        )
        self.totals = MergedTable(
            spark,
            f"{path}/totals",
            "c_nationkey int, n_customers bigint, c_acctbal_sum decimal(38,2)",
            merge=_sum_nation_totals,
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_df = self.customers.read_unmerged()
        incoming_df, rejected_df = exports.split_valid_and_rejected(
            parse_keyed_customers(batch_df), stored_df.columns
        )
        changes_df = materialize(
            get_newer_rows(incoming_df, stored_df, "c_custkey", RECORD_VERSION_COLUMNS)
        )
        additions_df = changes_df.select("c_nationkey", F.lit(1), "c_acctbal")
        retractions_df = changes_df.filter(F.isnotnull("previous")).select(
            "previous.c_nationkey", F.lit(-1), -F.col("previous.c_acctbal")
        )
        deltas_df = additions_df.union(retractions_df).toDF(
            "c_nationkey", "n_customers", "c_acctbal_sum"
        )

        self.rejected.append(rejected_df, batch_id)
        # Commit customers last so a batch retried before that commit computes the same deltas.
        self.totals.append(_sum_nation_totals(deltas_df), batch_id)
        self.customers.append(changes_df, batch_id)

    def compact(self) -> None:
        self.totals.compact()
        self.customers.compact()

    def result(self) -> DataFrame:
        return self.totals.read().filter(F.col("n_customers") > 0)


def _sum_nation_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("c_nationkey").agg(
        F.sum("n_customers").alias("n_customers"),
        exact_sum(F.col("c_acctbal_sum")).alias("c_acctbal_sum"),
    )


class TopOrdersStream(StreamJob):
    """Maintain the order lines with the highest ship priority per order priority, including ties.

    A global maximum is also a maximum within its batch, so only each batch's top rows are stored.
    They are kept in a table rather than in streaming state because nearly a whole group may tie.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        self.rejected = open_rejected_lines_table(spark, f"{path}/rejected")
        self.leaders = MergedTable(
            spark,
            f"{path}/leaders",
            "line_id bigint, o_orderkey string, o_orderpriority string, o_shippriority int",
            merge=top_orders,
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = exports.parse_orders(batch_df)
        orders_df, rejected_df = exports.split_valid_and_rejected(
            parsed_df, ["line_id", *TOP_ORDER_COLUMNS]
        )
        self.rejected.append(rejected_df, batch_id)
        self.leaders.append(top_orders(orders_df), batch_id)

    def compact(self) -> None:
        self.leaders.compact()

    def result(self) -> DataFrame:
        return self.leaders.read()


class DailyShipPriorityStream(StreamJob):
    """Maintain ``(o_orderdate, o_orderpriority, n_orders, o_shippriority_max, n_late)``.

    Lines are aggregated by order date regardless of arrival time, and count as late if they arrive
    more than `LATE_AFTER_DAYS` days after that date. Each batch writes only the days it updated.
    """

    output_mode = "update"
    KEYS = ("o_orderdate", "o_orderpriority")
    FIGURES = ("n_orders", "o_shippriority_max", "n_late")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path)
        # All metrics are non-decreasing, so the maximum stored value is the latest one.
        self.days = MergedTable(
            spark,
            f"{path}/days",
            """o_orderdate date, o_orderpriority string,
               n_orders bigint, o_shippriority_max int, n_late bigint""",
            merge=lambda rows: rows.groupBy(*self.KEYS).agg(
                *(F.max(metric).alias(metric) for metric in self.FIGURES)
            ),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        orders_df = exports.valid_records(exports.parse_orders(stream_df))
        dated_orders_df = orders_df.filter(F.isnotnull("o_orderdate"))
        delay_days = F.datediff(F.to_date("landed_at"), "o_orderdate")
        return dated_orders_df.groupBy(*self.KEYS).agg(
            F.count("*").alias("n_orders"),
            F.max("o_shippriority").alias("o_shippriority_max"),
            F.count_if(delay_days > LATE_AFTER_DAYS).alias("n_late"),
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.append(batch_df)

    def compact(self) -> None:
        self.days.compact()

    def result(self) -> DataFrame:
        return self.days.read()
