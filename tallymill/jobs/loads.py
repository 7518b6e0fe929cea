"""Upsert incremental loads of an export into a table that keeps the latest record per key.

A load is a DataFrame of ``(line_id, landed_at, line)``. Loads are idempotent and may arrive out of
order. An interrupted load leaves the previous version of the table readable.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.fields import to_year_month
from tallymill.operators.accounts import RECORD_VERSION_COLUMNS
from tallymill.operators.grouped import get_newer_rows
from tallymill.sources import exports
from tallymill.sources.scratch import materialize, scratch_scope
from tallymill.sources.tables import EXPORT_LINES_SCHEMA
from tallymill.sources.versioned import MergedTable, PartitionedTable

BAD_KEY = "bad_key"

# Customers are partitioned by contiguous key range, so a load of new customers rewrites few
# partitions. The ranges wrap around to keep the partition count fixed.
CUSTOMERS_PER_KEY_RANGE = 2**20
CUSTOMER_PARTITIONS = 4096


def open_rejected_lines_table(spark: SparkSession, path: str) -> MergedTable:
    """Open the table of lines rejected across loads or batches, deduplicated by ``line_id``."""
    return MergedTable(
        spark,
        path,
        "line_id bigint, reason string, line string",
        merge=lambda df: df.dropDuplicates(["line_id"]),
    )


def parse_keyed_customers(lines: DataFrame) -> DataFrame:
    """Parse customer lines, also rejecting those with a non-numeric customer key."""
    return exports.reject_where(
        exports.parse_customers(lines), F.isnull("c_custkey"), BAD_KEY
    )


class _CurrentRecords(ABC):
    KEY: str
    PARTITION: str
    SCHEMA: str

    def __init__(self, spark: SparkSession, path: str):
        self._records = PartitionedTable(
            spark, f"{path}/records", self.SCHEMA, self.PARTITION, self.KEY
        )
        self._rejected = open_rejected_lines_table(spark, f"{path}/rejected")

    @abstractmethod
    def _parse(self, lines: DataFrame) -> DataFrame:
        """Parse raw lines, adding all table columns and a rejection ``reason``."""

    def load(self, lines: DataFrame) -> None:
        """Upsert a load, rewriting only the partitions with changed records."""
        existing_df = self._records.read()
        with scratch_scope():
            valid_df, rejected_df = exports.split_valid_and_rejected(
                self._parse(lines), existing_df.columns
            )
            self._rejected.append(rejected_df)
            versions = existing_df.select(
                self.KEY, *RECORD_VERSION_COLUMNS, self.PARTITION
            )
            changes = materialize(
                get_newer_rows(valid_df, versions, self.KEY, RECORD_VERSION_COLUMNS)
            )

            # A record may change partition, so its previous partition is rewritten too. Only
            # partition values are collected, and their number does not depend on the row count.
            partition_values = F.array_compact(
                F.array(self.PARTITION, f"previous.{self.PARTITION}")
            )
            affected_partitions = [
                row[0]
                for row in changes.select(F.explode(partition_values))
                .distinct()
                .collect()
            ]
            if affected_partitions:
                retained_df = existing_df.filter(
                    F.col(self.PARTITION).isin(affected_partitions)
                )
                retained_df = retained_df.join(
                    changes.select(self.KEY), self.KEY, "left_anti"
                )
                merged_df = retained_df.unionByName(changes.drop("previous"))
                self._records.replace_partitions(affected_partitions, merged_df)

    def records(self) -> DataFrame:
        """Return the latest record for each key."""
        return self._records.read()

    def rejected(self) -> DataFrame:
        """Return ``(line_id, reason, line)`` for the lines rejected by any load."""
        return self._rejected.read()


class CurrentCustomers(_CurrentRecords):
    """Table of the latest valid record for each customer."""

    KEY = "c_custkey"
    PARTITION = "key_run"
    SCHEMA = """
        c_custkey bigint, line_id bigint, landed_at timestamp_ntz, c_name string, c_address string,
        c_nationkey int, c_phone string, c_acctbal decimal(18,2), c_mktsegment string,
        c_comment string, key_run bigint
    """

    def _parse(self, lines: DataFrame) -> DataFrame:
        key_range = F.pmod(
            F.floor(F.col("c_custkey") / CUSTOMERS_PER_KEY_RANGE), CUSTOMER_PARTITIONS
        )
        return parse_keyed_customers(lines).withColumn("key_run", key_range)


class CurrentOrders(_CurrentRecords):
    """Latest valid record per order, partitioned by order month (``unknown`` for invalid dates)."""

    KEY = "o_orderkey"
    PARTITION = "order_month"
    SCHEMA = """
        o_orderkey string, line_id bigint, landed_at timestamp_ntz, o_custkey bigint,
        o_orderstatus string, o_totalprice decimal(18,2), o_orderdate date, o_orderpriority string,
        o_clerk string, o_shippriority int, o_comment string, order_month string
    """

    def _parse(self, lines: DataFrame) -> DataFrame:
        parsed_df = exports.reject_where(
            exports.parse_orders(lines), F.col(self.KEY) == "", BAD_KEY
        )
        month = F.coalesce(to_year_month("o_orderdate"), F.lit("unknown"))
        return parsed_df.withColumn("order_month", month)


def run_customer_load(spark: SparkSession, load: str, table_dir: str) -> None:
    """Upsert a Parquet load of raw customer lines into the current customers table."""
    CurrentCustomers(spark, table_dir).load(
        spark.read.schema(EXPORT_LINES_SCHEMA).parquet(load)
    )


def run_order_load(spark: SparkSession, load: str, table_dir: str) -> None:
    """Upsert a Parquet load of raw order lines into the current orders table."""
    CurrentOrders(spark, table_dir).load(
        spark.read.schema(EXPORT_LINES_SCHEMA).parquet(load)
    )
