"""Parse raw text exports of customers, orders and vectors into typed records.

A ``parse_*`` function takes a batch or streaming DataFrame with the column ``line``. It keeps
every row and column, and adds the typed fields and ``reason``: null for a valid line, otherwise
``blank``, ``field_count``, ``dimension`` or ``bad_number``. A ``read_*`` function takes such a
DataFrame or a path and returns only the valid records.

The exports are unquoted and each has its own rules for trailing empty fields, so they are split
here rather than by Spark's CSV reader.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import fields
from tallymill.functions.numeric import is_finite_vector
from tallymill.sources.scratch import materialize
from tallymill.sources.text import TAB, read_lines

REASON_BLANK = "blank"
REASON_FIELD_COUNT = "field_count"
REASON_DIMENSION = "dimension"
REASON_BAD_NUMBER = "bad_number"

DEFAULT_DIMENSION = 16

# The fields of each export in order, mapped to their type converters (None for strings).
CUSTOMER_FIELDS = {
    "c_custkey": fields.to_bigint,
    "c_name": None,
    "c_address": None,
    "c_nationkey": fields.to_int,
    "c_phone": None,
    "c_acctbal": fields.to_amount,
    "c_mktsegment": None,
    "c_comment": None,
}
ORDER_FIELDS = {
    "o_orderkey": None,
    "o_custkey": fields.to_bigint,
    "o_orderstatus": None,
    "o_totalprice": fields.to_amount,
    "o_orderdate": fields.to_date,
    "o_orderpriority": None,
    "o_clerk": None,
    "o_shippriority": fields.to_int,
    "o_comment": None,
}
REQUIRED_ORDER_FIELDS = 8


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column via a single-element explode so downstream filters do not re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(expr)))


def _parse_pipe_delimited(
    lines: DataFrame, text: Column, converters: dict
) -> DataFrame:
    typed_cols = {}
    for position, (name, convert) in enumerate(converters.items()):
        field = F.get("_fields", position)
        typed_cols[name] = convert(field) if convert else field
    return _with_column_evaluated_once(
        lines, "_fields", F.split(text, r"\|")
    ).withColumns(typed_cols)


def _with_reject_reason(
    parsed: DataFrame, reject_rules: dict[str, Column], fatal: Sequence[str] = ()
) -> DataFrame:
    """Set ``reason`` to the first matching reject rule, and fail the job if it is in ``fatal``."""
    line = F.col("line")
    reason = F.lit(None).cast("string")
    for name, condition in reversed(
        {REASON_BLANK: line.isNull() | (line == ""), **reject_rules}.items()
    ):
        on_match = (
            fields.raise_parse_error(f"Invalid line ({name})", line)
            if name in fatal
            else F.lit(name)
        )
        reason = F.when(condition, on_match).otherwise(reason)
    return parsed.withColumn("reason", reason).drop("_fields")


def parse_customers(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse customer lines. A valid line has exactly eight fields, ignoring trailing empty ones, an
    int nation key and a decimal balance. Strict mode fails on a bad number in an eight-field line.
    """
    parsed = _parse_pipe_delimited(lines, F.rtrim("line", F.lit("|")), CUSTOMER_FIELDS)
    reject_rules = {
        REASON_FIELD_COUNT: F.size("_fields") != len(CUSTOMER_FIELDS),
        REASON_BAD_NUMBER: F.isnull("c_nationkey") | F.isnull("c_acctbal"),
    }
    return _with_reject_reason(
        parsed, reject_rules, fatal=[REASON_BAD_NUMBER] if strict else []
    )


def parse_orders(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse order lines. A valid line has at least eight fields and an int ship priority; a
    trailing pipe does not add a field. Strict mode fails on any invalid line.
    """
    parsed = _parse_pipe_delimited(lines, F.col("line"), ORDER_FIELDS)
    n_fields = F.size("_fields") - F.col("line").endswith("|").cast("int")
    reject_rules = {
        REASON_FIELD_COUNT: n_fields < REQUIRED_ORDER_FIELDS,
        REASON_BAD_NUMBER: F.isnull("o_shippriority"),
    }
    return _with_reject_reason(
        parsed, reject_rules, fatal=[REASON_BLANK, *reject_rules] if strict else []
    )


def parse_vectors(lines: DataFrame, dimension: int = DEFAULT_DIMENSION) -> DataFrame:
    """Parse lines with a bigint ``id``, a tab and a ``vector`` of finite comma-separated numbers."""
    values = F.get("_fields", 1)
    numbers = F.split(values, ",")
    all_numeric = fields.has_format(
        values, f"{fields.NUMBER_PATTERN}(?:,{fields.NUMBER_PATTERN})*+"
    )
    parsed = _with_column_evaluated_once(lines, "_fields", F.split("line", TAB))
    parsed = parsed.withColumn("id", fields.to_bigint(F.get("_fields", 0)))
    parsed = _with_column_evaluated_once(
        parsed, "vector", F.when(all_numeric, numbers.cast("array<double>"))
    )
    reject_rules = {
        REASON_FIELD_COUNT: F.size("_fields") != 2,
        REASON_DIMENSION: F.coalesce(F.array_size("vector"), F.size(numbers))
        != dimension,
        REASON_BAD_NUMBER: F.isnull("id") | ~is_finite_vector(F.col("vector")),
    }
    return _with_reject_reason(parsed, reject_rules)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid parsed records, without their raw text."""
    return parsed.filter(F.isnull("reason")).drop("reason", "line")


def reject_where(parsed: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set a reject reason on otherwise valid records that match a job-specific condition."""
    return parsed.withColumn("reason", F.coalesce("reason", F.when(condition, reason)))


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected lines as ``(reason, line)``, preceded by ``line_id`` if the input has one."""
    id_cols = [name for name in parsed.columns if name == "line_id"]
    return parsed.filter(F.isnotnull("reason")).select(*id_cols, "reason", "line")


class ValidationResult(NamedTuple):
    """The valid and rejected records of an export."""

    valid: DataFrame
    rejected: DataFrame


def split_valid_and_rejected(
    parsed: DataFrame, columns: Sequence[str]
) -> ValidationResult:
    """Split records into valid and rejected in one scan, keeping ``columns`` of the valid ones."""
    selected_cols = [
        name for name in parsed.columns if name in (*columns, "line_id", "reason")
    ]
    rejected_line = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
    materialized = materialize(parsed.select(*selected_cols, rejected_line))
    return ValidationResult(
        valid_records(materialized).select(*columns), rejected_records(materialized)
    )


def _resolve_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    return read_lines(spark, source) if isinstance(source, str) else source


def read_customers(
    spark: SparkSession, source: DataFrame | str, strict: bool = False
) -> DataFrame:
    """Read the valid records of a customer export, with balances as exact decimals."""
    return valid_records(parse_customers(_resolve_lines(spark, source), strict))


def read_orders(
    spark: SparkSession, source: DataFrame | str, strict: bool = False
) -> DataFrame:
    """Read the valid order records. A malformed customer key, price or date becomes null."""
    return valid_records(parse_orders(_resolve_lines(spark, source), strict))


def read_vectors(
    spark: SparkSession, source: DataFrame | str, dimension: int = DEFAULT_DIMENSION
) -> DataFrame:
    """Read the valid records of a points or centers file, each with an ``id`` and a ``vector``."""
    return valid_records(parse_vectors(_resolve_lines(spark, source), dimension))
