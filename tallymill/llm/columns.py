"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_STRUCT = "row"


def _alias_columns(columns: dict[str, Column | str]) -> list[Column]:
    return [
        (F.col(value) if isinstance(value, str) else value).alias(name)
        for name, value in columns.items()
    ]


def nest_columns(input_df: DataFrame, **temp_columns: Column | str) -> DataFrame:
    """Nest all input columns in `ROW_STRUCT` so they cannot collide with ``temp_columns``."""
    return input_df.select(
        F.struct("*").alias(ROW_STRUCT), *_alias_columns(temp_columns)
    )


def unnest_columns(nested_df: DataFrame, **result_columns: Column | str) -> DataFrame:
    """Undo `nest_columns` and add result columns, replacing nested columns of the same name."""
    passthrough = [
        name
        for name in nested_df.schema[ROW_STRUCT].dataType.names
        if name.lower() not in result_columns
    ]
    return nested_df.select(
        *(F.col(ROW_STRUCT)[name].alias(name) for name in passthrough),
        *_alias_columns(result_columns)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
