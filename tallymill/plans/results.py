"""Helpers that convert query results to flat schemas with primitive types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Call this only after all exact arithmetic is done."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def explode_vector(df: DataFrame) -> DataFrame:
    """Explode the ``vector`` column into one row per coordinate, with ``pos`` and ``x``."""
    exploded_col = F.posexplode("vector").alias("pos", "x")
    return df.select(
        [exploded_col if name == "vector" else name for name in df.columns]
    )
