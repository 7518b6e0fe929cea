"""Strict parsers for text fields.

Spark's casts accept surrounding whitespace, ``NaN`` and partial dates, which would let malformed
records through. These parsers return null unless the format matches exactly, regardless of ANSI
mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field formats used by the text exports. Year 0000 is not a valid calendar year.
INTEGER = r"[+-]?[0-9]+"
AMOUNT_PATTERN = r"[+-]?[0-9]{1,16}(?:\.[0-9]{1,2})?"
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def has_format(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(has_format(text, pattern), text.try_cast(data_type))


def to_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer."""
    return _cast_if_matches(text, INTEGER, "int")


def to_bigint(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER, "bigint")


def to_amount(text: Column) -> Column:
    """Parse a monetary amount with up to 16 integer and 2 fractional digits as an exact decimal."""
    return _cast_if_matches(text, AMOUNT_PATTERN, "decimal(18,2)")


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def to_year_month(date_col: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(date_col), "yyyy-MM")


def raise_parse_error(message: str, text: Column) -> Column:
    """Return an expression that fails the job, quoting an excerpt to help locate the bad input."""
    excerpt = F.coalesce(F.left(text, F.lit(200)), F.lit("<null>"))
    return F.raise_error(F.concat(F.lit(f"{message}: "), excerpt))
