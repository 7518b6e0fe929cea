"""Formulas and number formats shared by the jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def average_frequency(total: Column, doc_freq: Column) -> Column:
    """Return ``total / doc_freq`` rounded half up to two decimal places, so 201/200 gives 1.01.

    Rounding uses integer arithmetic because most ties have no exact binary representation.
    """
    return F.call_function("div", total * 200 + doc_freq, doc_freq * 2) / 100


def inverse_document_frequency(doc_freq: Column, n_docs: int) -> Column:
    """Return ``log10(n_docs / (doc_freq + 1))``, which is negative for a word in every document."""
    return F.log10(F.lit(float(n_docs)) / (doc_freq + 1))


def ranking_score(score: Column | str) -> Column:
    """Return a sort key with six-decimal precision, so floating-point error does not break ties."""
    return F.rint((F.col(score) if isinstance(score, str) else score) * 1e6)


def exact_sum(amount: Column, scale: int = 2) -> Column:
    """Sum values as decimals so that, unlike with doubles, row order does not affect the result."""
    return F.sum(amount.cast(f"decimal(38,{scale})"))


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(number) < INFINITY


def is_finite_vector(vector: Column) -> Column:
    """Check that an array is non-empty and has no null, NaN or infinite elements."""
    nulls_first = F.sort_array(vector)
    bounds_finite = is_finite(F.get(nulls_first, 0)) & is_finite(F.array_max(vector))
    return F.coalesce(bounds_finite, F.lit(False))


def l2_norm(vector: Column) -> Column:
    """Return the Euclidean norm of an array of doubles."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def shortest_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips: ``75.25``, ``100.0``, ``1.0E7``.

    A plain cast is sufficient below 10^15. Above that, Java versions before 19 may print more
    digits than needed, so the precision is found by trying 15, 16 and 17 digits.
    """
    # Those Java versions also round twice when formatting a double that fits in a bigint.
    as_long = F.when(number == F.rint(number), number.try_cast("bigint"))
    text = F.when(F.abs(number) < 1e15, number.cast("string"))
    for precision in (15, 16, 17):
        pattern = F.lit(f"0.0{'#' * (precision - 2)}E0")
        formatted = F.coalesce(
            *(F.call_function("format_number", x, pattern) for x in (as_long, number))
        )
        text = text.when(formatted.try_cast("double") == number, formatted)
    return text
