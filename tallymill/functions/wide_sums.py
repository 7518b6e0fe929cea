"""Exact sums of numbers that exceed the range of any single decimal type.

A number is represented as ``amount * 10000**limb``, with the limb index in the ``_tier`` column.
Typical values are all in limb 0. A double of 10^20 or more has at most 17 significant digits, so it
becomes a small amount in a higher limb. Each limb is summed as a decimal, and the limb totals are
then combined by carry propagation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import raise_parse_error
from tallymill.functions.numeric import is_finite, shortest_text

_LIMB_DIGITS = 4
_LIMB_BASE = 10**_LIMB_DIGITS
_CARRY_LIMBS = 10


def add_limb_columns(df: DataFrame, column: str, scale: int) -> DataFrame:
    """Add the limb index ``_tier`` and the rounded ``_amount`` (null for non-finite values)."""
    number = F.col(column)
    text, limb = number.cast("string"), F.lit(0)
    if dict(df.dtypes)[column] == "double":
        df = df.withColumn("_text", F.when(is_finite(number), shortest_text(number)))
        exponent = F.substring_index("_text", "E", -1).cast("int")
        is_large = is_finite(number) & (F.abs(number) >= 1e20)
        limb = F.when(is_large, ((exponent - 16) / _LIMB_DIGITS).cast("int")).otherwise(
            0
        )
        shifted = F.concat_ws(
            "E", F.substring_index("_text", "E", 1), exponent - limb * _LIMB_DIGITS
        )
        text = F.when(is_large, shifted).otherwise(F.col("_text"))
    # Spark cannot cast a string with a large negative exponent to a decimal.
    text = F.when(F.abs(number) < 0.1 ** (scale + 1), "0").otherwise(text)
    amount = F.coalesce(
        text.try_cast(f"decimal(38,{scale})"),
        raise_parse_error("Too large to sum", text),
    )
    return df.withColumns({"_tier": limb, "_amount": F.when(is_finite(number), amount)})


def sum_limb() -> Column:
    """Sum the amounts of one limb, raising an error on overflow regardless of ANSI mode."""
    overflow_error = raise_parse_error(
        "Too large to sum", F.count("_amount").cast("string")
    )
    return F.coalesce(
        F.try_sum("_amount"), F.when(F.count("_amount") > 0, overflow_error)
    )


def limbs_to_double(totals: Column, scale: int) -> Column:
    """Return the double nearest to the exact sum, given a map of limb index to limb total."""
    max_limb = F.array_max(F.map_keys(totals))
    positive, negated = (
        _propagate_carries(totals, max_limb, sign, scale) for sign in (1, -1)
    )
    return (
        F.when(max_limb == 0, totals[0].cast("double"))
        .when(positive.carry == 0, positive.digits.cast("double"))
        .otherwise(-negated.digits.cast("double"))
    )


def _propagate_carries(
    totals: Column, max_limb: Column, sign: int, scale: int
) -> Column:
    """Return the ``digits`` of ``sign * sum`` and the final ``carry``.

    A nonzero carry means that ``sign * sum`` is negative.
    """
    decimal_type = f"decimal(38,{scale})"

    def make_state(carry: Column, digits: Column) -> Column:
        return F.struct(carry.cast(decimal_type).alias("carry"), digits.alias("digits"))

    def add_limb(acc: Column, limb: Column) -> Column:
        limb_total = F.zeroifnull(F.try_element_at(totals, limb))
        total = acc.carry + limb_total if sign > 0 else acc.carry - limb_total
        remainder = F.pmod(total, _LIMB_BASE)
        # Adding the base zero-pads the digits. Only the lowest limb has a fractional part.
        width = F.when(limb == 0, _LIMB_DIGITS + 1 + scale).otherwise(_LIMB_DIGITS)
        digits = F.substr((remainder + _LIMB_BASE).cast("string"), F.lit(2), width)
        return make_state(
            (total - remainder) / _LIMB_BASE, F.concat(digits, acc.digits)
        )

    limbs = F.sequence(F.lit(0), max_limb + _CARRY_LIMBS)
    return F.aggregate(limbs, make_state(F.lit(0), F.lit("")), add_limb)
