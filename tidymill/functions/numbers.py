"""Numeric parsing, clipping and arithmetic. These never raise on bad values, with or without ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column

# Spark's cast alone would also accept "NaN", "inf", "1d", "2f" and hexadecimal literals.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_INT64_LIMIT = 2.0**63


def coerce_numeric(text: ColumnOrName) -> Column:
    """Parse a decimal string such as `+3`, `2.5` or `.3e1` to the nearest double, or return null if invalid."""
    return F.nullif(
        F.nullif(_as_double(as_column(text)), F.lit(math.inf)), F.lit(-math.inf)
    )


def coerce_integer(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer string to an exact bigint. Return null on invalid input or overflow."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def coerce_truncated_integer(text: ColumnOrName) -> Column:
    """Truncate a decimal string toward zero to a bigint, or null on overflow. Plain integers keep full precision."""
    text = as_column(text)
    return F.coalesce(
        text.try_cast("bigint"),
        _as_double(text).try_cast("decimal(38, 18)").try_cast("bigint"),
    )


def whole_number(number: ColumnOrName) -> Column:
    """Truncate a double toward zero to a bigint, or return null on overflow."""
    number = as_column(number)
    return F.when((number >= -_INT64_LIMIT) & (number < _INT64_LIMIT), number).try_cast(
        "bigint"
    )


def clip(
    number: ColumnOrName,
    lower: Column | float | None = None,
    upper: Column | float | None = None,
) -> Column:
    """Clamp to the given bounds. Null and NaN return null rather than a bound."""
    number = as_column(number)
    return F.when(
        number.isNotNull() & ~F.isnan(number),
        F.least(F.greatest(number, F.lit(lower)), F.lit(upper)),
    )


def round_half_even(number: ColumnOrName, decimals: int = 0) -> Column:
    """Round half to even based on the number's decimal representation, so 8.35 rounds to 8.4."""
    return F.bround(as_column(number), decimals)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide `numerator` by `denominator`, returning null on division by zero."""
    return F.try_divide(as_column(numerator), as_column(denominator))


def discounted(amount: ColumnOrName, discount: ColumnOrName) -> Column:
    """Apply the fractional `discount` to `amount`."""
    return as_column(amount) * (1 - as_column(discount))


def _as_double(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double")
