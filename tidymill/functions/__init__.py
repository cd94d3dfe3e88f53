"""Column expressions for data cleaning. All use built-in Spark functions and run in the JVM."""

from tidymill.functions.aggregates import first_in_order, last_known, total
from tidymill.functions.columns import as_column, descending
from tidymill.functions.dates import coerce_datetime, month_key
from tidymill.functions.missing import (
    MISSING_WORDS,
    finite_or_null,
    nan_to_null,
    normalize_missing,
)
from tidymill.functions.numbers import (
    clip,
    coerce_numeric,
    discounted,
    ratio,
    round_half_even,
    whole_number,
)
from tidymill.functions.text import parse_as, strip_text

__all__ = [
    "MISSING_WORDS",
    "as_column",
    "clip",
    "coerce_datetime",
    "coerce_numeric",
    "descending",
    "discounted",
    "finite_or_null",
    "first_in_order",
    "last_known",
    "month_key",
    "nan_to_null",
    "normalize_missing",
    "parse_as",
    "ratio",
    "round_half_even",
    "strip_text",
    "total",
    "whole_number",
]
