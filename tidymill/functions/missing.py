"""Normalization of missing-value markers to null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column

# Missing-value markers written by spreadsheets, databases and analysis tools.
MISSING_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def normalize_missing(text: ColumnOrName) -> Column:
    """Replace values in `MISSING_WORDS` with null. Matching is case- and whitespace-sensitive."""
    text = as_column(text)
    return F.when(~text.isin(*MISSING_WORDS), text)


def nan_to_null(number: ColumnOrName) -> Column:
    number = as_column(number)
    return F.when(~F.isnan(number), number)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    number = as_column(number)
    return F.when(F.abs(number) < math.inf, number)
