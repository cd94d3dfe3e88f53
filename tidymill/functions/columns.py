"""Column reference helpers. Names are quoted because column names in source files often contain dots and spaces."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    if isinstance(column, Column):
        return column
    return F.col("`" + column.replace("`", "``") + "`")


def as_columns(columns: Iterable[ColumnOrName]) -> list[Column]:
    return [as_column(column) for column in columns]


def string_array_literal(texts: Iterable[str]) -> Column:
    """Return a constant string array. Unlike `lit`, this builds a single expression regardless of array length."""
    return F.from_json(F.lit(json.dumps(list(texts))), "array<string>")


def descending(column: ColumnOrName) -> Column:
    """Return a descending sort key with nulls last."""
    return as_column(column).desc_nulls_last()


def sort_keys(order_by: Iterable[ColumnOrName]) -> list[Column]:
    """Convert names to ascending, nulls-last sort keys. Expressions such as `descending(...)` are left unchanged."""
    return [
        key if isinstance(key, Column) else as_column(key).asc_nulls_last()
        for key in order_by
    ]
