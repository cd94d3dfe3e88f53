"""Aggregates with fixed-size buffers, allowing partial aggregation before the shuffle regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column, as_columns


def total(value: ColumnOrName) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(as_column(value)), F.lit(0))


def first_in_order(value: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Return the value from the group's first row, even if it is null. The `order_by` columns must not be null."""
    return F.min_by(as_column(value), rank_key(order_by))


def last_known(value: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Return the group's last non-null value. The `order_by` columns must not be null."""
    value = as_column(value)
    return F.max_by(value, F.when(value.isNotNull(), rank_key(order_by)))


def rank_key(order_by: Sequence[str]) -> Column:
    """Combine the `order_by` columns into a single sort key.

    A single column is not wrapped in a struct, as that would force sort-based instead of hash aggregation.
    """
    return (
        as_column(order_by[0])
        if len(order_by) == 1
        else F.struct(*as_columns(order_by))
    )
