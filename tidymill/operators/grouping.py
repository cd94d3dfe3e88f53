"""Grouped totals and counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.aggregates import total
from tidymill.functions.columns import ColumnOrName, as_column, as_columns
from tidymill.operators.cleaning import drop_nulls


def aggregate(df: DataFrame, keys: Sequence[str], /, **aggregates: Column) -> DataFrame:
    """Group by `keys` and compute the named aggregates. Rows with a null key are dropped.

    With no keys, the result is a single row for the whole table, even if the table is empty.
    """
    agg_exprs = [column.alias(name) for name, column in aggregates.items()]
    return drop_nulls(df, keys).groupBy(*as_columns(keys)).agg(*agg_exprs)


def group_sum(
    df: DataFrame, keys: Sequence[str], sums: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute the named sums per group. A group with no non-null values sums to 0."""
    return aggregate(df, keys, **{name: total(value) for name, value in sums.items()})


def group_count(
    df: DataFrame, keys: Sequence[str], name: str = "row_count"
) -> DataFrame:
    """Count the rows in each group."""
    return aggregate(df, keys, **{name: F.count("*")})


def group_count_distinct(
    df: DataFrame, keys: Sequence[str], counts: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Compute `row_count` and the named exact counts of distinct non-null values per group.

    Spark shuffles by both group key and value, so a large group is distributed across all tasks.
    """
    distinct_counts = {
        name: F.count_distinct(as_column(value)) for name, value in counts.items()
    }
    return aggregate(df, keys, row_count=F.count("*"), **distinct_counts)


def group_mean_stddev(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute `row_count`, `mean` and the population standard deviation `std_pop` per group."""
    column = as_column(value)
    return aggregate(
        df,
        keys,
        row_count=F.count("*"),
        mean=F.avg(column),
        std_pop=F.stddev_pop(column),
    )


def global_totals(df: DataFrame, value: str) -> DataFrame:
    """Return a single row with `row_count` and the `value_count`, `total` and `mean` of the non-null values."""
    column = as_column(value)
    return aggregate(
        df,
        [],
        row_count=F.count("*"),
        value_count=F.count(column),
        total=total(column),
        mean=F.avg(column),
    )
