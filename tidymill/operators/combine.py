"""Unions and joins.

Broadcast joins are never forced. Spark broadcasts a side only if its estimated size is below
`spark.sql.autoBroadcastJoinThreshold`; otherwise it shuffles both sides, and adaptive query execution (AQE) splits
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column
from tidymill.operators.cleaning import fill_nulls
from tidymill.operators.grouping import group_count

JOIN_KINDS = ("inner", "left")


def concat(
    tables: Sequence[DataFrame] | Mapping[str, DataFrame],
    source_column: str = "source_table",
) -> DataFrame:
    """Union tables by column name, filling missing columns with null.

    If `tables` is a mapping, `source_column` records the name of each row's source table.
    """
    if isinstance(tables, Mapping):
        tables = [
            df.select(F.lit(name).alias(source_column), "*")
            for name, df in tables.items()
        ]
    if not tables:
        raise ValueError("there are no tables to stack")
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join two tables using null-safe key equality. Duplicate keys produce one row per matching pair.

    Join keys appear once in the output. Other columns present on both sides are disambiguated with `suffixes`.

    A null-safe join never shares its shuffle with an upstream or downstream aggregation on the same keys. AQE can
    therefore still split skewed partitions, so use this function to join per-group aggregates back to their rows.
    """
    if how not in JOIN_KINDS:
        raise ValueError(f"how must be one of {JOIN_KINDS}, not {how!r}")
    overlapping_cols = (set(left.columns) & set(right.columns)) - set(on)
    left = left.withColumnsRenamed(
        {name: name + suffixes[0] for name in overlapping_cols}
    )
    right = right.withColumnsRenamed(
        {name: name + suffixes[1] for name in overlapping_cols}
    )
    return _join_null_safe(left, right, on, how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint that the next join of `df` should use a shuffle sort-merge join.

    Spark estimates table size from file size, which is misleading for exploded rows or highly compressible text.
    A broadcast would collect all of that data into a single process.
    """
    return df.hint("merge")


def without_known(
    df: DataFrame, existing_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose keys are not in `existing_df`, using a null-safe left anti join."""
    return _join_null_safe(df, existing_df, on, "left_anti")


def attach_counts(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a column counting each row's matches in `other_df`, or 0 if there are none. Null keys never match."""
    return fill_nulls(merge(df, group_count(other_df, on, name), on, "left"), {name: 0})


def _join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    if not on:
        raise ValueError("a join needs at least one key")
    right_keys = {key: f"_right_key_{index}" for index, key in enumerate(on)}
    conditions: list[Column] = [
        as_column(key).eqNullSafe(F.col(renamed)) for key, renamed in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
