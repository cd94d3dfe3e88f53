"""Projection, filter and lookup operators. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column, as_columns


def select_columns(
    df: DataFrame, columns: Sequence[str] | Mapping[str, ColumnOrName]
) -> DataFrame:
    """Select the listed columns or, given a mapping, select each value aliased to its key."""
    if isinstance(columns, Mapping):
        return df.select(
            *[as_column(column).alias(name) for name, column in columns.items()]
        )
    return df.select(*as_columns(columns))


def derive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns in order, so that each can reference earlier ones."""
    for name, column in columns.items():
        df = df.withColumn(name, column)
    return df


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of `columns` with the result of applying `transform` to it."""
    return df.withColumns({name: transform(as_column(name)) for name in columns})


def filter_mask(df: DataFrame, mask: Column) -> DataFrame:
    """Keep the rows where `mask` is true, with all their columns. A null mask drops the row."""
    return df.filter(mask)


def lookup_label(
    df: DataFrame, label_column: str, labels: Sequence[object]
) -> DataFrame:
    """Return the rows whose `label_column` is in `labels`, with that column first. Unmatched labels are ignored."""
    other_columns = [name for name in df.columns if name != label_column]
    return select_columns(
        df.filter(as_column(label_column).isin(list(labels))),
        [label_column, *other_columns],
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that downstream filters do not re-evaluate column expressions. Rows are unchanged.

    Spark pushes a filter below a projection by inlining the projection's expressions. If those expressions parse
    strings, each value would be parsed again for every reference in the filter.
    """
    return df.select(F.inline(F.array(F.struct(*as_columns(df.columns)))))
