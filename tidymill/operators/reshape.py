"""Pivot and unpivot operators.

Pivot labels inferred from data may differ only in case, contain dots or collide with another column name. Such
columns are therefore referenced by position and renamed in the last step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidymill.functions.columns import as_column, as_columns
from tidymill.operators.cleaning import drop_nulls
from tidymill.operators.grouping import group_sum
from tidymill.storage import checkpointed

Labels = Sequence[object] | Mapping[object, str]


class RepeatedCellError(ValueError):
    """Raised when a strict pivot finds multiple rows for the same key and label."""


@dataclass(frozen=True)
class StrictPivot:
    """Strict pivot result: `wide` holds the keys with no duplicates; `repeated` lists the others' duplicate cells."""

    wide: DataFrame
    repeated: DataFrame


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    var_name: str = "variable",
    value_name: str = "value",
    value_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot to one row per input row and value column (by default, every non-id column). Nulls are preserved.

    Value columns of mixed types are cast to string unless they are all numeric.
    """
    fields = df.schema.fields
    id_positions = [df.columns.index(name) for name in id_columns]
    if value_columns is None:
        value_positions = [i for i in range(len(fields)) if i not in id_positions]
    else:
        value_positions = [df.columns.index(name) for name in value_columns]

    positional_df = df.toDF(*map(str, range(len(fields))))
    ids = [str(i) for i in id_positions]
    types = {fields[i].dataType for i in value_positions}
    cast_to_string = len(types) > 1 and not all(
        isinstance(data_type, NumericType) for data_type in types
    )
    values = [
        (F.col(str(i)).cast("string") if cast_to_string else F.col(str(i))).alias(
            fields[i].name
        )
        for i in value_positions
    ]
    if values:
        long_df = positional_df.unpivot(ids, values, "variable", "value")
    else:
        long_df = positional_df.select(
            *ids, F.lit(None).cast("string"), F.lit(None).cast("double")
        ).limit(0)
    return long_df.toDF(*id_columns, var_name, value_name)


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    labels: Labels | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Pivot to one row per `index` and one column per label, summing `value` and filling empty cells with 0.

    Rows with a null index or label are dropped. `labels` lists the labels or maps each to its column name; if omitted,
    they are inferred from the data and sorted. If `ordered` is set, the rows are sorted by `index`.
    """
    source_df = drop_nulls(df, [*index, column])
    if labels is None:
        source_df = checkpointed(group_sum(source_df, [*index, column], {value: value}))
        labels = _collect_pivot_labels(source_df, column)
    names = _column_names(labels)
    keys = [f"_key_{i}" for i in range(len(index))]
    positions = list(range(1, len(names) + 1))
    encoded = source_df.select(
        *as_columns(index), _label_position(df, column, list(names)), as_column(value)
    )
    wide = (
        encoded.toDF(*keys, "_place", "_value")
        .groupBy(*keys)
        .pivot("_place", positions or [0])
        .sum("_value")
    )
    cells = [f"coalesce(`{position}`, 0)" for position in positions]
    return (
        (wide.orderBy(*keys) if ordered else wide)
        .selectExpr(*keys, *cells)
        .toDF(*index, *names.values())
    )


def pivot_strict(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    value: str,
    labels: Labels | None = None,
    fail: bool = False,
) -> StrictPivot:
    """Pivot `value` into one column per label without aggregating values. Empty cells are null.

    A key with multiple rows for one label is excluded from the wide output, and its duplicate cells are reported with
    their `row_count`. If `fail` is set, any duplicate cell raises `RepeatedCellError`. Null is a valid key; rows whose
    label is null or not in `labels` are dropped.
    """
    names = _column_names(
        _collect_pivot_labels(df, column) if labels is None else labels
    )
    if not names:
        raise ValueError(f"there are no labels in {column!r} to make columns of")
    label_type = df.schema[column].dataType
    cells = []
    for i, label in enumerate(names):
        matches_label = as_column(column) == label
        cell = F.struct(
            F.lit(label).cast(label_type).alias("label"),
            F.count_if(matches_label).alias("row_count"),
            F.first(F.when(matches_label, as_column(value)), ignorenulls=True).alias(
                "value"
            ),
        )
        cells.append(cell.alias(f"_cell_{i}"))
    keys = as_columns(index)
    grouped = checkpointed(
        df.filter(as_column(column).isin(list(names))).groupBy(*keys).agg(*cells)
    )

    cells = [F.col(f"_cell_{i}") for i in range(len(names))]
    has_duplicates = reduce(or_, [cell["row_count"] > 1 for cell in cells])
    duplicates = (
        grouped.filter(has_duplicates)
        .select(*keys, F.explode(F.array(*cells)).alias("_cell"))
        .filter(F.col("_cell.row_count") > 1)
        .select(*keys, F.col("_cell.label").alias(column), "_cell.row_count")
    )
    if fail and (example := duplicates.first()):
        raise RepeatedCellError(f"more than one row for the cell {example.asDict()}")
    values = [cell["value"].alias(name) for cell, name in zip(cells, names.values())]
    return StrictPivot(
        grouped.filter(~has_duplicates).select(*keys, *values), duplicates
    )


def _column_names(labels: Labels) -> dict[object, str]:
    return (
        dict(labels)
        if isinstance(labels, Mapping)
        else {label: str(label) for label in labels}
    )


def _label_position(df: DataFrame, column: str, labels: Sequence[object]) -> Column:
    """Return the one-based position of a row's label in `labels`, or 0 if it is not found."""
    label_type = df.schema[column].dataType
    return F.array_position(
        F.array(*[F.lit(label).cast(label_type) for label in labels]), as_column(column)
    )


def _collect_pivot_labels(df: DataFrame, column: str) -> list[object]:
    """The sorted labels. They become a schema, so there may be at most `spark.sql.pivotMaxValues` of them."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        drop_nulls(df.select(as_column(column))).distinct().limit(limit + 1).collect()
    )
    if len(label_rows) > limit:
        raise ValueError(
            f"{column!r} has more than {limit} labels; raise spark.sql.pivotMaxValues or keep it long"
        )
    return sorted(row[0] for row in label_rows)
