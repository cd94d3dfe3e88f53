"""Sorting, row numbering and running totals for tables that are too large for a single task.

A window without partition keys would move every row to one task. Instead, the table is range-partitioned into sorted
blocks, and a single offset per block converts block-local positions and sums into global ones.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.aggregates import total
from tidymill.functions.columns import ColumnOrName, as_column, sort_keys
from tidymill.operators.combine import merge
from tidymill.storage import checkpointed, materialize_as_parquet

BLOCK = "_block"
POSITION_IN_BLOCK = "_place_in_block"

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by column names (ascending) and `descending(...)` keys, with nulls last in both directions."""
    return df.orderBy(*sort_keys(order_by))


def head(df: DataFrame, order_by: Sequence[ColumnOrName], n: int = 5) -> DataFrame:
    """Return the first `n` rows in the given order. Each task keeps only its top `n`, avoiding a full sort."""
    return sort_rows(df, order_by).limit(n)


def sorted_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort `df` and tag each row with its `BLOCK` (shuffle partition) and its `POSITION_IN_BLOCK`.

    Block boundaries are sampled and vary between evaluations, so the result is checkpointed to ensure that
    every consumer and every retried task sees the same blocks.
    """
    tags = {
        BLOCK: F.spark_partition_id(),
        POSITION_IN_BLOCK: F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK),
    }
    return checkpointed(sort_rows(df, order_by).withColumns(tags))


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "row_index"
) -> DataFrame:
    """Sort `df` and add a consecutive zero-based row index. Rows are returned in index order.

    End `order_by` with a unique column: ties are numbered nondeterministically and cannot be split across tasks.
    """
    return _number_and_count_rows(df, order_by, name)[0]


def with_group_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a zero-based row index per group. Unlike a `row_number` window, this splits large groups across tasks."""
    indexed = with_row_index(df, [*keys, *order_by], name)
    # Materialize the offsets so Spark knows their size and can broadcast them if small, avoiding another shuffle.
    offsets = materialize_as_parquet(
        indexed.groupBy(*map(as_column, keys)).agg(
            F.min(as_column(name)).alias("_group_start")
        )
    )
    return (
        merge(indexed, offsets, keys)
        .withColumn(name, as_column(name) - F.col("_group_start"))
        .drop("_group_start")
    )


def lookup_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    positions: Sequence[int],
    name: str = "row_position",
) -> DataFrame:
    """Return the rows at zero-based `positions` in the given order. Negative positions count from the end."""
    indexed, row_count = _number_and_count_rows(df, order_by, name)
    indices = [
        position + row_count if position < 0 else position for position in positions
    ]
    return indexed.filter(as_column(name).isin(indices)).select(
        as_column(name), *map(as_column, df.columns)
    )


def labeled_series(
    df: DataFrame, value: str, label: str, order_by: Sequence[str]
) -> DataFrame:
    """Return a column as a series: `default_label` (zero-based index by `order_by`), `label` and `series_value`."""
    projected = df.select(*map(as_column, dict.fromkeys([*order_by, label, value])))
    return with_row_index(projected, order_by, "default_label").select(
        "default_label",
        as_column(label).alias("label"),
        as_column(value).alias("series_value"),
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], sums: Mapping[str, str]
) -> DataFrame:
    """Add running totals that include the current row. `sums` maps output names to input columns."""
    blocks = sorted_blocks(df, order_by)
    per_block = blocks.groupBy(BLOCK).agg(
        *[total(column).alias(name) for name, column in sums.items()]
    )
    block_totals = per_block.collect()
    window = (
        Window.partitionBy(BLOCK)
        .orderBy(POSITION_IN_BLOCK)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {}
    for name, column in sums.items():
        data_type = per_block.schema[name].dataType.simpleString()
        block_offset = _block_prefix_sum(
            {row[BLOCK]: row[name] for row in block_totals}, data_type
        )
        running_totals[name] = block_offset + F.coalesce(
            F.sum(as_column(column)).over(window), F.lit(0)
        )
    return blocks.withColumns(running_totals).drop(BLOCK, POSITION_IN_BLOCK)


def _number_and_count_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> tuple[DataFrame, int]:
    blocks = sorted_blocks(df, order_by)
    block_sizes = dict(blocks.groupBy(BLOCK).count().collect())
    position = _block_prefix_sum(block_sizes, "bigint") + F.col(POSITION_IN_BLOCK)
    return blocks.withColumn(name, position).drop(BLOCK, POSITION_IN_BLOCK), sum(
        block_sizes.values()
    )


def _block_prefix_sum(block_totals: Mapping[int, float], data_type: str) -> Column:
    """Look up the total of all preceding blocks in a constant array with one entry per shuffle partition."""
    prefix_sums = accumulate(
        (block_totals.get(block, 0) for block in range(max(block_totals, default=0))),
        initial=0,
    )
    return F.from_json(
        F.lit(json.dumps(list(prefix_sums), default=str)), f"array<{data_type}>"
    )[F.col(BLOCK)]
