"""Null handling, deduplication and type casting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

from tidymill.functions.columns import as_column, as_columns
from tidymill.functions.missing import finite_or_null, nan_to_null
from tidymill.functions.numbers import whole_number
from tidymill.functions.text import parse_as
from tidymill.operators.selection import (
    with_pushdown_barrier,
    map_columns,
    select_columns,
)
from tidymill.operators.skew import SAMPLE_STEP, find_hot_keys

ROWS_PER_SORT = 1_000_000


def float_columns(df: DataFrame) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column, so missing values have a single representation."""
    return map_columns(df, float_columns(df), nan_to_null)


def non_finite_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null, for formats that cannot represent them."""
    return map_columns(df, float_columns(df), finite_or_null)


def drop_nulls(df: DataFrame, required: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the `required` columns (all columns by default)."""
    required = df.columns if required is None else required
    conditions = [column.isNotNull() for column in as_columns(required)]
    conditions += [
        ~F.isnan(as_column(name)) for name in float_columns(df) if name in required
    ]
    return df.filter(reduce(and_, conditions)) if conditions else df


def fill_nulls(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace null and NaN in each named column with its fill value."""
    float_cols = float_columns(df)
    return df.withColumns(
        {
            name: F.coalesce(
                nan_to_null(name) if name in float_cols else as_column(name),
                F.lit(fill_value),
            )
            for name, fill_value in fill_values.items()
        }
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to `types`. Integer casts truncate toward zero; invalid or out-of-range values become null."""
    float_cols = float_columns(df)
    string_cols = text_columns(df)
    converted = {}
    for name, type_name in types.items():
        target_type = DataType.fromDDL(type_name)
        if name in string_cols:
            converted[name] = parse_as(name, target_type)
        elif name in float_cols:
            prepare = (
                whole_number if isinstance(target_type, IntegralType) else nan_to_null
            )
            converted[name] = prepare(name).try_cast(target_type)
        else:
            converted[name] = as_column(name).try_cast(target_type)
    return df.withColumns(converted)


def drop_duplicates(
    df: DataFrame, subset: Sequence[str] | None = None, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `subset`, keeping the first row by `order_by`. Nulls compare as equal.

    Selecting the first row requires a sort, so a large table is repartitioned to about `ROWS_PER_SORT` rows per
    partition, estimated from a sample. Hot keys would skew their partitions, so they are aggregated before the shuffle.
    """
    subset = df.columns if subset is None else subset
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in subset
    ]
    if not value_cols:
        return df.distinct()
    keys = as_columns(subset)
    key_hash = F.xxhash64(*keys)

    def keep_first_per_key(rows: DataFrame) -> DataFrame:
        # Spark uses sort-based aggregation for structs. Grouping by the hash first avoids most key comparisons.
        grouped = rows.groupBy("_digest", *keys).agg(
            F.min(F.struct(*as_columns(value_cols))).alias("_first")
        )
        return select_columns(grouped.select(*keys, "_first.*"), df.columns)

    hashed = df.withColumn("_digest", key_hash)
    sample = df.sample(1 / SAMPLE_STEP, seed=0)
    num_partitions = (
        1 if df.isStreaming else math.ceil(sample.count() * SAMPLE_STEP / ROWS_PER_SORT)
    )
    if num_partitions <= 1:
        return keep_first_per_key(hashed)
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    if not (hot_keys := find_hot_keys(sample, key_hash)):
        return keep_first_per_key(hashed.repartition(num_partitions, "_digest"))
    hashed = with_pushdown_barrier(hashed)
    is_hot = F.col("_digest").isin(list(hot_keys))
    return keep_first_per_key(
        hashed.filter(~is_hot).repartition(num_partitions, "_digest")
    ).union(keep_first_per_key(hashed.filter(is_hot)))
