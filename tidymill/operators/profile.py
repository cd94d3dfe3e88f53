"""Table profiling with one output row per column. NaN counts as missing; an empty table still lists its columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tidymill.functions.columns import as_column, as_columns
from tidymill.operators.cleaning import drop_nulls, nans_to_nulls
from tidymill.operators.combine import concat
from tidymill.operators.reshape import melt
from tidymill.operators.selection import with_pushdown_barrier
from tidymill.operators.summaries import (
    NUMBER_FIGURES,
    OCCURRENCES,
    QUARTILES,
    TEXT_FIGURES,
    VALUE,
    summarize_numbers,
    summarize_texts,
)
from tidymill.session import run_concurrently
from tidymill.storage import checkpointed

_TYPE_CATEGORIES = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType, DateType), "timestamp"),
)

# A HyperLogLog sketch with 2**16 registers takes at most 64 KiB and has a standard error of 0.4%.
SKETCH_BITS = 16


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's `column_position`, `kind`, `row_count` and `non_null` in one pass with no large shuffle."""

    def build_aggs(name: str, column: Column) -> list[Column]:
        return [
            F.lit(df.columns.index(name)).cast("bigint").alias("column_position"),
            F.lit(_type_category(df.schema[name].dataType)).alias("kind"),
            F.count("*").alias("row_count"),
            F.count(column).alias("non_null"),
        ]

    return _aggregate_per_column(nans_to_nulls(df), build_aggs)


def null_counts(df: DataFrame, name: str = "missing") -> DataFrame:
    """Count the missing values in each column."""
    return table_info(df).select(
        "column_name", (F.col("row_count") - F.col("non_null")).alias(name)
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    return summarize_numbers(
        _value_counts(df, columns, "double"), ["column_name"]
    ).drop("row_count")


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    occurrences: str | None = None,
) -> DataFrame:
    """Compute the `describe_numeric` statistics of one column within each group.

    For pre-aggregated input, `occurrences` names the column that holds each row's frequency.
    """
    values = nans_to_nulls(
        drop_nulls(df, keys).withColumn(VALUE, as_column(value_column).cast("double"))
    )
    count = F.sum(as_column(occurrences)) if occurrences else F.count("*")
    counts = values.groupBy(*as_columns(keys), VALUE).agg(count.alias(OCCURRENCES))
    return summarize_numbers(counts, keys).drop("row_count")


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, exact distinct count and mode of `columns`, comparing values as strings."""
    return summarize_texts(_value_counts(df, columns, "string"), ["column_name"]).drop(
        "row_count"
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile several tables, with distribution statistics for numeric columns and frequency statistics for others."""
    numeric_counts, text_counts = {}, {}
    for name, df in tables.items():
        numeric = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        numeric_counts[name] = _value_counts(df, numeric, "double")
        text_counts[name] = _value_counts(
            df, [column for column in df.columns if column not in numeric], "string"
        )
    keys = ["table_name", "column_name"]
    summaries = run_concurrently(
        next(iter(tables.values())).sparkSession,
        lambda: checkpointed(
            summarize_numbers(concat(numeric_counts, "table_name"), keys)
        ),
        lambda: checkpointed(summarize_texts(concat(text_counts, "table_name"), keys)),
    )
    return concat(summaries).select(
        *keys, "row_count", "non_null", *NUMBER_FIGURES, *TEXT_FIGURES
    )


def describe_numeric_approx(
    df: DataFrame, columns: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Approximate `describe_numeric` in one pass, shuffling only sketches. The quartile rank error is 1/`accuracy`."""

    def build_aggs(name: str, column: Column) -> list[Column]:
        quartiles = F.percentile_approx(column, list(QUARTILES.values()), accuracy)
        return [
            F.count(column).alias("non_null"),
            F.avg(column).alias("mean"),
            F.stddev_samp(column).alias("std"),
            F.min(column).alias("min_value"),
            *[quartiles[i].alias(quartile) for i, quartile in enumerate(QUARTILES)],
            F.max(column).alias("max_value"),
        ]

    return _aggregate_per_column(
        with_pushdown_barrier(_cast_columns(df, columns, "double")), build_aggs
    )


def describe_categorical_approx(
    df: DataFrame, columns: Sequence[str], tracked_values: int = 10_000
) -> DataFrame:
    """Approximate `describe_categorical` in one pass, shuffling only sketches.

    `n_unique` has a standard error of 0.4%, and `top_freq` is off by at most 3.5/`tracked_values` of the value count.
    """

    def build_aggs(name: str, column: Column) -> list[Column]:
        # Hash first, because the sketch would skip empty strings.
        hll_sketch = F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_BITS
        )
        # Take the top two, as one may be null. If no frequency exceeds the sketch's error bound, any value will do.
        top_items = F.call_function(
            "approx_top_k", column, F.lit(2), F.lit(tracked_values)
        )
        top = F.get(F.filter(top_items, lambda entry: entry["item"].isNotNull()), 0)
        return [
            F.count(column).alias("non_null"),
            F.hll_sketch_estimate(hll_sketch).alias("n_unique"),
            F.coalesce(top["item"], F.min(column)).alias("top_value"),
            F.coalesce(top["count"], F.when(F.count(column) > 0, 1)).alias("top_freq"),
        ]

    return _aggregate_per_column(
        with_pushdown_barrier(_cast_columns(df, columns, "string")), build_aggs
    )


def _type_category(data_type: DataType) -> str:
    return next(
        (kind for types, kind in _TYPE_CATEGORIES if isinstance(data_type, types)),
        data_type.simpleString(),
    )


def _cast_columns(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    return nans_to_nulls(df).select(
        *[as_column(name).cast(data_type).alias(name) for name in columns]
    )


def _aggregate_per_column(
    df: DataFrame, build_aggs: Callable[[str, Column], list[Column]]
) -> DataFrame:
    """Compute the aggregates that `build_aggs` returns for each column, all in one pass."""
    rows = [
        F.struct(F.lit(name).alias("column_name"), *build_aggs(name, as_column(name)))
        for name in df.columns
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _value_counts(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    """Count values by `column_name`, adding a zero-count row per column so that empty columns still appear."""
    values = _cast_columns(df, columns, data_type)
    long_df = melt(values, [], "column_name", VALUE).withColumn(
        VALUE, F.col(VALUE).cast(data_type)
    )
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns)).cast("array<string>")).alias("column_name"),
        F.lit(0).alias(OCCURRENCES),
    )
    return concat(
        [
            long_df.groupBy("column_name", VALUE).agg(F.count("*").alias(OCCURRENCES)),
            zero_counts,
        ]
    )
