"""Tests for the selection, cleaning, aggregation, join and union operators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tidymill import operators
from tidymill.sources import from_columns, from_records


def test_series_supports_lookup_filter_and_aggregation(spark):
    series = from_columns(
        spark, {"label": list("dbac"), "value": np.array([4, 7, -5, 3])}
    )
    assert_rows(operators.lookup_label(series, "label", ["a", "absent"]), [("a", -5)])
    assert_rows(
        operators.filter_mask(series, F.col("value") > 0),
        [("d", 4), ("b", 7), ("c", 3)],
    )
    assert_rows(operators.global_totals(series, "value"), [(4, 4, 9, 2.25)])


def test_from_records_allows_missing_keys(spark):
    records = [{"a": 1}, {"b": math.nan, "a": 2}, {"b": 0.5}]
    assert_rows(from_records(spark, records), [(1, None), (2, None), (None, 0.5)])
    assert from_records(spark, [], "a bigint, b string").dtypes == [
        ("a", "bigint"),
        ("b", "string"),
    ]


def test_operators_support_special_characters_in_column_names(spark):
    df = from_columns(spark, {"a.b": [1, None], "c `d`": [1.5, None]})
    assert_rows(
        operators.select_columns(operators.drop_nulls(df), {"x": "c `d`"}), [(1.5,)]
    )
    assert_rows(
        operators.group_sum(
            operators.fill_nulls(df, {"a.b": 1}), ["a.b"], {"sum": "c `d`"}
        ),
        [(1, 1.5)],
    )


def test_drop_nulls_and_fill_nulls_treat_nan_as_null(spark):
    df = spark.createDataFrame(
        [(1, math.nan), (2, None), (None, 3.0)], "id bigint, value double"
    )
    assert_rows(operators.drop_nulls(df, ["value"]), [(None, 3.0)])
    assert_rows(
        operators.fill_nulls(df, {"value": 0}), [(1, 0.0), (2, 0.0), (None, 3.0)]
    )


def test_cast_truncates_fractions_and_returns_null_for_invalid_values(spark):
    df = spark.createDataFrame(
        [(-2.7, "2.7", 1), (math.nan, "junk", 300)], "a double, b string, c bigint"
    )
    cast_df = operators.cast_columns(df, {"a": "bigint", "b": "bigint", "c": "tinyint"})
    assert_rows(cast_df, [(-2, 2, 1), (None, None, None)])


def test_drop_duplicates_keeps_entire_first_row_per_key(spark):
    rows = [(None, 3, "a"), (None, 1, "z"), ("k", 2, None), ("k", 5, "b")]
    df = spark.createDataFrame(rows, ["key", "place", "note"])
    assert_rows(
        operators.drop_duplicates(df, ["key"], ["place"]),
        [(None, 1, "z"), ("k", 2, None)],
    )


def test_aggregations_drop_null_keys_and_sum_all_null_groups_to_zero(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", None), (None, 9)], "key string, value bigint"
    )
    assert_rows(
        operators.group_sum(df, ["key"], {"total": "value"}), [("a", 2), ("b", 0)]
    )
    assert_rows(
        operators.group_count_distinct(df, ["key"], {"n": "value"}),
        [("a", 2, 1), ("b", 1, 0)],
    )
    assert_rows(
        operators.group_mean_stddev(df, ["key"], "value"),
        [("a", 2, 1.0, 0.0), ("b", 1, None, None)],
    )


def test_merge_is_null_safe_fans_out_duplicates_and_suffixes_overlapping_columns(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("", 3)], ["key", "year"])
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 20)], ["key", "year"])
    matched = [("a", 1, 10), ("a", 1, 11), (None, 2, 20)]
    assert operators.merge(left, right, ["key"]).columns == ["key", "year_x", "year_y"]
    assert_rows(operators.merge(left, right, ["key"]), matched)
    assert_rows(
        operators.merge(left, right, ["key"], "left"), [*matched, ("", 3, None)]
    )
    assert_rows(operators.without_known(left, right, ["key"]), [("", 3)])
    assert_rows(
        operators.attach_counts(left, right, ["key"], "n"),
        [("a", 1, 2), (None, 2, 0), ("", 3, 0)],
    )


def test_merge_requires_at_least_one_join_key(spark):
    with pytest.raises(ValueError, match="at least one key"):
        operators.merge(spark.range(2), spark.range(2), [])


def test_concat_aligns_columns_by_name(spark):
    upper = from_columns(spark, {"a": [1], "b": ["x"]})
    lower = from_columns(spark, {"c": [0.5], "a": [2]})
    assert_rows(
        operators.concat({"upper": upper, "lower": lower}),
        [("upper", 1, "x", None), ("lower", 2, None, 0.5)],
    )
