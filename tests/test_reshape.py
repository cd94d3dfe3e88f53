from __future__ import annotations

import pytest

from tests.compare import assert_rows
from tidymill import operators
from tidymill.session import overridden

EDGE_CASE_LABELS = ["", "0", "1", "A", "`", "a", "a.b", "key"]


def test_melt_preserves_nulls_and_casts_mixed_types_to_string(spark):
    df = spark.createDataFrame([(1, -2, None)], "id bigint, count bigint, note string")
    assert_rows(operators.melt(df, ["id"]), [(1, "count", "-2"), (1, "note", None)])
    assert_rows(operators.melt(df, ["id"], value_columns=["count"]), [(1, "count", -2)])


def test_pivot_sums_values_fills_missing_cells_and_drops_null_keys(spark):
    rows = [
        ("n", "x", 1),
        ("n", "x", 2),
        ("s", "y", 4),
        ("s", "x", None),
        (None, "z", 8),
        ("w", None, 16),
    ]
    df = spark.createDataFrame(rows, ["key", "label", "value"])
    wide_df = operators.pivot_table(df, ["key"], "label", "value", ordered=True)
    assert wide_df.columns == ["key", "x", "y"]
    assert_rows(wide_df, [("n", 3, 0), ("s", 0, 4)], ordered=True)


def test_pivot_supports_arbitrary_string_labels(spark):
    rows = [("k", label, i) for i, label in enumerate(EDGE_CASE_LABELS)]
    wide_df = operators.pivot_table(
        spark.createDataFrame(rows, ["key", "label", "value"]),
        ["key"],
        "label",
        "value",
    )
    assert wide_df.columns == ["key", *EDGE_CASE_LABELS]
    assert_rows(operators.melt(wide_df, ["key"]), rows)


def test_pivot_raises_instead_of_truncating_when_labels_exceed_limit(spark):
    df = spark.range(5).selectExpr("0 AS key", "id AS label", "1 AS value")
    with overridden(spark, {"spark.sql.pivotMaxValues": "4"}), pytest.raises(
        ValueError, match="more than 4 labels"
    ):
        operators.pivot_table(df, ["key"], "label", "value")


def test_melt_and_strict_pivot_round_trip(spark):
    rows = [("jan", 7, None), ("feb", None, None), (None, 1, 2)]
    long_df = operators.melt(
        spark.createDataFrame(rows, "month string, north bigint, south bigint"),
        ["month"],
    )
    pivot = operators.pivot_strict(long_df, ["month"], "variable", "value", fail=True)
    assert pivot.wide.columns == ["month", "north", "south"]
    assert_rows(pivot.wide, rows)


def test_strict_pivot_rejects_keys_with_duplicate_cells(spark):
    rows = [
        ("a", 1, None),
        ("a", 1, None),
        ("a", 2, 5.0),
        ("b", 2, 6.0),
        ("b", 9, 1.0),
        ("b", 9, 1.0),
    ]
    df = spark.createDataFrame(rows, ["key", "year", "value"])
    pivot = operators.pivot_strict(df, ["key"], "year", "value", [1, 2])
    assert_rows(pivot.wide, [("b", None, 6.0)])
    assert_rows(pivot.repeated, [("a", 1, 2)])
    with pytest.raises(operators.RepeatedCellError, match="'key': 'a'"):
        operators.pivot_strict(df, ["key"], "year", "value", [1, 2], fail=True)
