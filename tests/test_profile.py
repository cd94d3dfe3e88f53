from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests import by_hand
from tests.compare import assert_rows, sql_rows
from tidymill import operators
from tidymill.queries import profiles
from tidymill.sources import from_columns


def test_quartiles_are_interpolated(spark):
    df = spark.createDataFrame(
        [(value,) for value in (4.0, 7.0, -5.0, 3.0, None, math.nan)], ["x"]
    )
    assert_rows(
        operators.describe_numeric(df, ["x"]),
        [("x", 4, 2.25, math.sqrt(26.25), -5, 1.0, 3.5, 4.75, 7)],
    )


@pytest.mark.usefixtures("many_partitions")
def test_describe_groups_matches_numpy_across_partitions(spark):
    rng = random.Random(4)
    groups = {
        "spread": [rng.gauss(0, 5) for _ in range(501)],
        "hot value": [2.5] * 400 + [rng.random() * 5 for _ in range(202)],
        "large and close": [5e9 + rng.randrange(10) for _ in range(99)],
        "constant": [0.1] * 3,
        "pair": [1.0, 2.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(
        [*rows, ("single", 1.0), ("none", None), (None, 1.0)], ["group", "x"]
    )
    expected = [
        (
            name,
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in groups.items()
    ]
    expected += [("single", 1, 1, None, 1, 1, 1, 1, 1), ("none", 0, *[None] * 7)]
    assert_rows(operators.describe_groups(df, ["group"], "x"), expected)


def test_top_value_breaks_ties_by_smallest_value(spark):
    df = from_columns(
        spark,
        {"x": ["b", "b", "B", "B", "", None, None, None], "y": [None] * 8},
        "x string, y string",
    )
    assert_rows(
        operators.describe_categorical(df, ["x", "y"]),
        [("x", 5, 3, "B", 2), ("y", 0, 0, None, None)],
    )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_approximate_quartiles_are_within_rank_error_bounds(spark, data_dirs, tables):
    exact_stats = {
        row[0]: row
        for row in sql_rows(profiles.DESCRIBE_NUMERIC_SQL, data_dirs[tables])
    }
    summary = profiles.describe_numeric_approx(spark, data_dirs[tables]).collect()
    assert_rows(
        [(*row[:5], row[-1]) for row in summary],
        [(*row[:5], row[-1]) for row in exact_stats.values()],
    )
    for row in summary:
        raw_rows = sql_rows(
            f"SELECT {row.column_name} FROM sales_raw", data_dirs[tables]
        )
        values = [
            number
            for (text,) in raw_rows
            if (number := by_hand.number(text)) is not None
        ]
        for probability, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (
                sum(value < quartile for value in values)
                <= (probability + 0.001) * len(values) + 1
            )
            assert (
                sum(value <= quartile for value in values)
                >= (probability - 0.001) * len(values) - 1
            )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_approximate_frequencies_are_within_error_bounds(spark, data_dirs, tables):
    summary = profiles.describe_categorical_approx(spark, data_dirs[tables]).collect()
    assert len(summary) == 9
    for name, non_null, n_unique, top_value, top_freq in summary:
        raw_rows = sql_rows(
            f"SELECT {name}::VARCHAR FROM sales_raw WHERE {name} IS NOT NULL",
            data_dirs[tables],
        )
        counts = Counter(text for (text,) in raw_rows)
        assert non_null == len(raw_rows)
        if counts:
            assert abs(n_unique - len(counts)) <= max(2, 0.05 * len(counts))
            assert (
                top_value in counts
                and counts[top_value] >= max(counts.values()) - 0.002 * non_null
            )
            assert abs(top_freq - counts[top_value]) <= 0.002 * non_null
        else:
            assert (n_unique, top_value, top_freq) == (0, None, None)


def test_approximate_top_value_exists_when_all_values_are_unique(spark):
    (row,) = operators.describe_categorical_approx(
        spark.range(50_000), ["id"], tracked_values=100
    ).collect()
    assert row.top_freq == 1 and 0 <= int(row.top_value) < 50_000


def test_inspection_summary_includes_schema_preview_and_statistics(
    spark, data_dirs, tmp_path
):
    profiles.inspection_report(spark, data_dirs["tiny"], str(tmp_path))
    _, sales_section, customers_section, returns_section = (
        "\n" + (tmp_path / "inspection_summary.txt").read_text()
    ).split("\n# ")
    _, schema_text, preview_text, stats_text = sales_section.split("\n\n")
    query = (
        "SELECT order_id::VARCHAR FROM sales_raw ORDER BY source_file, line_no LIMIT 5"
    )
    expected = sql_rows(query, data_dirs["tiny"])
    assert [(line.split()[0],) for line in preview_text.splitlines()[1:]] == expected
    assert "bigint" in schema_text and "top_freq" in stats_text
    assert "customer_name" in customers_section and "return_reason" in returns_section
