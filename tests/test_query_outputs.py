"""Tests for queries without reference SQL, and for the side outputs that queries write."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import pytest

from tests import by_hand
from tests.awkward_tables import TEXTS
from tests.compare import assert_rows, sql_rows
from tidymill import run_basics_export
from tidymill.plans.sales_outputs import write_revenue_pivot
from tidymill.queries import audits, shapes, values
from tidymill.sources import from_columns, read_csv_export


def records(export_dir: Path) -> list[list[str]]:
    """Return a CSV export's header and records in file order, asserting that all part files share the header."""
    parts = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            parts.append(list(csv.reader(file)))
    assert (export_dir / "_SUCCESS").exists() and all(
        rows[0] == parts[0][0] for rows in parts
    )
    return [parts[0][0], *(record for rows in parts for record in rows[1:])]


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_grades_are_rounded_half_to_even(spark, data_dirs, tables):
    def build_expected_row(grade: float | None) -> tuple:
        is_finite = grade is not None and math.isfinite(grade)
        return (
            (grade, round(grade), round(grade * 10) / 10) if is_finite else (None,) * 3
        )

    expected = [
        build_expected_row(grade)
        for (grade,) in sql_rows("SELECT nota FROM student_grades", data_dirs[tables])
    ]
    assert_rows(
        values.round_values(spark, data_dirs[tables]).drop("aluno", "turma"), expected
    )


@pytest.mark.parametrize("tables", ["tiny", "awkward"])
def test_date_format_is_inferred_from_first_date_in_each_file(spark, data_dirs, tables):
    rows = sql_rows(
        "SELECT source_file, line_no, order_date FROM sales_raw ORDER BY ALL",
        data_dirs[tables],
    )
    timestamps = by_hand.parse_dates_by_first_format(
        [(file, text) for file, _, text in rows]
    )
    actual_df = values.infer_date_format(spark, data_dirs[tables]).drop("date_format")
    assert_rows(
        actual_df, [(*row[:2], timestamp) for row, timestamp in zip(rows, timestamps)]
    )


def test_rejected_sales_are_quarantined(spark, data_dirs, tmp_path):
    rejected = audits.rejected_sales(spark, data_dirs["awkward"], str(tmp_path))
    quarantined = read_csv_export(
        spark,
        f"{tmp_path}/quarantine/rejected_sales",
        rejected.schema,
        keep_empty_text=True,
    )
    assert_rows(quarantined, sql_rows(audits.REJECTED_SALES_SQL, data_dirs["awkward"]))


def test_duplicate_pivot_cells_are_exported(spark, data_dirs, tmp_path):
    shapes.pivot_strict(spark, data_dirs["small"], str(tmp_path))
    expected_sql = """
        SELECT estado, ano::TEXT, count(*)::TEXT FROM area_population
        WHERE estado IS NOT NULL AND ano BETWEEN 2021 AND 2025 GROUP BY estado, ano HAVING count(*) > 1"""
    header, *cells = records(tmp_path / "repeated_cells")
    assert header == ["estado", "ano", "row_count"] and cells
    assert_rows(cells, sql_rows(expected_sql, data_dirs["small"]))


@pytest.mark.usefixtures("many_partitions")
def test_grouped_and_monthly_exports_are_sorted(spark, data_dirs, tmp_path):
    run_basics_export(spark, data_dirs["tiny"], str(tmp_path))
    months = [record[0] for record in records(tmp_path / "time_series_monthly")[1:]]
    groups = [
        (category, -float(value))
        for category, _, value, _ in records(tmp_path / "groupby_example")[1:]
    ]
    assert len(months) > 12 and months == sorted(months)
    assert len(groups) > 12 and groups == sorted(groups)


@pytest.mark.usefixtures("many_partitions")
def test_revenue_pivot_supports_arbitrary_names_and_segments_beyond_pivot_limit(
    spark, tmp_path
):
    regions = sorted({text for text in TEXTS if text is not None})
    segments = sorted([*regions, *(f"segment {i}" for i in range(10_001))])
    revenue = {
        (regions[i % len(regions)], segment): i + 0.5
        for i, segment in enumerate(segments)
    }
    columns = dict(
        zip(("region", "segment"), zip(*revenue)),
        realized_revenue=list(revenue.values()),
    )
    write_revenue_pivot(from_columns(spark, columns), str(tmp_path))
    assert records(tmp_path / "sales_pivot_region_segment") == [
        ["region", *segments],
        *[
            [
                region,
                *(str(revenue.get((region, segment), 0.0)) for segment in segments),
            ]
            for region in regions
        ],
    ]
