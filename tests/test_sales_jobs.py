"""End-to-end tests for the sales job, from file and database sources to CSV reports."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests import by_hand, shop
from tests.compare import assert_rows
from tidymill import cli
from tidymill.plans.sales_outputs import CLEANED, ENRICHED

MODES = {
    "batch": {},
    "stream": {"stream": True, "files_per_batch": 1},
    "bounded": {"stream": True, "max_rows": 6},
}
parametrize_modes = pytest.mark.parametrize("mode", MODES.values(), ids=list(MODES))


def read_exported_rows(export_dir: Path) -> list[list]:
    """Return a CSV export's header and records in file order, parsing numeric values as floats."""
    header, records = None, []
    for path in sorted(export_dir.glob("*.csv")):
        header, *rows = csv.reader(path.read_text().splitlines())
        records += [
            [cell if by_hand.number(cell) is None else float(cell) for cell in row]
            for row in rows
        ]
    return [header, *records]


def assert_shop_reports(spark, summary):
    output_dir = Path(summary.output)
    assert (summary.row_count, summary.total_revenue) == (
        shop.ROW_COUNT,
        pytest.approx(shop.TOTAL_REVENUE),
    )
    assert_rows(
        read_exported_rows(output_dir / "sales_by_category")[1:],
        shop.EXPECTED_BY_CATEGORY,
        ordered=True,
    )
    assert_rows(
        read_exported_rows(output_dir / "sales_pivot_region_segment"),
        shop.EXPECTED_PIVOT,
        ordered=True,
    )
    assert_rows(
        read_exported_rows(output_dir / "monthly_revenue")[1:],
        shop.EXPECTED_MONTHLY,
        ordered=True,
    )
    for table in (CLEANED, ENRICHED):
        assert_rows(
            table.read(spark, summary.output).select("order_id"),
            [(id_,) for id_ in shop.ORDER_IDS],
        )
    assert "Rye flour" in (output_dir / "inspection_summary.txt").read_text()


def test_cli_exports_query_result_and_side_outputs(spark, data_dirs, tmp_path):
    path_args = ["--tables", data_dirs["tiny"], "--output", str(tmp_path)]
    assert cli.main(["query", "sales_region_segment", *path_args], spark) == 0
    header, *regions = read_exported_rows(tmp_path / "sales_pivot_region_segment")
    assert (
        len(read_exported_rows(tmp_path / "result")[1:])
        == len(regions) * len(header[1:])
        > 0
    )


def reformat_dates(sales: list[tuple], date_format: str) -> list[tuple]:
    return [
        (*sale[:5], date.fromisoformat(sale[5]).strftime(date_format), *sale[6:])
        for sale in sales
    ]
