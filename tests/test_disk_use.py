"""Test the disk usage of the sales jobs: shuffles, stored data and temporary file cleanup."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq

from tests.compare import assert_rows
from tests.plans import LARGE_SCALE_CONF, final_plan, shuffled_columns
from tidymill import streaming
from tidymill.plans import sales_merge
from tidymill.plans.sales_merge import EnrichedStore, TotalsStore
from tidymill.plans.sales_outputs import Output
from tidymill.queries import sales
from tidymill.session import overridden
from tidymill.sources import exports, versions
from tidymill.sources.literals import schema_of
from tidymill.storage import shared_folder, materialize_as_parquet
from tidymill.tables import TEXT, load_table

AMOUNT_COLUMNS = {
    "gross_revenue",
    "net_revenue",
    "returned_value",
    "realized_revenue",
    "average_ticket",
}


def stored_columns(directory: Path) -> set[str]:
    return {
        name
        for path in directory.rglob("*.parquet")
        for name in pq.read_schema(path).names
    }


def test_csv_feed_leaves_no_staged_copy_of_split_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "large.csv").write_text("a\n1\n2\n")
    schema = schema_of(a=TEXT)
    feed = streaming.feed_csv(
        spark, str(tmp_path / "in"), schema, files_per_batch=1, small_file_bytes=1
    )
    shared_dir = Path(shared_folder(feed.paths.sparkSession))
    files_before = set(shared_dir.rglob("*.parquet"))
    assert_rows(
        streaming.CsvAppender(spark, str(tmp_path / "out"), Output("rows", schema)).run(
            feed
        ),
        [("1",), ("2",)],
    )
    assert set(shared_dir.rglob("*.parquet")) <= files_before


def test_merge_does_not_shuffle_derived_amounts_or_sale_key(
    spark, data_dirs, tmp_path, monkeypatch
):
    recorded_columns = set()

    def spy_replacing(df, path):
        recorded_columns.update(shuffled_columns(df))
        return exports.replacing(df, path)

    monkeypatch.setattr(versions, "replacing", spy_replacing)
    raw_df = load_table(spark, data_dirs["tiny"], "sales_raw")
    lookups = sales.load_lookups(spark, data_dirs["tiny"])
    EnrichedStore(spark, str(tmp_path)).merge(raw_df, lookups)
    assert recorded_columns & {"unit_price", "sale_key", *AMOUNT_COLUMNS} == {
        "unit_price"
    }


def test_removes_duplicate_and_existing_sales_in_one_shuffle(
    spark, data_dirs, tmp_path, monkeypatch
):
    raw_df = load_table(spark, data_dirs["tiny"], "sales_raw")
    store = TotalsStore(spark, str(tmp_path))
    store.merge(
        raw_df.filter("line_no % 2 = 0"), sales.load_lookups(spark, data_dirs["tiny"])
    )
    monkeypatch.setattr(sales_merge, "checkpointed", lambda df: df)
    with overridden(spark, LARGE_SCALE_CONF):
        assert (
            final_plan(
                sales_merge._filter_new_sales(raw_df, store.sales.read_all())
            ).count("Exchange")
            == 1
        )
