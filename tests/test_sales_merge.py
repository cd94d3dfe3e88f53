from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows
from tidymill.plans.late_returns import RestatedSales
from tidymill.plans.sales_merge import EnrichedStore, TotalsStore
from tidymill.plans.sales_outputs import BY_CATEGORY, MONTHLY
from tidymill.queries import sales
from tidymill.tables import load_table


@pytest.fixture
def data_dir(data_dirs):
    return data_dirs["awkward"]


@pytest.fixture
def raw(spark, data_dir):
    return load_table(spark, data_dir, "sales_raw")


@pytest.fixture
def lookups(spark, data_dir):
    return sales.load_lookups(spark, data_dir)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_merge_is_idempotent(spark, raw, lookups, data_dir, tmp_path):
    store = TotalsStore(spark, str(tmp_path))
    assert store.merge(raw.filter("line_no > 500"), lookups) == 0
    assert store.merge(raw, lookups) == 1
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert store.merge(raw, lookups) is None
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert_matches_sql(store.totals.read(), sales.UPSERT_SALES_TOTALS_SQL, data_dir)


def test_interrupted_merge_is_not_committed(
    spark, raw, lookups, data_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    interrupted_store = TotalsStore(spark, str(tmp_path))
    interrupted_store.merge(raw.filter("line_no < 300"), lookups)
    totals_before = interrupted_store.totals.read().collect()
    monkeypatch.setattr(interrupted_store.totals, "add", raise_interrupted)
    with pytest.raises(InterruptedError):
        interrupted_store.merge(raw, lookups)

    restarted_store = TotalsStore(spark, str(tmp_path))
    assert_rows(restarted_store.totals.read(), totals_before)
    for batch_df in (raw.filter("line_no > 900"), raw):
        restarted_store.merge(batch_df, lookups)
    assert_matches_sql(
        restarted_store.totals.read(), sales.UPSERT_SALES_TOTALS_SQL, data_dir
    )


def test_merge_writes_only_month_partitions_with_new_rows(
    spark, raw, lookups, data_dir, tmp_path
):
    store = EnrichedStore(spark, str(tmp_path))
    store.merge(raw.filter(~F.col("order_date").eqNullSafe("2025-01-31")), lookups)
    mtimes_before = get_parquet_mtimes(tmp_path)

    version = store.merge(raw, lookups)
    mtimes_after = get_parquet_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert {
        path.parent.name for path in mtimes_after.keys() - mtimes_before.keys()
    } == {"order_month=2025-01"}
    assert_rows(
        store.months(version).filter("added_rows > 0").select("order_month"),
        [("2025-01",)],
    )

    assert store.merge(raw, lookups) is None
    assert get_parquet_mtimes(tmp_path) == mtimes_after
    assert_matches_sql(store.read(), sales.ENRICH_SALES_SQL, data_dir)


def test_late_returns_restate_stored_sales_idempotently(
    spark, lookups, data_dir, tmp_path
):
    store = RestatedSales(spark, str(tmp_path))
    store.load(sales.load_cleaned(spark, data_dir), lookups.customers)
    batches = [
        lookups.returns.filter("order_id > 10"),
        lookups.returns,
        lookups.returns,
    ]
    assert list(map(store.apply, batches)) == [1, 2, None]
    store.publish()
    assert_matches_sql(store.read(), sales.ENRICH_SALES_SQL, data_dir)
    assert_matches_sql(
        BY_CATEGORY.read(spark, str(tmp_path)), sales.SALES_BY_CATEGORY_SQL, data_dir
    )
    assert_matches_sql(
        MONTHLY.read(spark, str(tmp_path)), sales.MONTHLY_REVENUE_SQL, data_dir
    )


def test_returns_batch_writes_only_affected_orders_and_overrides_earlier_batch(
    spark, lookups, data_dir, tmp_path
):
    store = RestatedSales(spark, str(tmp_path))
    store.load(sales.load_cleaned(spark, data_dir), lookups.customers)
    affected_row_count = store.read().join(lookups.returns, "order_id", "semi").count()
    for batch_df in (
        lookups.returns.withColumn("return_reason", F.lit("Mistaken")),
        lookups.returns,
    ):
        assert store.versions.read(store.apply(batch_df)).count() == affected_row_count
    assert_matches_sql(store.read(), sales.ENRICH_SALES_SQL, data_dir)
