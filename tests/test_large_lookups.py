"""Test sales enrichment with lookup tables that are too large to broadcast. All test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tidymill import streaming
from tidymill.plans import sales_enrichment
from tidymill.plans.sales_cleaning import clean_sales
from tidymill.plans.sales_enrichment import Lookups, enrich_sales
from tidymill.session import overridden
from tidymill.storage import checkpointed

NUM_ROWS = 150_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def create_raw_sales_df(spark, num_rows: int, customer_id_expr: str):
    raw_df = spark.range(num_rows).selectExpr(
        "id AS order_id",
        f"{customer_id_expr} AS customer_id",
        "string(id) AS unit_price",
    )
    defaults = {
        "product": "P",
        "category": "A",
        "region": "B",
        "order_date": "2025-01-05",
        "quantity": "2",
    }
    return raw_df.withColumns(
        {name: F.lit(value) for name, value in {**defaults, "discount": "0"}.items()}
    )


@pytest.fixture
def lookups(spark):
    """Yield lookups in which customers 0 to 499 have two records each and every tenth order has a return."""
    customer_exprs = "string(id) AS customer_name", "'S' AS segment", "'C' AS city"
    customers_df = spark.range(1001).selectExpr(
        "nullif(id div 2, 500) AS customer_id", *customer_exprs
    )
    returns_df = spark.range(NUM_ROWS).selectExpr(
        "int(id * 10) AS order_id", "1L AS returned_qty", "'R' AS return_reason"
    )
    with overridden(spark, NO_BROADCAST_CONF):
        yield Lookups(customers_df, returns_df)


def test_stream_prefilters_sales_before_joining_returns(
    spark, lookups, tmp_path, monkeypatch
):
    raw_df = create_raw_sales_df(spark, 2000, "id % 700")
    expected = enrich_sales(clean_sales(raw_df), lookups).collect()
    original_join = type(raw_df).join
    left_row_counts = []

    def spy_join(left, right, *args):
        if "returned_qty" in right.columns:
            left_row_counts.append(left.count())
        return original_join(left, right, *args)

    monkeypatch.setattr(type(raw_df), "join", spy_join)
    raw_df.write.parquet(str(tmp_path / "in"))
    job = streaming.EnrichedSalesAppender(spark, str(tmp_path / "out"), lookups)
    assert_rows(
        job.run(
            streaming.stream_parquet(spark, str(tmp_path / "in"), raw_df.schema, 2)
        ),
        expected,
    )
    assert 200 <= sum(left_row_counts) < 220


def test_prefilter_preserves_null_and_duplicate_order_ids(spark, lookups, monkeypatch):
    monkeypatch.setattr(sales_enrichment, "FEW_RETURNS", 0)
    returns_df = spark.range(60).selectExpr(
        "nullif(id div 2 - 9, 5) AS order_id", "id returned_qty", "'R' return_reason"
    )
    cleaned_df = clean_sales(create_raw_sales_df(spark, 100, "id")).withColumn(
        "order_id", F.expr("nullif(order_id - 50, 7)")
    )
    base_lookups = Lookups(lookups.customers, returns_df)
    assert_rows(
        enrich_sales(cleaned_df, base_lookups.screened()),
        enrich_sales(cleaned_df, base_lookups).collect(),
    )


def test_skewed_customer_key_is_spread_across_partitions(
    spark, lookups, many_partitions
):
    enriched_df = checkpointed(
        enrich_sales(
            clean_sales(create_raw_sales_df(spark, NUM_ROWS, "if(id < 1000, id, 7)")),
            lookups,
        )
    )
    partition_sizes = [
        size
        for _, size in enriched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) / sum(partition_sizes) < 0.2
    assert (
        sum(partition_sizes)
        == enriched_df.select("order_id", "customer_name").distinct().count()
        == 2 * NUM_ROWS - 500
    )
    assert enriched_df.filter("int(customer_name) div 2 = customer_id").count() == 2 * (
        NUM_ROWS - 500
    )
