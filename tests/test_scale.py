"""Tests for query plan properties that determine scalability on large, skewed tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.plans import LARGE_SCALE_CONF, final_plan, shuffled_columns
from tidymill import operators, storage
from tidymill.plans.sales_cleaning import SALES_ORDER, clean_sales
from tidymill.plans.sales_enrichment import Lookups, enrich_sales, weighted_sales
from tidymill.plans.sales_reports import sales_totals
from tidymill.queries import audits, groups, profiles, rows, sales, series, values
from tidymill.session import overridden

NUM_ROWS = 60_000


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = [
        size
        for _, size in storage.checkpointed(df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a unique `id` and a skewed `key` that is 0 in a third of the rows."""
    with overridden(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=12).withColumn(
            "key", F.expr("if(id % 3 = 0, 0, id)")
        )


@pytest.fixture
def skewed_sales(skewed):
    constants = {
        "category": "A",
        "region": "B",
        "order_date": "2025-01-05",
        "quantity": "1",
        "discount": "0",
    }
    raw_df = skewed.selectExpr(
        "key AS order_id", "key AS customer_id", "id AS product", "id AS unit_price"
    )
    return clean_sales(
        raw_df.withColumns({name: F.lit(value) for name, value in constants.items()})
    )


@pytest.mark.parametrize("enrich", [enrich_sales, weighted_sales])
def test_enrichment_uses_skew_joins_for_hot_order_and_customer_keys(
    skewed, skewed_sales, enrich
):
    customers = skewed.selectExpr(
        "id AS customer_id", "'N' AS customer_name", "'S' AS segment", "'C' AS city"
    )
    returns = skewed.selectExpr(
        "id AS order_id", "1L AS returned_qty", "'R' AS return_reason"
    )
    assert (
        final_plan(enrich(skewed_sales, Lookups(customers, returns))).count("skew=true")
        == 2
    )


def test_reports_avoid_join_fan_out_on_duplicate_hot_customer_key(skewed, skewed_sales):
    customers = skewed.selectExpr("key AS customer_id", "'S' AS segment")
    empty_returns = skewed.selectExpr(
        "id AS order_id", "1L AS returned_qty", "'R' AS return_reason"
    ).limit(0)
    weighted = weighted_sales(skewed_sales, Lookups(customers, empty_returns))
    hot_row_count = NUM_ROWS // 3
    assert weighted.count() == NUM_ROWS
    assert (
        sales_totals(weighted).first()["row_count"]
        == hot_row_count**2 + NUM_ROWS - hot_row_count
    )


def test_sort_spreads_hot_order_key_across_partitions(skewed_sales):
    assert max_partition_fraction(operators.sort_rows(skewed_sales, SALES_ORDER)) < 0.2


def test_attach_counts_uses_skew_join_for_hot_key(skewed):
    assert "skew=true" in final_plan(
        operators.attach_counts(skewed, skewed, ["key"], "n")
    )


def test_rolling_mean_and_group_index_spread_hot_key_across_partitions(skewed):
    assert (
        max_partition_fraction(
            operators.rolling_mean(
                skewed, "id", {"mean": 7}, ["id"], ["key"], tile_rows=256
            )
        )
        < 0.2
    )
    assert (
        max_partition_fraction(
            operators.with_group_index(skewed, ["key"], ["id"], "place")
        )
        < 0.2
    )


def test_quartiles_are_exact_across_many_buckets(spark):
    summary = operators.describe_numeric(spark.range(2**18), ["id"]).select(
        "q25", "q50", "q75"
    )
    assert_rows(summary, [[(2**18 - 1) * quantile for quantile in (0.25, 0.5, 0.75)]])


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_by_category,
        sales.sales_region_segment,
        sales.region_daily_trend,
        audits.join_key_audit,
        groups.join_inner,
        profiles.describe_numeric,
        rows.row_index,
        series.rolling_mean_unkeyed,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, data_dirs, query
):
    plan = final_plan(query(spark, data_dirs["tiny"]))
    assert not re.search(
        "Python|Arrow|MapIn|GroupsIn|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_cleaning_parses_each_value_once_and_shuffles_once(spark, data_dirs):
    with overridden(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = final_plan(sales.load_cleaned(spark, data_dirs["tiny"]))
    assert (plan.count("RLIKE"), plan.count("Exchange")) == (4, 1)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dirs):
    assert "GreaterThan(vendas,0)" in final_plan(
        rows.filter_mask(spark, data_dirs["tiny"])
    )
    assert "In(categoria" in final_plan(rows.lookup_label(spark, data_dirs["tiny"]))
    assert "unit_price" not in final_plan(values.strip_text(spark, data_dirs["tiny"]))


def test_group_index_avoids_second_shuffle_for_low_cardinality_keys(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        indexed = operators.with_group_index(
            spark.range(NUM_ROWS).selectExpr("*", "id % 3 AS key"), ["key"], ["id"], "n"
        )
        assert "hashpartitioning" not in final_plan(indexed)
        assert indexed.filter("n != id div 3").isEmpty()


def test_enrichment_does_not_shuffle_derived_columns(spark, data_dirs):
    with overridden(spark, LARGE_SCALE_CONF):
        shuffled = shuffled_columns(sales.enrich_sales(spark, data_dirs["tiny"]))
    assert shuffled & {"unit_price", "order_month", "gross_revenue", "net_revenue"} == {
        "unit_price"
    }
