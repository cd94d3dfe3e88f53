"""Test deduplication of tables that are too large to sort in a few tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tests.plans import final_plan
from tidymill.operators import cleaning, drop_duplicates


@pytest.fixture(autouse=True)
def small_sorts(monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_SORT", 10_000, raising=False)


@pytest.mark.parametrize("rows", [60_000, 180_000])
def test_sort_partition_size_stays_bounded_as_table_grows(spark, rows):
    deduplicated_df = drop_duplicates(
        spark.range(rows, numPartitions=2).selectExpr("id", "string(id) AS key"),
        ["key"],
        ["id"],
    )
    partition_sizes = [
        size
        for _, size in deduplicated_df.groupBy(F.spark_partition_id())
        .agg(F.count("id"))
        .collect()
    ]
    assert sum(partition_sizes) == rows and max(partition_sizes) < 12_500
    assert "Sort" not in final_plan(deduplicated_df).split("Exchange")[1]


def test_skewed_key_is_partially_aggregated_before_shuffle(spark):
    key_expr = "if(id % 10 > 0, NULL, string(id % 7000)) AS key"
    price_expr = "double(elt(int(id % 3) + 1, '0.0', '-0.0', if(id % 10 > 0, '0', 'NaN'))) AS price"
    df = spark.range(200_000).selectExpr(
        key_expr, price_expr, "nullif(-id, -70) AS place"
    )
    deduplicated_df = drop_duplicates(df, ["key", "price"], ["place"])
    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key", "price").orderBy("place"))
    )
    assert_rows(
        deduplicated_df.select("key", "place"),
        ranked_df.filter("rank = 1").select("key", "place").collect(),
    )
    assert "partial_min" in final_plan(deduplicated_df).split("Exchange")[-1]
