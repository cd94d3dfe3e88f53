"""Check that tables that are small on disk but large in memory are never broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.plans import final_plan
from tidymill.llm import Similarity, linking, near_duplicates
from tidymill.storage import materialize_as_parquet


def test_exploded_bands_are_not_broadcast(spark):
    nodes = materialize_as_parquet(
        spark.range(100).select(
            F.col("id").alias("node"), F.expr("sequence(id, id + 31) AS bands")
        )
    )
    assert "Broadcast" not in final_plan(near_duplicates._shared_buckets(nodes))


def test_full_documents_are_not_broadcast(spark):
    docs = materialize_as_parquet(
        spark.range(4).selectExpr("id AS doc_id", "repeat('again ', 1000) AS text")
    )
    plan = final_plan(near_duplicates.drop_near_duplicates(docs))
    assert "SortMergeJoin [row_key" in plan and "BroadcastHashJoin [row_key" not in plan


def test_comparison_payloads_are_not_broadcast(spark):
    payloads = materialize_as_parquet(
        spark.range(4).selectExpr(
            "id AS node", "binary(repeat('again ', 1000)) AS payload"
        )
    )
    single_tile_cols = dict.fromkeys(
        ["group", "hub", "weight", "blocks", "block", "row", "column"],
        F.lit(0).cast("long"),
    )
    tiles = (
        spark.range(4)
        .selectExpr("id AS node", "id AS root")
        .withColumns(single_tile_cols)
    )
    connected_df = linking._connect(tiles, payloads, Similarity().exact_test)
    assert "Broadcast" not in final_plan(connected_df)
    assert [row["root"] for row in connected_df.collect()] == [0] * 4
