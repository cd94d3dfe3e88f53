"""Data skew tests: a bucket, cluster, span or duplicate group holding a third of the corpus is split across tasks."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import generate_text
from tests.plans import LARGE_SCALE_CONF, final_plan
from tidymill.llm import (
    components,
    near_duplicates,
    repeated_spans,
    tokenizer_path,
    write_token_files,
)
from tidymill.llm.batches import MIB
from tidymill.llm.corpus import BYTE_TOKENIZER
from tidymill.session import overridden
from tidymill.storage import materialize_as_parquet

NUM_ROWS = 48_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a unique `id` and a skewed `key` that is 0 in a third of the rows."""
    with overridden(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=4).withColumn(
            "key", F.expr("if(id % 3 = 0, 0, id)")
        )


def test_bucket_counting_uses_skew_join_for_hot_band(skewed):
    nodes = materialize_as_parquet(
        skewed.selectExpr("id AS node", "array(key) AS bands")
    )
    assert "skew=true" in final_plan(near_duplicates._shared_buckets(nodes))


def test_canonical_row_lookup_uses_skew_join_for_large_cluster(skewed):
    clusters = materialize_as_parquet(
        skewed.selectExpr("id AS text_key", "id AS first_row", "key AS root")
    )
    assert "skew=true" in final_plan(near_duplicates._get_canonical_rows(clusters))


def test_pointer_jumping_uses_skew_join_for_large_star_graph(skewed):
    forest = materialize_as_parquet(skewed.selectExpr("id + 1 AS node", "key AS root"))
    assert "skew=true" in final_plan(components._jump_pointers(forest))


def test_anchor_matching_uses_skew_join_for_frequent_span(skewed):
    text = F.when(F.col("key") == 0, generate_text(1, 20)[:32]).otherwise(
        F.md5(F.col("id").cast("string"))
    )
    texts = skewed.selectExpr("*", "id AS text_no", "1L AS copies").withColumn(
        "text", text.cast("binary")
    )
    assert "skew=true" in final_plan(repeated_spans._candidate_segments(texts, 32, MIB))


def test_duplicate_rows_are_distributed_across_token_files(skewed, tmp_path):
    docs = skewed.selectExpr("CAST(NULL AS long) AS doc_id", "'again' AS text")
    write_token_files(docs, str(tmp_path), tokenizer_path(BYTE_TOKENIZER), end_id=0)
    doc_counts = pq.read_table(tmp_path / "manifest")["n_docs"].to_pylist()
    assert sum(doc_counts) == NUM_ROWS and max(doc_counts) <= NUM_ROWS // 2
