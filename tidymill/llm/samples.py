"""Deterministic, size-limited label sampling for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column, as_columns
from tidymill.storage import materialize_as_parquet


def deterministic_uniform(*columns: ColumnOrName) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1) that is stable across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*as_columns(columns)), 12) + 0.5) / 2.0**52


def sample_labels(
    labels: DataFrame, doc_id: str, label: ColumnOrName, max_rows: int
) -> DataFrame:
    """Sample `doc_id` and `label` for at most `max_rows` IDs, so the result is safe to broadcast.

    Rows with a missing ID or label are dropped. If an ID has multiple labels, the maximum is used.
    """
    valid_labels = labels.select(
        as_column(doc_id).alias("doc_id"), as_column(label).alias("label")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    # Downsample first so the final sort and limit collects few rows regardless of the partition count.
    fraction = (2 * max_rows + 100) / max(doc_labels.count(), 1)
    return materialize_as_parquet(
        doc_labels.filter(deterministic_uniform("doc_id") < fraction)
        .orderBy(deterministic_uniform("doc_id"), "doc_id")
        .limit(max_rows)
    )
