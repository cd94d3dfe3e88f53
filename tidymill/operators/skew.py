"""Hot key detection and salted joins for skewed data. Estimates affect only partitioning, never results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column

# Row counts are estimated by sampling one in every SAMPLE_STEP rows.
SAMPLE_STEP = 256
MIN_HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 1000
MIN_SALT_BUCKETS = 256


def find_hot_keys(sample: DataFrame, key: Column) -> dict[object, int]:
    """Return estimated full-table row counts for the most frequent keys with at least `MIN_HOT_KEY_ROWS` rows."""
    key_counts = sample.groupBy(key.alias("key")).agg(
        (F.count("*") * SAMPLE_STEP).alias("size")
    )
    hot_keys = key_counts.filter(
        F.col("key").isNotNull() & (F.col("size") >= MIN_HOT_KEY_ROWS)
    )
    return dict(hot_keys.orderBy(F.desc("size")).take(MAX_HOT_KEYS))


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    hot_keys: dict[object, int],
    salt: Column,
) -> DataFrame:
    """Left join, distributing the left rows of `hot_keys` across salt buckets by the hash expression `salt`.

    The right rows of each hot key are replicated to every bucket. All other keys are joined as usual.
    """
    if not hot_keys:
        return left.join(right, on, "left")
    hot_key_buckets = max(
        MIN_SALT_BUCKETS, math.ceil(max(hot_keys.values()) / MIN_HOT_KEY_ROWS)
    )
    num_buckets = F.when(as_column(on).isin(list(hot_keys)), hot_key_buckets).otherwise(
        1
    )
    salted_left = left.withColumn("_slice", F.pmod(salt, num_buckets))
    replicated_right = right.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [on, "_slice"], "left").drop("_slice")
