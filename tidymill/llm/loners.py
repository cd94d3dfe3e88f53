"""Prune isolated nodes from large groups without pairwise comparisons.

Pages generated from the same template collide in the same LSH buckets, although few are near duplicates. A shingle
unique to one page is in none of its intersections and in all of its unions, so counting these shingles gives an upper
bound on the page's Jaccard similarity with any other.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.llm.batches import MIB, map_rows
from tidymill.llm.minhash import Similarity
from tidymill.storage import materialize_as_parquet


def find_loners(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `members` (`group`, `node`) that are guaranteed not to match any other member of their group.

    `nodes` maps each `node` to its `text_key` and `n_shingles`. `texts` maps each `text_key` to its `payload` and may
    contain duplicates. The cost is linear in the size of the members' texts, and common shingles are aggregated
    map-side before the shuffle.
    """

    def extract_shingles(payloads: pa.Array) -> tuple[pa.Array]:
        shingles, offsets = similarity.shingle_sets(payloads)
        return (pa.ListArray.from_arrays(offsets, shingles.view("int64")),)

    member_sizes = materialize_as_parquet(
        members.join(nodes.select("node", "text_key", "n_shingles"), "node")
    )
    member_texts = texts.select("text_key", "payload").join(
        materialize_as_parquet(member_sizes.select("text_key", "node").distinct()),
        "text_key",
    )
    unshared_counts = (
        map_rows(
            member_texts,
            ["payload"],
            extract_shingles,
            "shingles array<long>",
            ["node"],
            MIB // 2,
        )
        .select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last_node"))
        .filter(F.col("node") == F.col("last_node"))
        .groupBy("node")
        .agg(F.count("*").alias("unshared"))
    )
    min_sizes = member_sizes.groupBy("group").agg(F.min("n_shingles").alias("smallest"))

    max_intersection = F.col("n_shingles") - F.col("unshared")
    min_union = F.col("unshared") + F.greatest("smallest", max_intersection)
    member_stats = member_sizes.join(unshared_counts, "node").join(
        materialize_as_parquet(min_sizes), "group"
    )
    return member_stats.filter(
        100 * max_intersection < similarity.percent * min_union
    ).select("group", "node")
