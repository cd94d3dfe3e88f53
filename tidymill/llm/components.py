"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.llm.batches import map_batches
from tidymill.operators.combine import merge
from tidymill.storage import materialize_as_parquet


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Given edges as long columns `node` and `root`, label each `node` with its component's minimum ID as `root`.

    Root nodes have no output row. In each iteration, tasks contract up to `links_per_task` edges at a time into
    stars, followed by pointer jumping and a repartition by node. Edges are partitioned by their larger endpoint so
    that the centre of a large star does not cause partition skew. Each iteration is materialized to shared
    storage.
    """
    num_partitions = edges_df.count() // links_per_task + 1
    forest_df = materialize_as_parquet(
        _contract(edges_df.repartition(num_partitions), links_per_task)
    )
    # A single partition sees every edge, so its output is already a star forest.
    while num_partitions > 1 and not _is_star_forest(forest_df):
        forest_df = materialize_as_parquet(
            _contract(
                _jump_pointers(forest_df).repartition(num_partitions, "node"),
                links_per_task,
            )
        )
    return forest_df


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node ID in each node's component, for nodes 0 to `num_nodes - 1` and the given edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract(edges_df: DataFrame, links_per_task: int) -> DataFrame:
    def build_stars(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            find_component_roots(len(nodes), *node_indices.reshape(endpoints.shape))
        ]
        return nodes[nodes != roots], roots[nodes != roots]

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        edge_buffer, num_edges = [], 0
        for batch in batches:
            edge_buffer.append(
                np.array([column.to_numpy() for column in batch.columns])
            )
            num_edges += batch.num_rows
            if num_edges >= 2 * links_per_task:
                yield build_stars(np.hstack(edge_buffer))
                edge_buffer, num_edges = [], 0
        if edge_buffer:
            yield build_stars(np.hstack(edge_buffer))

    return map_batches(
        edges_df.select("node", "root").sortWithinPartitions("node"),
        contract_partition,
        "node long, root long",
    )


def _jump_pointers(forest_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    grandparents_df = forest_df.groupBy(F.col("node").alias("parent")).agg(
        F.min("root").alias("top")
    )
    joined_df = merge(
        forest_df.toDF("node", "parent"), grandparents_df, ["parent"], "left"
    )
    return joined_df.select("node", F.coalesce("top", "parent").alias("root"))


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a parent."""
    nodes_df = forest_df.select(
        "node", F.lit(1).alias("roots"), F.lit(0).alias("is_root")
    )
    roots_df = forest_df.select("root", F.lit(0), F.lit(1))
    role_counts_df = (
        nodes_df.union(roots_df)
        .groupBy("node")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
    )
    return role_counts_df.filter(F.col("roles") > 1).count() == 0
