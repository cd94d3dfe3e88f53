"""Link group members by a pairwise predicate, without materializing all pairs or loading a large group into one task.

The work is split into *tiles* of bounded weight. Within a tile, members that are already connected are not compared,
and only a spanning forest is emitted. A large group is processed in two passes:

1. The group is partitioned into blocks, and its most central member, the *hub*, is replicated to every block. In a
   group of near duplicates almost all members connect to the hub, and so to each other, at linear cost.
2. The *unresolved* members, which are not connected to the hub, are compared with every block of their group. If there
   are many, *isolated* nodes are pruned first: those that can be ruled out without any pairwise comparison.

The resulting connected components are identical to those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.llm.batches import MIB, map_groups, numpy_columns
from tidymill.llm.ragged import run_starts
from tidymill.operators.combine import disable_broadcast
from tidymill.storage import materialize_as_parquet

# Takes a batch of payloads and returns a function that maps (row, candidate rows) to a boolean mask of matches.
PairPredicate = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]
# Takes the `group` and `node` of all members of some groups and returns the members that can skip comparison.
IsolatedNodeFinder = Callable[[DataFrame], DataFrame]

# Each block of unresolved members costs a scan of its group. Up to this many scans are cheaper than searching for
# isolated nodes.
_SMALL_GROUP_BLOCKS = 4


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    predicate: PairPredicate,
    find_isolated: IsolatedNodeFinder,
    tile_weight: int,
) -> DataFrame:
    """Return distinct edges (`node`, `root`) that connect two group members iff a path of matching pairs does.

    `members` has the long columns `group`, `node`, `centrality` and `weight`; `payloads` has one binary `payload` per
    `node`.
    """
    groups = members.groupBy("group").agg(
        _count_blocks(F.col("weight"), tile_weight).alias("blocks"),
        F.max_by("node", F.col("centrality") + F.xxhash64("node") / 2.0**65).alias(
            "hub"
        ),
    )
    groups = materialize_as_parquet(groups)
    assigned_members = members.join(groups, "group").withColumn(
        "block", _assign_block(F.col("blocks"))
    )
    hubs = groups.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    hubs = hubs.withColumns({"node": F.col("hub"), "weight": F.lit(1)})
    blocks = (
        assigned_members.filter(F.col("node") != F.col("hub"))
        .drop("centrality")
        .unionByName(hubs)
    )
    blocks = blocks.withColumns(
        {"root": F.col("node"), "row": F.col("block"), "column": F.col("block")}
    )
    first_pass = materialize_as_parquet(
        _connect(blocks, payloads, predicate).filter(
            (F.col("node") != F.col("hub")) | (F.col("block") == 0)
        )
    )

    links = first_pass.filter(F.col("node") != F.col("root")).select("node", "root")
    large_groups = first_pass.filter(F.col("blocks") > 1)
    block_counts = _find_unresolved_groups(large_groups, tile_weight)
    max_unresolved_blocks = block_counts.agg(F.max("loose")).first()[0] or 0
    if max_unresolved_blocks > _SMALL_GROUP_BLOCKS:
        prune_candidates = large_groups.join(
            block_counts.filter(F.col("loose") > _SMALL_GROUP_BLOCKS), "group"
        ).select("group", "node")
        large_groups = materialize_as_parquet(
            large_groups.join(
                find_isolated(prune_candidates), ["group", "node"], "anti"
            )
        )
        block_counts = _find_unresolved_groups(large_groups, tile_weight)
    if max_unresolved_blocks:
        second_pass = _connect(
            _build_unresolved_tiles(large_groups, block_counts), payloads, predicate
        )
        links = links.union(
            second_pass.filter(F.col("old_root") != F.col("root")).select(
                "old_root", "root"
            )
        )
    return materialize_as_parquet(links.distinct())


def _find_unresolved_groups(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return the unresolved (`loose`) and resolved (`settled`) block counts of each `group` with unresolved members."""
    is_unresolved = F.col("root") != F.col("hub")
    weight = F.col("weight")
    block_counts = members.groupBy("group").agg(
        _count_blocks(F.when(is_unresolved, weight), tile_weight).alias("loose"),
        _count_blocks(F.when(~is_unresolved, weight), tile_weight).alias("settled"),
    )
    return materialize_as_parquet(block_counts.filter(F.col("loose") > 0))


def _build_unresolved_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Number a group's unresolved blocks first, then build tiles pairing each with itself and every later block."""
    is_unresolved = F.col("root") != F.col("hub")
    block = F.col("block")
    n_unresolved = F.col("loose")
    n_resolved = F.col("settled")
    return (
        members.join(block_counts, "group")
        .withColumn(
            "block",
            F.when(is_unresolved, _assign_block(n_unresolved)).otherwise(
                n_unresolved + _assign_block(n_resolved)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_unresolved, n_unresolved + n_resolved).otherwise(
                        n_unresolved
                    )
                    - 1,
                )
            ),
        )
        .withColumns(
            {"row": F.least(block, "other"), "column": F.greatest(block, "other")}
        )
    )


def _connect(
    tiles: DataFrame, payloads: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """In each tile, compare the members of block `row` with those of block `column` and merge matching components."""
    passthrough_cols = ["group", "node", "hub", "weight", "blocks", "block"]

    def connect_batch(batch: pa.RecordBatch) -> tuple:
        tile_ids, roots, in_row, in_column = numpy_columns(
            batch, "tile", "root", "in_row", "in_column"
        )
        is_match = predicate(batch["payload"])
        roots = roots.copy()
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(tile_ids)).tolist(), len(tile_ids)]
        ):
            _union_tile(roots, start, end, in_row, in_column, is_match)
        return *(batch[name] for name in passthrough_cols), batch["root"], roots

    tile_members = tiles.select(
        *passthrough_cols,
        "root",
        F.xxhash64("group", "row", "column").alias("tile"),
        (F.col("block") == F.col("row")).alias("in_row"),
        (F.col("block") == F.col("column")).alias("in_column"),
    )
    output_schema = ", ".join(
        f"`{name}` long" for name in [*passthrough_cols, "old_root", "root"]
    )
    sort_cols = ["block", F.col("node") != F.col("hub"), "node"]
    return map_groups(
        tile_members.join(disable_broadcast(payloads), "node"),
        "tile",
        sort_cols,
        connect_batch,
        output_schema,
        MIB // 4,
    )


def _union_tile(
    roots: np.ndarray,
    start: int,
    end: int,
    in_row: np.ndarray,
    in_column: np.ndarray,
    is_match: Callable,
) -> None:
    """Merge one tile's components, updating `roots` in place. Members connected to the first member take its root."""
    tile_roots = roots[start:end]
    for row in range(start, end - 1):
        if not in_row[row]:
            return
        candidates = (
            row
            + 1
            + np.flatnonzero(
                (roots[row + 1 : end] != roots[row]) & in_column[row + 1 : end]
            )
        )
        matches = (
            candidates[is_match(row, candidates)] if len(candidates) else candidates
        )
        if len(matches):
            in_component = (tile_roots[:, None] == roots[matches]).any(axis=1) | (
                tile_roots == roots[row]
            )
            tile_roots[in_component] = tile_roots[in_component.argmax()]
            if in_component.all():
                return


def _count_blocks(weight: Column, tile_weight: int) -> Column:
    return F.ceil(
        F.sum(F.least(F.coalesce(weight, F.lit(0)), F.lit(tile_weight))) / tile_weight
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), n_blocks)
