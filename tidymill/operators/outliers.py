"""Sigma clipping: compute bounds by iteratively removing values far from their group's mean until convergence."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column, as_columns
from tidymill.functions.numbers import clip
from tidymill.operators.combine import concat, merge
from tidymill.operators.grouping import aggregate, group_count
from tidymill.operators.ordering import with_group_index
from tidymill.operators.summaries import OCCURRENCES, VALUE
from tidymill.storage import checkpointed, create_scratch_folder, materialize_as_parquet

_BOUNDS = ("rounds", "lower_bound", "upper_bound")


@dataclass(frozen=True)
class OutlierRule:
    """A value is an outlier if it is more than `deviations` standard deviations plus `slack` from the mean."""

    deviations: float = 3.0
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.deviations <= 1 or self.slack < 0:
            raise ValueError(
                "deviations must be above 1 and slack not negative, or every value could be removed"
            )


def outlier_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    rule: OutlierRule = OutlierRule(),
    tile_values: int = 100_000,
) -> DataFrame:
    """Compute per-group bounds by removing all current outliers in each round until none remain.

    Returns `n_values`, `n_kept`, the number of `rounds` that removed outliers, the minimum and maximum retained values
    as `lower_bound` and `upper_bound`, and `clipped_mean`, the mean of all values after clipping to those bounds.

    The input is read once into sorted tiles of `tile_values` distinct values. Retained values always form a contiguous
    range, so each pass needs only a group's two boundary tiles and the moments of its interior tiles. A pass iterates
    until the group converges or a bound moves into an interior tile; only the latter requires another pass.
    """
    values_df = df.select(
        *as_columns(keys), as_column(value).cast("double").alias(VALUE)
    )
    counts = checkpointed(group_count(values_df, [*keys, VALUE], OCCURRENCES))
    folder = create_scratch_folder(df.sparkSession, "outliers")
    tiles = materialize_as_parquet(_build_tiles(counts, keys, tile_values), folder)

    initial_bounds = dict(zip(_BOUNDS, map(F.lit, (0, -math.inf, math.inf))))
    passes = [
        materialize_as_parquet(
            _update_bounds(tiles.withColumns(initial_bounds), keys, rule), folder
        )
    ]
    while not (unconverged := passes[-1].filter(~F.col("_settled"))).isEmpty():
        passes.append(
            materialize_as_parquet(
                _update_bounds(merge(tiles, unconverged, keys), keys, rule), folder
            )
        )
    bounds = concat(passes).filter("_settled")

    value_col = F.col(VALUE)
    weight_col = F.col(OCCURRENCES)
    lower = F.col("lower_bound")
    upper = F.col("upper_bound")
    return aggregate(
        merge(counts, bounds, keys),
        keys,
        n_values=F.sum(weight_col),
        n_kept=F.sum(F.when(value_col.between(lower, upper), weight_col)),
        **{name: F.max(name) for name in _BOUNDS},
        clipped_mean=F.sum(clip(value_col, lower, upper) * weight_col)
        / F.sum(weight_col),
    )


def _build_tiles(counts: DataFrame, keys: Sequence[str], tile_values: int) -> DataFrame:
    """Return one row per group and tile, with `_cells` (arrays of values and their counts) and their `_moments`."""
    value_col = F.col(VALUE)
    weight_col = F.col(OCCURRENCES)
    indexed = with_group_index(counts, keys, [VALUE], "_place")
    tiles = aggregate(
        indexed.withColumn("_tile", F.expr(f"_place div {tile_values:d}")),
        [*keys, "_tile"],
        _cells=F.struct(
            F.collect_list(value_col).alias("values"),
            F.collect_list(weight_col).alias("weights"),
        ),
        _moments=F.struct(
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
            F.sum(weight_col).alias("size"),
            (F.sum(value_col * weight_col) / F.sum(weight_col)).alias("mean"),
        ),
    )
    squared_devs = F.zip_with(
        "_cells.values",
        "_cells.weights",
        lambda v, w: w * (v - F.col("_moments.mean")) ** 2,
    )
    sum_squares = F.aggregate(squared_devs, F.lit(0.0), lambda acc, x: acc + x)
    return tiles.withColumn(
        "_moments", F.col("_moments").withField("spread", sum_squares)
    )


def _update_bounds(
    tiles: DataFrame, keys: Sequence[str], rule: OutlierRule
) -> DataFrame:
    """Run one clipping pass and return each group's new bounds and its `_settled` convergence flag.

    Each row of `tiles` must include its group's current `_BOUNDS` columns.
    """
    in_range = (F.col("_moments.high") >= F.col("lower_bound")) & (
        F.col("_moments.low") <= F.col("upper_bound")
    )
    group_state = F.struct(
        *[F.max(name).alias(name) for name in _BOUNDS],
        F.min_by("_cells", "_tile").alias("first"),
        F.max_by("_cells", "_tile").alias("last"),
        F.sort_array(F.collect_list("_moments")).alias("moments"),
    )
    groups = aggregate(tiles.filter(in_range), keys, _group=group_state)
    return groups.withColumn("_next", _remove_outliers(rule)("_group")).select(
        *as_columns(keys), "_next.*"
    )


def _remove_outliers(rule: OutlierRule) -> Callable[[str], Column]:
    deviations, slack = rule.deviations, rule.slack

    def sigma_clip(group: pa.StructScalar) -> tuple[int, float, float, bool]:
        completed_rounds, lower, upper = (group[name].as_py() for name in _BOUNDS)
        boundary_tiles = [group["first"], group["last"]][: len(group["moments"])]
        values, weights = (
            np.concatenate([tile[field].values for tile in boundary_tiles])
            for field in ("values", "weights")
        )
        mins, maxes, sizes, means, sum_squares = (
            field.to_numpy()[1:-1] for field in group["moments"].values.flatten()
        )
        for rounds in itertools.count(completed_rounds):
            if (mins < lower).any() or (maxes > upper).any():
                return rounds, lower, upper, False
            in_bounds = (values >= lower) & (values <= upper)
            values = values[in_bounds]
            weights = weights[in_bounds]
            centroids = np.append(values, means)
            counts = np.append(weights, sizes)
            mean = np.average(centroids, weights=counts)
            threshold = (
                deviations
                * np.sqrt(
                    (counts @ (centroids - mean) ** 2 + sum_squares.sum())
                    / counts.sum()
                )
                + slack
            )
            lower = np.append(values, mins).min()
            upper = np.append(values, maxes).max()
            if not (lower < mean - threshold or upper > mean + threshold):
                return rounds, lower, upper, True
            lower = max(lower, mean - threshold)
            upper = min(upper, mean + threshold)

    @F.arrow_udf(
        "rounds bigint, lower_bound double, upper_bound double, _settled boolean"
    )
    def sigma_clip_udf(groups: pa.Array) -> pa.Array:
        return pa.array(
            [dict(zip((*_BOUNDS, "_settled"), sigma_clip(group))) for group in groups]
        )

    return sigma_clip_udf
