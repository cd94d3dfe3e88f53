from __future__ import annotations

import random

import pytest

from tests import by_hand
from tests.compare import assert_rows, sql_rows
from tidymill.operators import OutlierRule, outlier_bounds
from tidymill.queries import prices
from tidymill.queries.sales import CLEAN_SALES_SQL

_rng = random.Random(5)
GROUPS = {
    "one removal at a time": [1.0] * 50 + [10.0**power for power in range(1, 5)],
    "both tails": [round(_rng.gauss(0, 1), 1) for _ in range(400)]
    + [-90.0, 40.0, 40.0],
    "within the slack": [1.0] * 50 + [1.004],
    "constant": [0.1] * 7,
    "single": [-3.0],
}


@pytest.mark.parametrize(
    "tile_values", [1, 10, 1000], ids=["a tile per value", "mixed", "one tile"]
)
def test_outlier_bounds_are_independent_of_tile_size(spark, tile_values):
    rows = [(name, value) for name, values in GROUPS.items() for value in values]
    df = spark.createDataFrame(
        [*rows, (None, 1.0), ("single", None)], ["group", "value"]
    )
    bounds_df = outlier_bounds(
        df, ["group"], "value", OutlierRule(3, 0.005), tile_values
    )
    assert_rows(
        bounds_df,
        [
            (name, *by_hand.sigma_clip(values, 3, 0.005))
            for name, values in GROUPS.items()
        ],
    )


def test_sigma_clipping_handles_many_iterations_on_large_group(spark):
    values = [1.0] * 50 + [10.0**power for power in range(1, 26)]
    df = spark.createDataFrame(
        [("tail", value) for value in values], ["group", "value"]
    )
    assert_rows(
        outlier_bounds(df, ["group"], "value", tile_values=4),
        [("tail", 75, 50, 25, 1, 1, 1)],
    )


def test_sigma_clipping_converges_for_group_spanning_full_tiles(spark):
    df = spark.range(430_000).selectExpr(
        "'wide' AS group", "if(id = 0, 1e9, id) AS value"
    )
    bounds_df = outlier_bounds(df, ["group"], "value").drop("clipped_mean")
    assert_rows(bounds_df, [("wide", 430_000, 429_999, 1, 1, 429_999)])


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_price_bounds_match_python_reference(spark, data_dirs, tables):
    query = f"SELECT product, list(unit_price) FROM ({CLEAN_SALES_SQL}) WHERE product IS NOT NULL GROUP BY ALL"
    products = sql_rows(query, data_dirs[tables])
    expected = [
        (name, *by_hand.sigma_clip(values, 3, 0.005)) for name, values in products
    ]
    assert_rows(prices.clip_price_outliers(spark, data_dirs[tables]), expected)


def test_rejects_outlier_rule_that_could_remove_all_values():
    with pytest.raises(ValueError, match="deviations"):
        OutlierRule(deviations=0.5)
