from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows
from tidymill import operators
from tidymill.plans import store_readings
from tidymill.tables import SCHEMAS


def create_readings_df(spark, rows):
    return spark.createDataFrame(
        [(id_, *row) for id_, row in enumerate(rows)], SCHEMAS["store_series"]
    )


def test_15_day_series_is_smoothed_and_resampled_monthly(spark):
    sales = F.lit([120, 150, 140, 180, 220, 210, 240, 260])[
        F.col("step_no").cast("int")
    ]
    dates = operators.date_range(
        spark, datetime(2026, 1, 1), 8, timedelta(days=15), "data"
    )
    monthly = store_readings.monthly_moving_average(
        dates.withColumns({"reading_id": F.col("step_no"), "vendas": sales})
    )
    expected = [
        ((1, 31), 410, 145),
        ((2, 28), 180, 160),
        ((3, 31), 430, 215),
        ((4, 30), 500, 250),
    ]
    assert_rows(
        monthly,
        [
            (datetime(2026, *month_end), total, mean)
            for month_end, total, mean in expected
        ],
        ordered=True,
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("keys", [[], ["key"]])
@pytest.mark.parametrize("tile_rows", [1, 17, 4096])
def test_rolling_mean_is_independent_of_bucket_size(spark, keys, tile_rows):
    rng = random.Random(3)
    rows = [
        (id_, rng.choice([1, 1, 1, 2, 3]), rng.choice([*range(30), None]))
        for id_ in range(300)
    ]

    def compute_mean(row, size):
        window = [
            other[2] for other in rows[: row[0] + 1] if not keys or other[1] == row[1]
        ][-size:]
        return (
            sum(window) / size if len(window) == size and None not in window else None
        )

    df = spark.createDataFrame(rows, "id bigint, key bigint, value bigint")
    smoothed = operators.rolling_mean(
        df, "value", {"m1": 1, "m2": 2, "m7": 7}, ["id"], keys, tile_rows
    )
    assert_rows(
        smoothed,
        [
            (*row, compute_mean(row, 1), compute_mean(row, 2), compute_mean(row, 7))
            for row in rows
        ],
    )


def test_resampling_includes_empty_months_without_forward_fill(spark):
    rows = [
        (1, datetime(1969, 12, 31, 23, 59), 5),
        (1, datetime(1970, 2, 1), None),
        (None, datetime(1970, 1, 1), 9),
    ]
    empty_months = [
        (1, datetime(1970, 1, 31), 0, None),
        (1, datetime(1970, 2, 28), 0, None),
    ]
    expected = [(1, datetime(1969, 12, 31), 5, 5), *empty_months]
    assert_rows(
        store_readings.monthly_by_store(create_readings_df(spark, rows)), expected
    )


def test_minute_date_range_spans_buckets_and_dst_transition(spark):
    start = datetime(2018, 11, 1)
    step = timedelta(minutes=1)
    rows = [(1, start, 0), (1, start + 9000.5 * step, 0), (2, start, 0), (3, None, 0)]
    dates = operators.date_range_by(
        create_readings_df(spark, rows), ["store_id"], "data", step
    )
    assert_rows(
        dates,
        [
            (2, 0, start),
            *[(1, step_no, start + step_no * step) for step_no in range(9001)],
        ],
    )


def test_forecast_trend_includes_empty_months_and_is_flat_for_single_month(spark):
    rows = [
        (1, datetime(2024, 10, 5), 6),
        (1, datetime(2024, 12, 5), 12),
        (2, datetime(2024, 1, 5), 7),
    ]
    forecast = store_readings.forecast_monthly_sales(
        create_readings_df(spark, rows), months=2
    )
    expected = [
        (1, 1, "2025-01", 3, 12),
        (1, 2, "2025-02", 3, 15),
        (2, 1, "2024-02", 1, 7),
        (2, 2, "2024-03", 1, 7),
    ]
    assert_rows(forecast, expected)
