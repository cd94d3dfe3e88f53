"""Time series queries over store readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tidymill import operators
from tidymill.functions.dates import ISO_DATE
from tidymill.plans import store_readings
from tidymill.plans.basics_export import MONTHLY_READINGS
from tidymill.plans.store_readings import TIME_ORDER
from tidymill.queries import sql_parts as sql
from tidymill.sources import write_csv
from tidymill.storage import checkpointed, join_path, create_scratch_folder
from tidymill.tables import load_table

MOVING_MEANS = {"media_movel_2": 2, "media_movel_7": 7}


def date_range(
    spark: SparkSession, data_dir: str, step: timedelta = timedelta(days=15)
) -> DataFrame:
    """Generate a date range per store at `step` intervals, between its first and last readings."""
    return operators.date_range_by(
        load_table(spark, data_dir, "store_series"), ["store_id"], "data", step
    )


DATE_RANGE_SQL = """
SELECT store_id, row_number() OVER (PARTITION BY store_id ORDER BY data) - 1 AS step_no, data
FROM (
    SELECT store_id, unnest(generate_series(min(data), max(data), INTERVAL 15 DAY)) AS data
    FROM store_series WHERE store_id IS NOT NULL GROUP BY store_id
)
"""


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two-row and seven-row rolling means of sales, partitioned by store."""
    readings_df = operators.drop_nulls(
        load_table(spark, data_dir, "store_series"), ["store_id", "data"]
    )
    return operators.rolling_mean(
        readings_df, "vendas", MOVING_MEANS, TIME_ORDER, ["store_id"]
    )


ROLLING_MEAN_SQL = f"""
SELECT *, {sql.trailing_mean("vendas", 2, "series")} AS media_movel_2,
       {sql.trailing_mean("vendas", 7, "series")} AS media_movel_7
FROM store_series WHERE store_id IS NOT NULL AND data IS NOT NULL
WINDOW series AS (PARTITION BY store_id ORDER BY data, reading_id)
"""


def rolling_mean_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two-row and seven-row rolling means of sales across all stores."""
    readings_df = operators.drop_nulls(
        load_table(spark, data_dir, "store_series").drop("store_id"), ["data"]
    )
    return operators.rolling_mean(readings_df, "vendas", MOVING_MEANS, TIME_ORDER)


ROLLING_MEAN_UNKEYED_SQL = f"""
SELECT reading_id, data, vendas, {sql.trailing_mean("vendas", 2, "series")} AS media_movel_2,
       {sql.trailing_mean("vendas", 7, "series")} AS media_movel_7
FROM store_series WHERE data IS NOT NULL
WINDOW series AS (ORDER BY data, reading_id)
"""


def resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's total and last reading per calendar month, including months with no readings."""
    return store_readings.monthly_by_store(load_table(spark, data_dir, "store_series"))


RESAMPLE_MONTHLY_SQL = """
WITH readings AS (
    SELECT *, date_trunc('month', data) AS month FROM store_series WHERE store_id IS NOT NULL AND data IS NOT NULL
), calendar AS (
    SELECT store_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM readings GROUP BY store_id
)
SELECT store_id, last_day(month)::TIMESTAMP AS month_end, coalesce(sum(vendas), 0)::BIGINT AS vendas_total,
       last(vendas ORDER BY data, reading_id) FILTER (vendas IS NOT NULL) AS vendas_last
FROM calendar LEFT JOIN readings USING (store_id, month) GROUP BY ALL
"""


def rolling_monthly(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and return monthly totals across all stores, with each month's last two-row rolling mean."""
    monthly_df = checkpointed(
        store_readings.monthly_moving_average(
            load_table(spark, data_dir, "store_series")
        )
    )
    write_csv(
        monthly_df,
        join_path(output or create_scratch_folder(spark, "series"), MONTHLY_READINGS),
        time_format=ISO_DATE,
    )
    return monthly_df


ROLLING_MONTHLY_SQL = f"""
WITH readings AS (SELECT *, date_trunc('month', data) AS month FROM ({ROLLING_MEAN_UNKEYED_SQL})),
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM readings)
SELECT last_day(month)::TIMESTAMP AS data, coalesce(sum(vendas), 0)::BIGINT AS vendas_total,
       last(media_movel_2 ORDER BY readings.data, reading_id) FILTER (media_movel_2 IS NOT NULL) AS media_movel_final
FROM calendar LEFT JOIN readings USING (month) GROUP BY month
"""


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's sales for the next three months from its linear monthly trend."""
    return store_readings.forecast_monthly_sales(
        load_table(spark, data_dir, "store_series")
    )


FORECAST_MONTHLY_SALES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY month_end) - 1 AS x FROM ({RESAMPLE_MONTHLY_SQL})
), lines AS (
    SELECT store_id, count(*) AS months_fitted, max(month_end) AS last_month, unnest(range(1, 4)) AS months_ahead,
           if(count(*) > 1, regr_slope(vendas_total, x), 0) AS slope,
           if(count(*) > 1, regr_intercept(vendas_total, x), avg(vendas_total)) AS intercept
    FROM numbered GROUP BY store_id
)
SELECT store_id, months_ahead, strftime(last_month + to_months(months_ahead::INTEGER), '%Y-%m') AS forecast_month,
       months_fitted, intercept + slope * (months_fitted - 1 + months_ahead) AS forecast
FROM lines
"""
