"""Monthly aggregations of irregularly spaced store sales readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions import last_known, month_key
from tidymill.operators import (
    MONTH_END,
    drop_nulls,
    project_trend,
    resample,
    rolling_mean,
)

# Break timestamp ties by arrival order.
TIME_ORDER = ("data", "reading_id")


def monthly_by_store(readings: DataFrame) -> DataFrame:
    """Return each store's total and last non-null reading per calendar month, including empty months."""
    metrics = {
        "vendas_total": F.sum("vendas"),
        "vendas_last": last_known("vendas", TIME_ORDER),
    }
    monthly = resample(
        readings, "data", MONTH_END, metrics, ["store_id"], zero_filled=["vendas_total"]
    )
    return monthly.withColumnRenamed("data", "month_end")


def monthly_moving_average(readings: DataFrame, window_rows: int = 2) -> DataFrame:
    """Return each month's total and last moving average, sorted by month, treating all readings as one series."""
    series = drop_nulls(readings, ["data"]).select(*TIME_ORDER, "vendas")
    smoothed = rolling_mean(series, "vendas", {"media_movel": window_rows}, TIME_ORDER)
    metrics = {
        "vendas_total": F.sum("vendas"),
        "media_movel_final": last_known("media_movel", TIME_ORDER),
    }
    return resample(
        smoothed, "data", MONTH_END, metrics, zero_filled=["vendas_total"]
    ).orderBy("data")


def forecast_monthly_sales(readings: DataFrame, months: int = 3) -> DataFrame:
    """Fit a linear trend to each store's monthly totals and forecast `months` beyond that store's last month."""
    projected = project_trend(
        monthly_by_store(readings),
        "month_end",
        "vendas_total",
        MONTH_END,
        months,
        ["store_id"],
    )
    return projected.select(
        "store_id",
        F.col("steps_ahead").alias("months_ahead"),
        month_key("month_end").alias("forecast_month"),
        F.col("bins_fitted").alias("months_fitted"),
        "forecast",
    )
