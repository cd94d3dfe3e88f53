"""CSV export of five basic tables: areas, the price list, grouped sales, merged areas and monthly readings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions import coerce_numeric, descending
from tidymill.functions.dates import ISO_DATE
from tidymill.operators import (
    concat,
    group_sum,
    map_columns,
    merge,
    nans_to_nulls,
    sort_rows,
)
from tidymill.plans.price_list import clean_products
from tidymill.plans.store_readings import monthly_moving_average
from tidymill.session import run_concurrently
from tidymill.sources import read_csv_export, write_csv
from tidymill.storage import join_path
from tidymill.tables import load_table

MONTHLY_READINGS = "time_series_monthly"


def raw_sales_by_group(raw: DataFrame) -> DataFrame:
    """Sum uncleaned sales value and quantity by category and region, sorted by category and then descending value."""
    parsed = map_columns(raw, ["quantity", "unit_price"], coerce_numeric)
    renamed = parsed.withColumnsRenamed({"category": "categoria", "region": "regiao"})
    sums = {
        "total_valor": F.col("quantity") * F.col("unit_price"),
        "total_quantidade": "quantity",
    }
    totals = group_sum(renamed, ["categoria", "regiao"], sums)
    return sort_rows(totals, ["categoria", descending("total_valor"), "regiao"])


def population_with_gdp(population: DataFrame, gdp: DataFrame) -> DataFrame:
    """Join every population record to every GDP record for the same area, regardless of year."""
    return merge(nans_to_nulls(population), gdp, ["estado"])


def run_basics_export(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Export the five tables from `data_dir` as CSV, overwriting any previous export.

    Returns `output_name`, `row_count` and `column_count` for each table. Rows are counted from the written files.
    """
    load = partial(load_table, spark, data_dir)
    exports = {
        "dataframe_example": lambda: load("area_population"),
        "cleaning_example": lambda: clean_products(load("product_listings")),
        "groupby_example": lambda: raw_sales_by_group(load("sales_raw")),
        "merge_example": lambda: population_with_gdp(
            load("area_population"), load("area_gdp")
        ),
        MONTHLY_READINGS: lambda: monthly_moving_average(load("store_series")),
    }

    def export(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        df, path = build(), join_path(output_dir, name)
        write_csv(df, path, time_format=ISO_DATE)
        return read_csv_export(spark, path, df.schema, time_format=ISO_DATE).agg(
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )

    shapes = run_concurrently(
        spark, *[partial(export, name, build) for name, build in exports.items()]
    )
    return concat(dict(zip(exports, shapes)), "output_name")
