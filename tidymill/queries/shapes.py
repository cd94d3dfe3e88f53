"""Pivot and unpivot queries for the regional sheet, store readings and area populations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill import operators
from tidymill.queries import sql_parts as sql
from tidymill.sources import read_csv_export, write_csv
from tidymill.storage import join_path, create_scratch_folder
from tidymill.tables import SHEET_REGIONS, load_table

SHEET_KEYS = ("store_id", "mes")
MONTH_COLUMNS = {month: f"m{month:02d}" for month in range(1, 13)}
YEAR_COLUMNS = {year: f"pop_{year}" for year in range(2021, 2026)}


def pivot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales by store and year into twelve month columns, filling months without sales with 0."""
    date_columns = {"ano": F.year("data").cast("bigint"), "month": F.month("data")}
    readings_df = load_table(spark, data_dir, "store_series").withColumns(date_columns)
    return operators.pivot_table(
        readings_df, ["store_id", "ano"], "month", "vendas", MONTH_COLUMNS
    )


PIVOT_TABLE_SQL = f"""
SELECT store_id, year(data) AS ano,
{", ".join(f"coalesce(sum(vendas) FILTER (month(data) = {m}), 0)::BIGINT AS {c}" for m, c in MONTH_COLUMNS.items())}
FROM store_series WHERE store_id IS NOT NULL AND data IS NOT NULL GROUP BY ALL
"""


def melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the regional sheet to one row per store, month and region."""
    return operators.melt(
        load_table(spark, data_dir, "region_sheet"), SHEET_KEYS, "regiao", "faturamento"
    )


MELT_SQL = sql.union_all_by_name(
    [
        f"SELECT store_id, mes, '{name}' AS regiao, {name} AS faturamento FROM region_sheet"
        for name in SHEET_REGIONS
    ]
)


def melt_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot order returns into field/value rows, casting numeric values to strings."""
    return operators.melt(
        load_table(spark, data_dir, "order_returns"),
        ["order_id"],
        "field_name",
        "field_value",
    )


MELT_MIXED_SQL = """
SELECT order_id, 'returned_qty' AS field_name, returned_qty::VARCHAR AS field_value FROM order_returns
UNION ALL
SELECT order_id, 'return_reason', return_reason FROM order_returns
"""


def pivot_strict(
    spark: SparkSession, data_dir: str, output: str | None = None, fail: bool = False
) -> DataFrame:
    """Pivot area populations by year. Areas with duplicate years are exported instead, or raise if `fail` is set."""
    population_df = operators.nans_to_nulls(
        load_table(spark, data_dir, "area_population")
    )
    valid_df = operators.drop_nulls(population_df, ["estado"])
    pivot = operators.pivot_strict(
        valid_df, ["estado"], "ano", "pop", YEAR_COLUMNS, fail
    )
    write_csv(
        pivot.repeated,
        join_path(output or create_scratch_folder(spark, "pivot"), "repeated_cells"),
        keep_empty_text=True,
    )
    return pivot.wide


PIVOT_STRICT_SQL = f"""
SELECT estado, {", ".join(f"max(pop) FILTER (ano = {y} AND NOT isnan(pop)) AS {c}" for y, c in YEAR_COLUMNS.items())}
FROM area_population WHERE estado IS NOT NULL AND ano BETWEEN 2021 AND 2025
GROUP BY estado HAVING count(*) = count(DISTINCT ano)
"""


def reshape_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the sheet in long format and pivot that export back to wide. Duplicate cells are also exported."""
    output = output or create_scratch_folder(spark, "reshape")
    long_df = melt(spark, data_dir)
    path = join_path(output, "region_sheet_long")
    write_csv(long_df, path, keep_empty_text=True)
    exported_df = read_csv_export(spark, path, long_df.schema, keep_empty_text=True)
    pivot = operators.pivot_strict(
        exported_df, SHEET_KEYS, "regiao", "faturamento", SHEET_REGIONS
    )
    write_csv(pivot.repeated, join_path(output, "repeated_cells"), keep_empty_text=True)
    return pivot.wide


RESHAPE_ROUND_TRIP_SQL = (
    "SELECT * FROM region_sheet QUALIFY count(*) OVER (PARTITION BY store_id, mes) = 1"
)
