"""Profiling queries for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidymill import operators
from tidymill.plans.inspection import inspect_inputs
from tidymill.queries import sql_parts as sql
from tidymill.queries.sales import load_lookups
from tidymill.queries.values import COERCE_NUMERIC_SQL, NUMERIC_FIELDS, coerce_numeric
from tidymill.storage import create_scratch_folder
from tidymill.tables import (
    ARRIVAL_ORDER,
    CUSTOMERS,
    FLOAT,
    INTEGER,
    RETURNS,
    SALE_FIELDS,
    SALES,
    SCHEMAS,
    load_table,
    table_path,
)

_LISTED_TABLES = ("store_series", "product_listings", "region_sheet")
_LISTING_TEXTS = ("produto", "preco", "categoria")


def inspection_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the inspection summary for the sales job's three input tables and return their column profiles."""
    raw_df = load_table(spark, data_dir, "sales_raw")
    lookups = load_lookups(spark, data_dir)
    return inspect_inputs(
        raw_df,
        ARRIVAL_ORDER,
        lookups,
        output or create_scratch_folder(spark, "inspection"),
    )


def profile_sql(table: str, schema: StructType) -> str:
    return sql.union_all_by_name(
        [f"""SELECT '{field.name}' AS column_name, count(*) AS row_count,
            {sql.numeric_stats(field.name) if field.dataType == INTEGER else sql.text_stats(table, field.name)}
            FROM {table}""" for field in schema]
    )


PROFILED_SALES_SQL = f"""
SELECT * REPLACE ({", ".join(f"{sql.null_if_missing(field)} AS {field}" for field in SALE_FIELDS[2:])}) FROM sales_raw
"""

INSPECTION_REPORT_SQL = f"""
WITH sales AS ({PROFILED_SALES_SQL})
SELECT 'sales_raw' AS table_name, * FROM ({profile_sql("sales", SALES)})
UNION ALL SELECT 'customer_records', * FROM ({profile_sql("customer_records", CUSTOMERS)})
UNION ALL SELECT 'order_returns', * FROM ({profile_sql("order_returns", RETURNS)})
"""


def table_info(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = _LISTED_TABLES
) -> DataFrame:
    """Return each column's position, type and non-null count, using the tables' stored schemas."""
    info_by_table = {
        name: operators.table_info(spark.read.parquet(table_path(data_dir, name)))
        for name in tables
    }
    return operators.concat(info_by_table, "table_name")


TABLE_INFO_SQL = sql.union_all_by_name(
    [
        f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position}::BIGINT AS column_position,
        CASE typeof(min({field.name})) WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
            WHEN 'VARCHAR' THEN 'text' ELSE 'timestamp' END AS kind,
        count(*) AS row_count, count({sql.null_if_nan(field.name) if field.dataType == FLOAT else field.name}) AS non_null
        FROM {table}"""
        for table in _LISTED_TABLES
        for position, field in enumerate(SCHEMAS[table])
    ]
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns of raw sales with exact quartiles, before clipping or deduplication."""
    return operators.describe_numeric(coerce_numeric(spark, data_dir), NUMERIC_FIELDS)


DESCRIBE_NUMERIC_SQL = (
    f"WITH amounts AS ({COERCE_NUMERIC_SQL})"
    + sql.union_all_by_name(
        [
            f"SELECT '{field}' AS column_name, {sql.numeric_stats(field)} FROM amounts"
            for field in NUMERIC_FIELDS
        ]
    )
)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null count, distinct count and mode of each string column in the product listings."""
    return operators.describe_categorical(
        load_table(spark, data_dir, "product_listings"), _LISTING_TEXTS
    )


DESCRIBE_CATEGORICAL_SQL = sql.union_all_by_name(
    [
        f"SELECT '{column}' AS column_name, {sql.text_stats('product_listings', column)} FROM product_listings"
        for column in _LISTING_TEXTS
    ]
)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns of raw sales in one pass, with approximate quartiles (bounded rank error)."""
    return operators.describe_numeric_approx(
        coerce_numeric(spark, data_dir), NUMERIC_FIELDS
    )


def describe_categorical_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and mode of every sales field in one pass."""
    return operators.describe_categorical_approx(
        load_table(spark, data_dir, "sales_raw"), SALE_FIELDS
    )
