"""Queries that select, filter, sort and index rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill import operators
from tidymill.functions import descending
from tidymill.plans.store_readings import TIME_ORDER
from tidymill.queries import sql_parts as sql
from tidymill.tables import ARRIVAL_ORDER, SALE_FIELDS, load_table


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and alias the customer ID, name and city. Only these columns are read."""
    columns = {"id": "customer_id", "name": "customer_name", "city": "city"}
    return operators.select_columns(
        load_table(spark, data_dir, "customer_records"), columns
    )


SELECT_COLUMNS_SQL = (
    "SELECT customer_id AS id, customer_name AS name, city FROM customer_records"
)


def labeled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings as a series labelled by store ID and by row index in arrival order."""
    return operators.labeled_series(
        load_table(spark, data_dir, "store_series"),
        "vendas",
        "store_id",
        ["reading_id"],
    )


LABELED_SERIES_SQL = """
SELECT row_number() OVER (ORDER BY reading_id) - 1 AS default_label, store_id AS label, vendas AS series_value
FROM store_series
"""


def filter_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with positive sales."""
    return operators.filter_mask(
        load_table(spark, data_dir, "store_series"), F.col("vendas") > 0
    )


FILTER_MASK_SQL = "SELECT * FROM store_series WHERE vendas > 0"


def lookup_label(
    spark: SparkSession,
    data_dir: str,
    categories: tuple[str, ...] = ("Papelaria", "Camping", "Inexistente"),
) -> DataFrame:
    """Return all product listings in the given categories."""
    listings_df = load_table(spark, data_dir, "product_listings")
    return operators.nans_to_nulls(
        operators.lookup_label(listings_df, "categoria", categories)
    )


LOOKUP_LABEL_SQL = f"""
SELECT categoria, produto, preco, {sql.null_if_nan("desconto")} AS desconto
FROM product_listings WHERE categoria IN ('Papelaria', 'Camping', 'Inexistente')
"""


def lookup_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, second, middle and last readings in chronological order."""
    readings_df = load_table(spark, data_dir, "store_series")
    return operators.lookup_position(
        readings_df, TIME_ORDER, [0, 1, readings_df.count() // 2, -1]
    )


LOOKUP_POSITION_SQL = """
SELECT row_number() OVER (ORDER BY data NULLS LAST, reading_id) - 1 AS row_position, *
FROM store_series QUALIFY row_position IN (0, 1, count(*) OVER () // 2, count(*) OVER () - 1)
"""


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from raw sales, keeping the first occurrence in arrival order."""
    return operators.drop_duplicates(
        load_table(spark, data_dir, "sales_raw"), SALE_FIELDS, ARRIVAL_ORDER
    )


DROP_DUPLICATES_SQL = f"""
SELECT * FROM sales_raw
QUALIFY row_number() OVER (PARTITION BY {", ".join(SALE_FIELDS)} ORDER BY source_file, line_no) = 1
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a `sort_position`, ordering by store and then by sales descending."""
    sort_keys = ["store_id", descending("vendas"), "reading_id"]
    return operators.with_row_index(
        load_table(spark, data_dir, "store_series"), sort_keys, "sort_position"
    )


SORT_ROWS_SQL = """
SELECT *, row_number() OVER (ORDER BY store_id NULLS LAST, vendas DESC NULLS LAST, reading_id) - 1 AS sort_position
FROM store_series
"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a global row index across all sales files, in arrival order."""
    return operators.with_row_index(
        load_table(spark, data_dir, "sales_raw").select(*ARRIVAL_ORDER, "order_id"),
        ARRIVAL_ORDER,
    )


ROW_INDEX_SQL = """
SELECT source_file, line_no, order_id, row_number() OVER (ORDER BY source_file, line_no) - 1 AS row_index FROM sales_raw
"""


def head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw sales rows in arrival order."""
    return operators.head(load_table(spark, data_dir, "sales_raw"), ARRIVAL_ORDER)


HEAD_SQL = "SELECT * FROM sales_raw ORDER BY source_file, line_no LIMIT 5"
