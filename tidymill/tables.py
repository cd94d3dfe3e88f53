"""Schemas and loading helpers for the raw tables read by jobs and queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidymill.sources.literals import schema_of
from tidymill.storage import join_path

INTEGER = LongType()
FLOAT = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

# Dates and amounts are entered manually, so they remain strings until they are cleaned.
SALES = schema_of(
    order_id=INTEGER,
    customer_id=INTEGER,
    product=TEXT,
    category=TEXT,
    region=TEXT,
    order_date=TEXT,
    quantity=TEXT,
    unit_price=TEXT,
    discount=TEXT,
)
SALE_FIELDS = tuple(SALES.names)

# Even the IDs may be malformed in partner shop files, so all columns are read as strings.
UPLOADED_SALES = schema_of(**dict.fromkeys(SALE_FIELDS, TEXT))

# Lineage columns of archived sales. Together they form a unique key and define the arrival order.
ARRIVAL_ORDER = ("source_file", "line_no")
ARCHIVED_SALES = StructType([*SALES, *schema_of(source_file=TEXT, line_no=INTEGER)])

CUSTOMERS = schema_of(customer_id=INTEGER, customer_name=TEXT, segment=TEXT, city=TEXT)
RETURNS = schema_of(order_id=INTEGER, returned_qty=INTEGER, return_reason=TEXT)
UNPARSED_FILES = schema_of(file_name=TEXT, content=TEXT)
SHEET_REGIONS = ("altavera", "brumalia", "costa_rubrena", "dunaria")

SCHEMAS = {
    "sales_raw": ARCHIVED_SALES,
    "till_sales": ARCHIVED_SALES,
    "customer_records": CUSTOMERS,
    "order_returns": RETURNS,
    "sales_files": UNPARSED_FILES,
    "customer_files": UNPARSED_FILES,
    "product_listings": schema_of(
        produto=TEXT, preco=TEXT, desconto=FLOAT, categoria=TEXT
    ),
    "store_series": schema_of(
        reading_id=INTEGER, store_id=INTEGER, data=TIME, vendas=INTEGER
    ),
    "region_sheet": schema_of(
        store_id=INTEGER, mes=TEXT, **dict.fromkeys(SHEET_REGIONS, INTEGER)
    ),
    "area_population": schema_of(estado=TEXT, ano=INTEGER, pop=FLOAT),
    "area_gdp": schema_of(estado=TEXT, ano=INTEGER, pib_bilhoes=INTEGER),
    "student_grades": schema_of(aluno=TEXT, nota=FLOAT, turma=TEXT),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return join_path(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
