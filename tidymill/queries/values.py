"""Row-level cleaning queries. Each is a single scan with no shuffle unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill import functions, operators
from tidymill.plans.price_list import LISTING_DEFAULTS
from tidymill.plans.sales_cleaning import MAX_DISCOUNT, MIN_DISCOUNT
from tidymill.queries import sql_parts as sql
from tidymill.tables import ARRIVAL_ORDER, SALE_FIELDS, SHEET_REGIONS, load_table

_TEXT_FIELDS = SALE_FIELDS[2:]
NUMERIC_FIELDS = ("quantity", "unit_price", "discount")
ACCEPTED_DATE_FORMS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy")


def normalize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and markers such as NA with null in the string columns of raw sales."""
    raw_df = load_table(spark, data_dir, "sales_raw").select(
        *ARRIVAL_ORDER, *_TEXT_FIELDS
    )
    return operators.map_columns(raw_df, _TEXT_FIELDS, functions.normalize_missing)


NORMALIZE_MISSING_SQL = f"""
SELECT source_file, line_no, {", ".join(f"{sql.null_if_missing(field)} AS {field}" for field in _TEXT_FIELDS)} FROM sales_raw
"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numeric columns of raw sales and add an integer quantity. Unparseable values become null."""
    raw_df = load_table(spark, data_dir, "sales_raw").select(
        *ARRIVAL_ORDER, *NUMERIC_FIELDS
    )
    parsed_df = operators.map_columns(raw_df, NUMERIC_FIELDS, functions.coerce_numeric)
    return parsed_df.withColumn("quantity_whole", functions.whole_number("quantity"))


COERCE_NUMERIC_SQL = f"""
SELECT source_file, line_no, {", ".join(f"{sql.number(field)} AS {field}" for field in NUMERIC_FIELDS)},
       {sql.truncate_to_integer(sql.number("sales_raw.quantity"))} AS quantity_whole
FROM sales_raw
"""


def coerce_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw sales dates strictly into `order_date`, and with any accepted format into `order_date_any`."""
    return load_table(spark, data_dir, "sales_raw").select(
        *ARRIVAL_ORDER,
        functions.coerce_datetime("order_date").alias("order_date"),
        functions.coerce_datetime("order_date", ACCEPTED_DATE_FORMS).alias(
            "order_date_any"
        ),
    )


COERCE_DATETIME_SQL = f"""
SELECT source_file, line_no, {sql.parse_timestamp("text")} AS order_date,
       coalesce({sql.parse_timestamp("text")}, {sql.parse_timestamp("text", "%Y-%m-%d %H:%M:%S")}, {sql.parse_timestamp("text", "%d/%m/%Y")})
           AS order_date_any
FROM (SELECT source_file, line_no, order_date AS text FROM sales_raw)
"""


def infer_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw sales dates using the format of each file's first parseable date. Requires two scans and a join."""
    dates_df = load_table(spark, data_dir, "sales_raw").select(
        *ARRIVAL_ORDER, "order_date"
    )
    return operators.infer_dates(
        dates_df, "order_date", ["source_file"], ["line_no"], day_first=True
    )


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from the product and category columns of raw sales."""
    raw_df = load_table(spark, data_dir, "sales_raw").select(
        *ARRIVAL_ORDER, "product", "category"
    )
    return operators.map_columns(raw_df, ["product", "category"], functions.strip_text)


STRIP_TEXT_SQL = f"""
SELECT source_file, line_no, {sql.strip_whitespace("product")} AS product, {sql.strip_whitespace("category")} AS category FROM sales_raw
"""


def clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a column of listing discounts clipped to the range allowed for sales. Nulls are preserved."""
    discounts_df = operators.nans_to_nulls(
        load_table(spark, data_dir, "product_listings").select("produto", "desconto")
    )
    return discounts_df.withColumn(
        "desconto_clipped", functions.clip("desconto", MIN_DISCOUNT, MAX_DISCOUNT)
    )


CLIP_SQL = f"""
SELECT *, CASE WHEN desconto < 0 THEN 0 WHEN desconto > 0.30 THEN 0.30 ELSE desconto END AS desconto_clipped
FROM (SELECT produto, {sql.null_if_nan("desconto")} AS desconto FROM product_listings)
"""


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round grades to zero and one decimal places using half-even rounding."""
    return operators.derive_columns(
        load_table(spark, data_dir, "student_grades").select("aluno", "turma", "nota"),
        nota=functions.finite_or_null("nota"),
        nota_0=functions.round_half_even("nota"),
        nota_1=functions.round_half_even("nota", 1),
    )


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop population rows with a missing area or value. NaN is treated as missing."""
    return operators.drop_nulls(
        load_table(spark, data_dir, "area_population"), ["estado", "pop"]
    )


DROP_NULLS_SQL = (
    "SELECT * FROM area_population WHERE estado IS NOT NULL AND NOT isnan(pop)"
)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing listing names with a placeholder and missing discounts with 0, leaving other values unchanged."""
    return operators.fill_nulls(
        load_table(spark, data_dir, "product_listings"), LISTING_DEFAULTS
    )


FILL_NULLS_SQL = f"""
SELECT * REPLACE (coalesce(produto, 'Desconhecido') AS produto, coalesce({sql.null_if_nan("desconto")}, 0) AS desconto)
FROM product_listings
"""


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw sales `order_id` to string, `quantity` to bigint and `unit_price` to double."""
    raw_df = load_table(spark, data_dir, "sales_raw").select(
        *ARRIVAL_ORDER, "order_id", "quantity", "unit_price"
    )
    return operators.cast_columns(
        raw_df, {"order_id": "string", "quantity": "bigint", "unit_price": "double"}
    )


CAST_COLUMNS_SQL = f"""
SELECT source_file, line_no, order_id::VARCHAR AS order_id,
       coalesce({sql.parse_integer("quantity")}, {sql.truncate_to_integer(sql.number("quantity"))}) AS quantity,
       {sql.number("unit_price")} AS unit_price
FROM sales_raw
"""


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a month key to each store reading, in the format used by the regional sheet."""
    return load_table(spark, data_dir, "store_series").withColumn(
        "mes", functions.month_key("data")
    )


MONTH_KEY_SQL = "SELECT *, strftime(data, '%Y-%m') AS mes FROM store_series"


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add total revenue, non-null region count and mean revenue to each row of the regional sheet."""
    region_columns = [F.col(region) for region in SHEET_REGIONS]
    return operators.derive_columns(
        load_table(spark, data_dir, "region_sheet"),
        takings=sum(F.coalesce(column, F.lit(0.0)) for column in region_columns),
        regions_reported=sum(
            column.isNotNull().cast("bigint") for column in region_columns
        ),
        mean_takings=functions.ratio("takings", "regions_reported"),
    )


DERIVE_COLUMNS_SQL = f"""
SELECT * EXCLUDE (cells), coalesce(list_sum(cells), 0)::DOUBLE AS takings, list_count(cells) AS regions_reported,
       list_avg(cells) AS mean_takings
FROM (SELECT *, [{", ".join(SHEET_REGIONS)}] AS cells FROM region_sheet)
"""


def arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross value, net value and net unit price from raw sales. Null operands or division by zero give null."""
    return operators.derive_columns(
        coerce_numeric(spark, data_dir),
        gross_value=F.col("quantity") * F.col("unit_price"),
        net_value=functions.discounted("gross_value", "discount"),
        net_unit_price=functions.ratio("net_value", "quantity"),
    ).select(*ARRIVAL_ORDER, "gross_value", "net_value", "net_unit_price")


ARITHMETIC_SQL = f"""
SELECT source_file, line_no, quantity * unit_price AS gross_value, gross_value * (1 - discount) AS net_value,
       net_value / nullif(quantity, 0) AS net_unit_price
FROM ({COERCE_NUMERIC_SQL})
"""
