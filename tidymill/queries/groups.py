"""Union, join and aggregation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymill import operators
from tidymill.functions import first_in_order, last_known, month_key
from tidymill.plans import basics_export
from tidymill.queries import sql_parts as sql
from tidymill.tables import load_table


def concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two area tables, tagging each row with its source table."""
    tables = {
        name: load_table(spark, data_dir, name)
        for name in ("area_population", "area_gdp")
    }
    return operators.nans_to_nulls(operators.concat(tables))


CONCAT_SQL = f"""
SELECT 'area_population' AS source_table, estado, ano, {sql.null_if_nan("pop")} AS pop, NULL::BIGINT AS pib_bilhoes
FROM area_population
UNION ALL
SELECT 'area_gdp', estado, ano, NULL, pib_bilhoes FROM area_gdp
"""


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join population with GDP on area."""
    population = load_table(spark, data_dir, "area_population")
    gdp = load_table(spark, data_dir, "area_gdp")
    return basics_export.population_with_gdp(population, gdp)


JOIN_INNER_SQL = f"""
SELECT p.estado, p.ano AS ano_x, {sql.null_if_nan("pop")} AS pop, g.ano AS ano_y, pib_bilhoes
FROM area_population p JOIN area_gdp g ON p.estado IS NOT DISTINCT FROM g.estado
"""


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join population with GDP on area and year."""
    population = load_table(spark, data_dir, "area_population")
    gdp = load_table(spark, data_dir, "area_gdp")
    return operators.merge(
        operators.nans_to_nulls(population), gdp, ["estado", "ano"], "left"
    )


JOIN_LEFT_SQL = f"""
SELECT p.estado, p.ano, {sql.null_if_nan("pop")} AS pop, pib_bilhoes
FROM area_population p LEFT JOIN area_gdp g
    ON p.estado IS NOT DISTINCT FROM g.estado AND p.ano IS NOT DISTINCT FROM g.ano
"""


def join_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that match each row of the regional sheet on store and month."""
    sheet = load_table(spark, data_dir, "region_sheet").select("store_id", "mes")
    readings = load_table(spark, data_dir, "store_series").withColumn(
        "mes", month_key("data")
    )
    return operators.attach_counts(sheet, readings, ["store_id", "mes"], "readings")


JOIN_AGGREGATE_SQL = """
SELECT store_id, mes, (
    SELECT count(*) FROM store_series r WHERE r.store_id = s.store_id AND strftime(data, '%Y-%m') = s.mes
) AS readings
FROM region_sheet s
"""


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the value and quantity of raw sales by category and region."""
    return basics_export.raw_sales_by_group(load_table(spark, data_dir, "sales_raw"))


GROUP_SUM_SQL = f"""
SELECT category AS categoria, region AS regiao,
       coalesce(sum({sql.number("quantity")} * {sql.number("unit_price")}), 0) AS total_valor,
       coalesce(sum({sql.number("quantity")}), 0) AS total_quantidade
FROM sales_raw WHERE category IS NOT NULL AND region IS NOT NULL GROUP BY ALL
"""


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer records by segment and city."""
    return operators.group_count(
        load_table(spark, data_dir, "customer_records"), ["segment", "city"]
    )


GROUP_COUNT_SQL = """
SELECT segment, city, count(*) AS row_count
FROM customer_records WHERE segment IS NOT NULL AND city IS NOT NULL GROUP BY ALL
"""


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of orders, customers and products, per source file and overall."""
    raw = load_table(spark, data_dir, "sales_raw")
    counts = {
        "n_orders": "order_id",
        "n_customers": "customer_id",
        "n_products": "product",
    }
    scopes = {
        "file": operators.group_count_distinct(raw, ["source_file"], counts),
        "all": operators.group_count_distinct(raw, [], counts),
    }
    return operators.fill_nulls(operators.concat(scopes, "scope"), {"source_file": ""})


GROUP_COUNT_DISTINCT_SQL = """
SELECT if(grouping(source_file) = 1, 'all', 'file') AS scope, coalesce(source_file, '') AS source_file,
       count(*) AS row_count, count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT product) AS n_products
FROM sales_raw GROUP BY ROLLUP (sales_raw.source_file)
"""


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, sum and mean of all readings."""
    return operators.global_totals(
        load_table(spark, data_dir, "store_series"), "vendas"
    )


GLOBAL_TOTALS_SQL = """
SELECT count(*) AS row_count, count(vendas) AS value_count, coalesce(sum(vendas), 0)::BIGINT AS total,
       avg(vendas) AS mean
FROM store_series
"""


def group_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's first reading and last non-null values, by arrival order."""
    aggregations = {
        f"{prefix}_{column}": agg_func(column, ["reading_id"])
        for prefix, agg_func in (("first", first_in_order), ("last", last_known))
        for column in ("data", "vendas")
    }
    return operators.aggregate(
        load_table(spark, data_dir, "store_series"), ["store_id"], **aggregations
    )


GROUP_FIRST_LAST_SQL = """
SELECT store_id, first(data ORDER BY reading_id) AS first_data, first(vendas ORDER BY reading_id) AS first_vendas,
       last(data ORDER BY reading_id) FILTER (data IS NOT NULL) AS last_data,
       last(vendas ORDER BY reading_id) FILTER (vendas IS NOT NULL) AS last_vendas
FROM store_series WHERE store_id IS NOT NULL GROUP BY ALL
"""


def group_mean_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and population standard deviation of each store's readings."""
    return operators.group_mean_stddev(
        load_table(spark, data_dir, "store_series"), ["store_id"], "vendas"
    )


GROUP_MEAN_STDDEV_SQL = """
SELECT store_id, count(*) AS row_count, avg(vendas) AS mean, stddev_pop(vendas) AS std_pop
FROM store_series WHERE store_id IS NOT NULL GROUP BY ALL
"""
