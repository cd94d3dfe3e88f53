"""Queries for list prices, selling prices and return risk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators import outlier_bounds
from tidymill.plans import price_list, return_risk
from tidymill.queries import sql_parts as sql
from tidymill.queries.sales import CLEAN_SALES_SQL, load_cleaned
from tidymill.sources import write_csv
from tidymill.storage import join_path, create_scratch_folder
from tidymill.tables import load_table


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the price list and compute final prices."""
    return price_list.clean_products(load_table(spark, data_dir, "product_listings"))


CLEAN_PRODUCTS_SQL = f"""
SELECT *, preco * (1 - desconto) AS preco_final
FROM (
    SELECT DISTINCT {sql.strip_whitespace("coalesce(produto, 'Desconhecido')")} AS produto, {sql.number("preco")} AS preco,
           coalesce({sql.null_if_nan("desconto")}, 0) AS desconto, categoria
    FROM product_listings
)
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the price list, before and after cleaning."""
    return price_list.compare_missing_counts(
        load_table(spark, data_dir, "product_listings")
    )


NULL_COUNTS_SQL = f"""
WITH listed AS (SELECT * REPLACE ({sql.null_if_nan("desconto")} AS desconto) FROM product_listings),
raw_gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM listed),
clean_gaps AS (SELECT count(*) - count(COLUMNS(*)) FROM ({CLEAN_PRODUCTS_SQL}))
SELECT column_name, missing_before, missing_after
FROM (UNPIVOT clean_gaps ON COLUMNS(*) INTO NAME column_name VALUE missing_after)
LEFT JOIN (UNPIVOT raw_gaps ON COLUMNS(*) INTO NAME column_name VALUE missing_before) USING (column_name)
"""


def listed_vs_sold_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's average list price with its average selling price."""
    return price_list.listed_vs_sold_price(
        clean_products(spark, data_dir), load_cleaned(spark, data_dir)
    )


LISTED_VS_SOLD_PRICE_SQL = f"""
SELECT *
FROM (
    SELECT produto AS product, count(*) AS offers, avg(preco_final) AS listed_price
    FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY ALL
) JOIN (
    SELECT product, sum(quantity)::BIGINT AS total_quantity, sum(net_revenue) / nullif(sum(quantity), 0) AS sold_price
    FROM ({CLEAN_SALES_SQL}) GROUP BY ALL
) USING (product)
"""


def clip_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clipping bounds for each product's price by iteratively removing outliers until none remain."""
    bounds = outlier_bounds(
        load_cleaned(spark, data_dir),
        ["product"],
        "unit_price",
        price_list.PRICE_OUTLIERS,
    )
    return bounds.withColumnRenamed("n_values", "n_prices")


def predict_order_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scored_from: date = date(2025, 7, 1),
) -> DataFrame:
    """Predict the return probability of each order on or after `scored_from` and export the model evaluation."""
    returns = load_table(spark, data_dir, "order_returns")
    risk = return_risk.predict_returns(
        load_cleaned(spark, data_dir), returns, scored_from
    )
    write_csv(
        risk.evaluation,
        join_path(
            output or create_scratch_folder(spark, "return-risk"),
            "return_risk_evaluation",
        ),
    )
    return risk.scores
