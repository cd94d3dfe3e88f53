"""Cleaning and analysis of the manually maintained price list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions import coerce_numeric, discounted, ratio, strip_text
from tidymill.operators import (
    OutlierRule,
    aggregate,
    concat,
    drop_duplicates,
    fill_nulls,
    null_counts,
)

# Defaults for listings with a missing product name or discount.
LISTING_DEFAULTS = {"produto": "Desconhecido", "desconto": 0.0}

# The half-cent tolerance prevents rounding errors from being flagged as outliers when prices are nearly constant.
PRICE_OUTLIERS = OutlierRule(deviations=3.0, slack=0.005)


def clean_products(listings: DataFrame) -> DataFrame:
    """Normalize the listings, then deduplicate them and add `preco_final`. Unparseable prices become null."""
    normalized = fill_nulls(listings, LISTING_DEFAULTS).withColumns(
        {"produto": strip_text("produto"), "preco": coerce_numeric("preco")}
    )
    return drop_duplicates(normalized).withColumn(
        "preco_final", discounted("preco", "desconto")
    )


def compare_missing_counts(listings: DataFrame) -> DataFrame:
    """Count missing values per column before and after cleaning. The count is null if the column does not exist yet."""
    stages = {"missing_before": listings, "missing_after": clean_products(listings)}
    counts = concat([null_counts(df, name) for name, df in stages.items()])
    return aggregate(counts, ["column_name"], **{name: F.max(name) for name in stages})


def listed_vs_sold_price(products: DataFrame, cleaned_sales: DataFrame) -> DataFrame:
    """Compare the mean list price with the mean selling price per unit for each product both listed and sold.

    Both sides are aggregated to one row per product first to avoid join fan-out.
    """
    listed = aggregate(
        products, ["produto"], offers=F.count("*"), listed_price=F.avg("preco_final")
    )
    units = F.sum("quantity")
    sold = aggregate(
        cleaned_sales,
        ["product"],
        total_quantity=units,
        sold_price=ratio(F.sum("net_revenue"), units),
    )
    return listed.withColumnRenamed("produto", "product").join(sold, "product")
