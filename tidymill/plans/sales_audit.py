"""Data quality audits of the rows that cleaning, enrichment and reporting drop, correct or double-count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions import total, whole_number
from tidymill.operators import (
    aggregate,
    concat,
    drop_duplicates,
    group_count,
    group_sum,
)
from tidymill.plans.sales_cleaning import (
    MAX_DISCOUNT,
    MIN_DISCOUNT,
    ROW_KEY,
    parse_sales,
)
from tidymill.plans.sales_enrichment import Lookups, row_weight
from tidymill.tables import ARRIVAL_ORDER

DUPLICATE = "duplicate"


def rejected_sales(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning rejects, unmodified, with a `reason`: 'duplicate' or the first invalid field.

    Among duplicates, the first row to arrive is validated normally. Validation results are joined back on arrival
    order, which is unique, so a heavily duplicated sale does not create a hot key.
    """
    deduplicated = drop_duplicates(
        parse_sales(raw, ARRIVAL_ORDER), [*ROW_KEY, "problem"], ARRIVAL_ORDER
    )
    validation_results = deduplicated.select(
        *ARRIVAL_ORDER, "problem", F.lit(True).alias("is_first")
    )
    reason = F.when(F.col("is_first"), F.col("problem")).otherwise(DUPLICATE)
    flagged = raw.join(validation_results, list(ARRIVAL_ORDER), "left").select(
        *raw.columns, reason.alias("reason")
    )
    return flagged.filter(F.col("reason").isNotNull())


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Count dropped rows and corrected values per sales file. Duplicates are attributed to the later file."""
    deduplicated = drop_duplicates(
        parse_sales(raw, ["source_file"]), [*ROW_KEY, "problem"], ["source_file"]
    )
    is_valid = F.col("problem").isNull()
    checks = {
        "invalid_rows": ~is_valid,
        "kept_rows": is_valid,
        "discounts_filled": is_valid & F.col("discount").isNull(),
        "discounts_clamped": is_valid
        & ~F.col("discount").between(MIN_DISCOUNT, MAX_DISCOUNT),
        "regions_filled": is_valid & F.col("region").isNull(),
        "quantities_cut": is_valid & (F.col("quantity") != whole_number("quantity")),
    }
    counts = [
        group_count(raw, ["source_file"], "raw_rows"),
        aggregate(
            deduplicated,
            ["source_file"],
            **{name: F.count_if(check) for name, check in checks.items()},
        ),
    ]
    file_counts = group_sum(
        concat(counts), ["source_file"], {name: name for name in ["raw_rows", *checks]}
    )
    duplicates = F.col("raw_rows") - F.col("invalid_rows") - F.col("kept_rows")
    return file_counts.select(
        "source_file", "raw_rows", duplicates.alias("duplicate_rows"), *checks
    )


def join_key_audit(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    """Find the customer and order ids that cause unmatched rows or double counting during enrichment.

    All occurrences of a join key are counted in one aggregation, so the sales are scanned once and no join is needed.
    """

    def tag_key(column: str, in_sales: bool) -> Column:
        is_customer = F.lit(column == "customer_id").alias("is_customer")
        return F.struct(
            is_customer,
            F.col(column).alias("key_value"),
            F.lit(in_sales).alias("in_sales"),
        )

    tagged_keys = [
        cleaned.select(
            F.inline(F.array(tag_key("customer_id", True), tag_key("order_id", True)))
        ),
        lookups.customers.select(F.inline(F.array(tag_key("customer_id", False)))),
        lookups.returns.select(F.inline(F.array(tag_key("order_id", False)))),
    ]
    counts = aggregate(
        concat(tagged_keys),
        ["is_customer", "key_value"],
        sale_rows=F.count_if("in_sales"),
        lookup_rows=F.count_if(~F.col("in_sales")),
    )
    is_customer_key = F.col("is_customer")
    sale_rows = F.col("sale_rows")
    lookup_rows = F.col("lookup_rows")
    issue = (
        F.when(is_customer_key & (lookup_rows == 0), "unknown_customer")
        .when(is_customer_key & (lookup_rows > 1), "repeated_customer")
        .when(~is_customer_key & (sale_rows == 0), "orphan_return")
        .when(~is_customer_key & (lookup_rows > 0) & (sale_rows > 1), "shared_return")
    )
    return counts.select(
        issue.alias("issue"), "key_value", sale_rows, lookup_rows
    ).filter(F.col("issue").isNotNull())


def report_coverage(enriched: DataFrame) -> DataFrame:
    """Return the monthly row counts and revenue excluded from the category and region-by-segment reports."""
    weight = row_weight(enriched)
    revenue = F.col("realized_revenue")
    excluded = {}
    for key in ("category", "segment"):
        excluded[f"no_{key}_rows"] = total(F.when(F.col(key).isNull(), weight))
        excluded[f"no_{key}_revenue"] = total(F.when(F.col(key).isNull(), revenue))
    return aggregate(
        enriched,
        ["order_month"],
        row_count=total(weight),
        total_revenue=total(revenue),
        **excluded,
    )
