"""Unit tests for the sales cleaning and enrichment rules, with one small case per rule."""

from __future__ import annotations

import pytest

from tests.compare import assert_rows
from tidymill.plans import sales_audit, sales_reports
from tidymill.plans.price_list import clean_products
from tidymill.plans.sales_cleaning import clean_sales
from tidymill.plans.sales_enrichment import Lookups, enrich_sales
from tidymill.sources import from_records
from tidymill.tables import ARCHIVED_SALES, CUSTOMERS, RETURNS, SCHEMAS

DEFAULT_SALE = dict(
    zip(
        ARCHIVED_SALES.names,
        (1, 1, "Pen", "Office", "North", "2025-01-05", "2", "10", "0.1", "a.csv"),
    )
)


@pytest.fixture
def raw(spark):
    """Return a factory that builds raw sales, with one row per dict of `DEFAULT_SALE` overrides."""

    def build_sales(*overrides: dict):
        sales = [
            {**DEFAULT_SALE, "line_no": line_no, **override}
            for line_no, override in enumerate(overrides)
        ]
        return from_records(spark, sales, ARCHIVED_SALES)

    return build_sales


@pytest.fixture
def lookups(spark):
    customers = [
        (1, "Ada", "Retail", "Ur"),
        (2, "Bo", "Trade", "Ur"),
        (2, "Bo", "Trade", "Ur"),
    ]
    return Lookups(
        spark.createDataFrame(customers, CUSTOMERS),
        spark.createDataFrame([(5, 3, "Faulty")], RETURNS),
    )


def test_deduplication_compares_numbers_by_value_and_treats_na_markers_as_null(raw):
    reformatted = {"quantity": "2.0", "discount": " 0.10", "region": "NA"}
    assert clean_sales(raw({"region": None}, reformatted)).count() == 1


def test_rows_equal_only_after_cleaning_are_not_deduplicated(raw):
    discounts = [{"discount": text} for text in (None, "junk", "other", "0")]
    overrides = [{}, {"product": "Pen "}, {"quantity": "2.7"}, *discounts]
    assert clean_sales(raw(*overrides)).count() == 7


def test_values_are_cleaned_before_revenue_is_computed(raw):
    sales = raw(
        {"quantity": "-2.7", "discount": "0.9", "region": ""},
        {"discount": "-0.1", "region": "North "},
    )
    cleaned = clean_sales(sales).select(
        "region", "quantity", "discount", "gross_revenue", "net_revenue"
    )
    assert_rows(
        cleaned,
        [("Nao Informado", -2, 0.3, -20.0, -14.0), ("North ", 2, 0.0, 20.0, 20.0)],
    )


def test_rejection_reason_is_first_failed_check_unless_row_is_duplicate(raw):
    invalid = {"order_date": "2025-02-30", "quantity": "junk"}
    sales = raw(
        {"source_file": "b.csv"},
        {},
        invalid,
        invalid,
        {"quantity": "1e19"},
        {"unit_price": "inf"},
    )
    expected = [
        (0, "duplicate"),
        (2, "order_date"),
        (3, "duplicate"),
        (4, "quantity"),
        (5, "unit_price"),
    ]
    assert_rows(sales_audit.rejected_sales(sales).select("line_no", "reason"), expected)
    assert clean_sales(sales).count() == 1


def test_full_returned_quantity_is_applied_to_every_order_line(raw, lookups):
    enriched = enrich_sales(
        clean_sales(raw({}, {"order_id": 5}, {"order_id": 5, "quantity": "0"})), lookups
    )
    metrics = enriched.select(
        "return_reason", "returned_value", "realized_revenue", "average_ticket"
    )
    returned_rows = [("Faulty", 27.0, -9.0, -4.5), ("Faulty", 27.0, -27.0, None)]
    assert_rows(metrics, [("Sem devolucao", 0.0, 18.0, 9.0), *returned_rows])


def test_unmatched_customers_are_included_in_totals_but_not_in_pivot(raw, lookups):
    enriched = enrich_sales(
        clean_sales(raw({"customer_id": 2}, {"customer_id": 9})), lookups
    )
    assert_rows(sales_reports.sales_totals(enriched), [(3, 54.0)])
    assert_rows(sales_reports.RevenuePivot(enriched).rows(), [("North", [36.0])])


def test_product_listings_are_cleaned_before_deduplication(spark):
    rows = [
        ("Pen", "80", None, "A"),
        ("Pen ", "80.0", 0.0, "A"),
        (None, "200", 0.1, "A"),
        ("Ink", "junk", 0.5, None),
    ]
    products = clean_products(spark.createDataFrame(rows, SCHEMAS["product_listings"]))
    assert_rows(
        products.select("produto", "preco_final"),
        [("Pen", 80.0), ("Desconhecido", 180.0), ("Ink", None)],
    )
