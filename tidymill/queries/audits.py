"""Audit queries for records that the sales job drops, repairs or double-counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymill.plans import sales_audit
from tidymill.plans.sales_outputs import quarantine_path
from tidymill.queries.sales import (
    CLEAN_SALES_SQL,
    ENRICH_SALES_SQL,
    JUDGED_SALES_SQL,
    load_cleaned,
    load_lookups,
    load_weighted,
)
from tidymill.sources import write_csv
from tidymill.storage import checkpointed, create_scratch_folder
from tidymill.tables import load_table


def rejected_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return every raw sale dropped during cleaning, with its rejection reason."""
    rejected = checkpointed(
        sales_audit.rejected_sales(load_table(spark, data_dir, "sales_raw"))
    )
    path = quarantine_path(
        output or create_scratch_folder(spark, "rejected"), "rejected_sales"
    )
    write_csv(rejected, path, keep_empty_text=True)
    return rejected


REJECTED_SALES_SQL = f"""
SELECT sales_raw.*, reason
FROM sales_raw JOIN ({JUDGED_SALES_SQL}) USING (source_file, line_no) WHERE reason IS NOT NULL
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped and values repaired during cleaning, per source file."""
    return sales_audit.cleaning_audit(load_table(spark, data_dir, "sales_raw"))


CLEANING_AUDIT_SQL = f"""
SELECT source_file, count(*) AS raw_rows,
       count(*) FILTER (reason = 'duplicate') AS duplicate_rows,
       count(*) FILTER (reason <> 'duplicate') AS invalid_rows,
       count(*) FILTER (reason IS NULL) AS kept_rows,
       count(*) FILTER (reason IS NULL AND rebate IS NULL) AS discounts_filled,
       count(*) FILTER (reason IS NULL AND (rebate < 0 OR rebate > 0.30)) AS discounts_clamped,
       count(*) FILTER (reason IS NULL AND region IS NULL) AS regions_filled,
       count(*) FILTER (reason IS NULL AND units <> trunc(units)) AS quantities_cut
FROM ({JUDGED_SALES_SQL}) GROUP BY ALL
"""


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched and duplicate customer keys, and returns that match zero or multiple sales."""
    return sales_audit.join_key_audit(
        load_cleaned(spark, data_dir), load_lookups(spark, data_dir)
    )


JOIN_KEY_AUDIT_SQL = f"""
WITH cleaned AS ({CLEAN_SALES_SQL}),
buyers AS (SELECT customer_id, count(*) AS sales FROM cleaned GROUP BY ALL),
orders AS (SELECT order_id, count(*) AS sales FROM cleaned GROUP BY ALL),
customers AS (SELECT customer_id, count(*) AS records FROM customer_records WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT 'unknown_customer' AS issue, customer_id AS key_value, sales AS sale_rows, 0::BIGINT AS lookup_rows
FROM buyers ANTI JOIN customers USING (customer_id)
UNION ALL
SELECT 'repeated_customer', customer_id, coalesce(sales, 0), records
FROM customers LEFT JOIN buyers USING (customer_id) WHERE records > 1
UNION ALL
SELECT 'orphan_return', order_id, 0, 1 FROM order_returns ANTI JOIN orders USING (order_id)
UNION ALL
SELECT 'shared_return', order_id, sales, 1 FROM order_returns JOIN orders USING (order_id) WHERE sales > 1
"""


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the category report and segment pivot with total revenue, showing what each excludes per month."""
    return sales_audit.report_coverage(load_weighted(spark, data_dir))


REPORT_COVERAGE_SQL = f"""
SELECT order_month, count(*) AS row_count, sum(realized_revenue) AS total_revenue,
       count(*) FILTER (category IS NULL) AS no_category_rows,
       coalesce(sum(realized_revenue) FILTER (category IS NULL), 0) AS no_category_revenue,
       count(*) FILTER (segment IS NULL) AS no_segment_rows,
       coalesce(sum(realized_revenue) FILTER (segment IS NULL), 0) AS no_segment_revenue
FROM ({ENRICH_SALES_SQL}) GROUP BY ALL
"""
