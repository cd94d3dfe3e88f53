"""Sales cleaning, enrichment and reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.operators import describe_groups, sort_rows
from tidymill.plans import sales_cleaning, sales_enrichment, sales_merge, sales_reports
from tidymill.plans.late_returns import RestatedSales
from tidymill.plans.sales_enrichment import COPIES, Lookups
from tidymill.plans.sales_outputs import write_revenue_pivot
from tidymill.queries import sql_parts as sql
from tidymill.storage import join_path, create_scratch_folder
from tidymill.tables import SALE_FIELDS, load_table


def load_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(
        load_table(spark, data_dir, "customer_records"),
        load_table(spark, data_dir, "order_returns"),
    )


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_cleaning.clean_sales(load_table(spark, data_dir, "sales_raw"))


def load_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_enrichment.weighted_sales(
        load_cleaned(spark, data_dir), load_lookups(spark, data_dir)
    )


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, deduplicated sales with clipped discounts, month and revenue, sorted by date and order."""
    return sort_rows(load_cleaned(spark, data_dir), sales_cleaning.SALES_ORDER)


def validation_sql(scope: str = "0") -> str:
    """Build SQL that parses raw rows and adds a rejection `reason`, if any. Duplicates are detected per `scope`."""
    return f"""
    WITH present AS (
        SELECT order_id, customer_id, source_file, line_no, {scope} AS scope,
               {", ".join(f"{sql.null_if_missing(field)} AS {field}" for field in SALE_FIELDS[2:])}
        FROM sales_raw
    ), parsed AS (
        SELECT *, {sql.parse_timestamp("order_date")} AS day, {sql.number("quantity")} AS units,
               {sql.number("unit_price")} AS price, {sql.number("discount")} AS rebate
        FROM present
    )
    SELECT *, CASE
        WHEN row_number() OVER (
            PARTITION BY scope, order_id, customer_id, product, category, region, order_date, units, price, rebate,
                if(units IS NULL, quantity, NULL), if(price IS NULL, unit_price, NULL),
                if(rebate IS NULL, discount, NULL)
            ORDER BY source_file, line_no) > 1 THEN 'duplicate'
        WHEN order_id IS NULL THEN 'order_id'
        WHEN customer_id IS NULL THEN 'customer_id'
        WHEN day IS NULL THEN 'order_date'
        WHEN {sql.truncate_to_integer("units")} IS NULL THEN 'quantity'
        WHEN price IS NULL THEN 'unit_price' END AS reason
    FROM parsed"""


def cleaning_sql(validated_sql: str) -> str:
    return f"""
    SELECT *, strftime(order_date, '%Y-%m') AS order_month, quantity * unit_price AS gross_revenue,
           quantity * unit_price * (1 - discount) AS net_revenue
    FROM (
        SELECT order_id, customer_id, {sql.strip_whitespace("product")} AS product, {sql.strip_whitespace("category")} AS category,
               coalesce(region, 'Nao Informado') AS region, day AS order_date, {sql.truncate_to_integer("units")} AS quantity,
               price AS unit_price, least(greatest(coalesce(rebate, 0), 0), 0.30) AS discount, source_file
        FROM ({validated_sql}) WHERE reason IS NULL
    )"""


JUDGED_SALES_SQL = validation_sql()
CLEAN_SALES_SQL = (
    f"SELECT * EXCLUDE (source_file) FROM ({cleaning_sql(JUDGED_SALES_SQL)})"
)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned sales to customers and order returns, and compute realized revenue."""
    return sales_enrichment.enrich_sales(
        load_cleaned(spark, data_dir), load_lookups(spark, data_dir)
    )


def enrichment_sql(cleaned_sql: str) -> str:
    return f"""
    SELECT *, net_revenue - returned_value AS realized_revenue,
           (net_revenue - returned_value) / nullif(quantity, 0) AS average_ticket
    FROM (
        SELECT s.*, c.customer_name, c.segment, c.city, coalesce(r.returned_qty, 0) AS returned_qty,
               coalesce(r.return_reason, 'Sem devolucao') AS return_reason,
               coalesce(r.returned_qty, 0) * s.unit_price * (1 - s.discount) AS returned_value
        FROM ({cleaned_sql}) s
        LEFT JOIN customer_records c ON c.customer_id = s.customer_id
        LEFT JOIN order_returns r ON r.order_id = s.order_id
    )"""


ENRICH_SALES_SQL = enrichment_sql(CLEAN_SALES_SQL)

SALES_TOTALS_SQL = f"""
SELECT count(*) AS row_count, coalesce(sum(realized_revenue), 0) AS total_revenue FROM ({ENRICH_SALES_SQL})
"""


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distinct orders, units and realized revenue by category and region, top regions first per category."""
    return sales_reports.sales_by_category(load_weighted(spark, data_dir))


def category_report_sql(enriched_sql: str) -> str:
    return f"""
    SELECT category, region, count(DISTINCT order_id) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
           sum(realized_revenue) AS total_revenue
    FROM ({enriched_sql}) WHERE category IS NOT NULL GROUP BY ALL"""


SALES_BY_CATEGORY_SQL = category_report_sql(ENRICH_SALES_SQL)


def sales_region_segment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export a zero-filled pivot of realized revenue by region and segment, and return it in long format."""
    return write_revenue_pivot(
        load_weighted(spark, data_dir), output or create_scratch_folder(spark, "grid")
    ).cells()


SALES_REGION_SEGMENT_SQL = f"""
WITH cells AS (
    SELECT region, segment, sum(realized_revenue) AS revenue
    FROM ({ENRICH_SALES_SQL}) WHERE segment IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT region, unnest((SELECT list(DISTINCT segment) FROM cells)) AS segment FROM cells GROUP BY region
)
SELECT region, segment, coalesce(revenue, 0) AS realized_revenue FROM pairs LEFT JOIN cells USING (region, segment)
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized revenue for each month with sales, sorted by month."""
    return sales_reports.monthly_revenue(load_weighted(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
SELECT order_month, sum(realized_revenue) AS realized_revenue FROM ({ENRICH_SALES_SQL}) GROUP BY ALL
"""


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, returned orders, units, revenue, and first and last order dates by customer."""
    return sales_reports.customer_revenue(load_weighted(spark, data_dir))


CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (returned_qty > 0) AS returned_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(realized_revenue) AS total_revenue, min(order_date) AS first_order, max(order_date) AS last_order
FROM ({ENRICH_SALES_SQL}) GROUP BY ALL
"""


def returns_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue lost to returns by category and return reason."""
    return sales_reports.returns_by_reason(load_weighted(spark, data_dir))


RETURNS_BY_REASON_SQL = f"""
SELECT *, returned_value / nullif(sum(net_revenue) OVER (PARTITION BY category), 0) AS returned_share
FROM (
    SELECT category, return_reason, count(DISTINCT order_id) AS total_orders, sum(net_revenue) AS net_revenue,
           sum(returned_value) AS returned_value
    FROM ({ENRICH_SALES_SQL}) WHERE category IS NOT NULL GROUP BY ALL
)
"""


def describe_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise `average_ticket` by customer segment, with exact quartiles."""
    return describe_groups(
        load_weighted(spark, data_dir),
        ["segment"],
        "average_ticket",
        occurrences=COPIES,
    )


DESCRIBE_BY_SEGMENT_SQL = f"""
SELECT segment, {sql.numeric_stats("average_ticket")} FROM ({ENRICH_SALES_SQL}) WHERE segment IS NOT NULL GROUP BY ALL
"""


def region_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily orders and revenue by region, with a seven-day rolling mean of revenue."""
    return sales_reports.region_daily_trend(load_weighted(spark, data_dir))


REGION_DAILY_TREND_SQL = f"""
WITH days AS (
    SELECT region, order_date, count(DISTINCT order_id) AS orders, sum(realized_revenue) AS revenue
    FROM ({ENRICH_SALES_SQL}) GROUP BY ALL
), calendar AS (
    SELECT region, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS order_date
    FROM days GROUP BY region
)
SELECT region, order_date, coalesce(orders, 0) AS total_orders, coalesce(revenue, 0) AS realized_revenue,
       {sql.trailing_mean("coalesce(revenue, 0)", 7, "PARTITION BY region ORDER BY order_date")} AS mean_7
FROM calendar LEFT JOIN days USING (region, order_date)
"""


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly units and revenue by category and region, with a two-month rolling mean of revenue."""
    return sales_reports.category_monthly_trend(load_weighted(spark, data_dir))


CATEGORY_MONTHLY_TREND_SQL = f"""
WITH months AS (
    SELECT category, region, date_trunc('month', order_date) AS month, sum(quantity)::BIGINT AS units,
           sum(realized_revenue) AS revenue
    FROM ({ENRICH_SALES_SQL}) WHERE category IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT category, region, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
    FROM months GROUP BY category, region
)
SELECT category, region, strftime(month, '%Y-%m') AS order_month, coalesce(units, 0) AS total_quantity,
       coalesce(revenue, 0) AS realized_revenue,
       {sql.trailing_mean("coalesce(revenue, 0)", 2, "PARTITION BY category, region ORDER BY month")} AS mean_2
FROM calendar LEFT JOIN months USING (category, region, month)
"""


def upsert_sales_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Upsert the archived sales into the stored totals tables one batch at a time, and return the totals."""
    raw_df = load_table(spark, data_dir, "sales_raw")
    lookups = load_lookups(spark, data_dir)
    store = sales_merge.TotalsStore(
        spark, output or create_scratch_folder(spark, "totals")
    )
    for batch_df in sales_merge.split_at_files(
        raw_df, sales_merge.get_delivery_boundaries(raw_df, deliveries)
    ):
        store.merge(batch_df, lookups)
    return store.totals.read()


UPSERT_SALES_TOTALS_SQL = f"""
WITH enriched AS ({ENRICH_SALES_SQL})
SELECT 'category_region' AS report, category AS key_1, region AS key_2, count(DISTINCT order_id) AS total_orders,
       sum(quantity)::BIGINT AS total_quantity, sum(realized_revenue) AS total_revenue
FROM enriched WHERE category IS NOT NULL GROUP BY category, region
UNION ALL
SELECT 'region_segment', region, segment, NULL, NULL, sum(realized_revenue)
FROM enriched WHERE segment IS NOT NULL GROUP BY region, segment
UNION ALL
SELECT 'month', order_month, '', NULL, NULL, sum(realized_revenue) FROM enriched GROUP BY order_month
"""


def refresh_sales_months(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store enriched sales from all but the latest file, merge that file, and report the rows added per month."""
    raw_df = load_table(spark, data_dir, "sales_raw")
    lookups = load_lookups(spark, data_dir)
    (latest_file,) = raw_df.agg(F.max("source_file")).first()
    history_df, latest_df = sales_merge.split_at_files(raw_df, [latest_file or ""])
    store = sales_merge.EnrichedStore(
        spark,
        join_path(
            output or create_scratch_folder(spark, "refresh"), "enriched_by_month"
        ),
    )
    store.merge(history_df, lookups)
    return store.months(store.merge(latest_df, lookups))


REFRESH_SALES_MONTHS_SQL = f"""
WITH earlier_files AS (
    SELECT * FROM sales_raw WHERE source_file < (SELECT max(source_file) FROM sales_raw)
), earlier AS (
    WITH sales_raw AS (SELECT * FROM earlier_files)
    SELECT order_month, count(*) AS earlier_rows FROM ({ENRICH_SALES_SQL}) GROUP BY ALL
), merged AS (
    SELECT order_month, count(*) AS row_count, sum(realized_revenue) AS realized_revenue
    FROM ({ENRICH_SALES_SQL}) GROUP BY ALL
)
SELECT order_month, row_count, row_count - coalesce(earlier_rows, 0) AS added_rows, realized_revenue
FROM merged LEFT JOIN earlier USING (order_month)
"""


def apply_late_returns(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Store sales before returns, apply late-arriving returns in batches, and report the restatements per month."""
    lookups = load_lookups(spark, data_dir)
    store = RestatedSales(spark, output or create_scratch_folder(spark, "restated"))
    store.load(load_cleaned(spark, data_dir), lookups.customers)
    for batch_id in range(deliveries):
        store.apply(
            lookups.returns.filter(
                F.pmod(F.hash("order_id"), F.lit(deliveries)) == batch_id
            )
        )
    store.publish()
    return store.months()


APPLY_LATE_RETURNS_SQL = f"""
SELECT order_month, count(*) AS row_count,
       count(*) FILTER (order_id IN (SELECT order_id FROM order_returns)) AS restated_rows,
       sum(net_revenue) AS revenue_before, sum(realized_revenue) AS revenue_after
FROM ({ENRICH_SALES_SQL}) GROUP BY order_month
"""
