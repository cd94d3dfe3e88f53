"""Reports over enriched or weighted sales. Each report excludes rows with a null grouping key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions import descending, month_key, ratio, total
from tidymill.functions.columns import string_array_literal
from tidymill.operators import (
    DAILY,
    MONTH_END,
    aggregate,
    concat,
    group_sum,
    merge,
    resample,
    sort_rows,
)
from tidymill.operators.timeseries import trailing_mean
from tidymill.plans.sales_enrichment import row_weight
from tidymill.storage import checkpointed

CATEGORY_KEYS = ("category", "region")


def sales_totals(enriched: DataFrame) -> DataFrame:
    """Return a single row with `row_count` and `total_revenue`."""
    return aggregate(
        enriched,
        [],
        row_count=total(row_weight(enriched)),
        total_revenue=total("realized_revenue"),
    )


def sales_by_category(enriched: DataFrame) -> DataFrame:
    """Aggregate distinct orders, units and realized revenue by category and region.

    Regions are sorted by descending revenue within each category.
    """
    report = aggregate(
        enriched,
        CATEGORY_KEYS,
        total_orders=F.count_distinct("order_id"),
        total_quantity=total("quantity"),
        total_revenue=total("realized_revenue"),
    )
    return sort_category_report(report)


def sort_category_report(category_report: DataFrame) -> DataFrame:
    return sort_rows(
        category_report, ["category", descending("total_revenue"), "region"]
    )


class RevenuePivot:
    """Pivot of realized revenue by region and segment, with 0 for pairs without sales. Accepts sales or subtotals.

    Data stays in long format to support any number of segments. Only segment names are collected, for the header.
    """

    def __init__(self, revenue: DataFrame) -> None:
        self._sums = checkpointed(
            group_sum(
                revenue, ["region", "segment"], {"realized_revenue": "realized_revenue"}
            )
        )
        self.segments = sorted(
            segment for (segment,) in self._sums.select("segment").distinct().collect()
        )

    def cells(self) -> DataFrame:
        """Return one row for every combination of region and segment."""
        pairs = (
            self._sums.select("region")
            .distinct()
            .withColumn("segment", F.explode(string_array_literal(self.segments)))
        )
        return group_sum(
            concat([self._sums, pairs]),
            ["region", "segment"],
            {"realized_revenue": "realized_revenue"},
        )

    def rows(self) -> DataFrame:
        """Return one row per region in sorted order, with a `revenues` array aligned to `segments`."""
        revenues = F.sort_array(
            F.collect_list(F.struct("segment", "realized_revenue"))
        )["realized_revenue"]
        return sort_rows(
            aggregate(self.cells(), ["region"], revenues=revenues), ["region"]
        )


def monthly_revenue(revenue: DataFrame) -> DataFrame:
    """Sum realized revenue for each month with sales, sorted by month. Accepts sales or subtotals."""
    return sort_rows(
        group_sum(revenue, ["order_month"], {"realized_revenue": "realized_revenue"}),
        ["order_month"],
    )


def monthly_orders(enriched: DataFrame) -> DataFrame:
    """Return the row count, distinct order count and realized revenue for each month with sales."""
    return aggregate(
        enriched,
        ["order_month"],
        row_count=total(row_weight(enriched)),
        total_orders=F.count_distinct("order_id"),
        realized_revenue=total("realized_revenue"),
    )


def customer_revenue(enriched: DataFrame) -> DataFrame:
    """Aggregate orders, returned orders, units, revenue, and first and last order dates by customer.

    Pre-aggregating by order spreads high-volume customers across tasks and avoids a distinct count.
    """
    orders = aggregate(
        enriched,
        ["customer_id", "order_id"],
        returned=F.max("returned_qty") > 0,
        quantity=F.sum("quantity"),
        revenue=F.sum("realized_revenue"),
        first_date=F.min("order_date"),
        last_date=F.max("order_date"),
    )
    return aggregate(
        orders,
        ["customer_id"],
        total_orders=F.count("*"),
        returned_orders=F.count_if("returned"),
        total_quantity=F.sum("quantity"),
        total_revenue=F.sum("revenue"),
        first_order=F.min("first_date"),
        last_order=F.max("last_date"),
    )


def returns_by_reason(enriched: DataFrame) -> DataFrame:
    """Aggregate returned value by category and return reason, including its share of the category's net revenue."""
    by_reason = checkpointed(
        aggregate(
            enriched,
            ["category", "return_reason"],
            total_orders=F.count_distinct("order_id"),
            net_revenue=total("net_revenue"),
            returned_value=total("returned_value"),
        )
    )
    by_category = group_sum(
        by_reason, ["category"], {"category_revenue": "net_revenue"}
    )
    share = ratio("returned_value", "category_revenue")
    return (
        merge(by_reason, by_category, ["category"])
        .withColumn("returned_share", share)
        .drop("category_revenue")
    )


def region_daily_trend(enriched: DataFrame) -> DataFrame:
    """Return zero-filled daily orders and revenue by region, with a 7-day moving average of revenue."""
    metrics = {
        "total_orders": F.count_distinct("order_id"),
        "realized_revenue": F.sum("realized_revenue"),
    }
    daily = resample(
        enriched, "order_date", DAILY, metrics, ["region"], zero_filled=list(metrics)
    )
    window = Window.partitionBy("region").orderBy("order_date")
    return daily.withColumn("mean_7", trailing_mean("realized_revenue", 7, window))


def category_monthly_trend(enriched: DataFrame) -> DataFrame:
    """Return zero-filled monthly units and revenue by category and region, with a 2-month moving average of revenue."""
    metrics = {
        "total_quantity": F.sum("quantity"),
        "realized_revenue": F.sum("realized_revenue"),
    }
    monthly = resample(
        enriched,
        "order_date",
        MONTH_END,
        metrics,
        CATEGORY_KEYS,
        zero_filled=list(metrics),
    )
    window = Window.partitionBy(*CATEGORY_KEYS).orderBy("order_date")
    return monthly.select(
        *CATEGORY_KEYS,
        month_key("order_date").alias("order_month"),
        *metrics,
        trailing_mean("realized_revenue", 2, window).alias("mean_2"),
    )
