"""Incrementally merge batches of raw sales with integer IDs into stored tables, without a streaming query.

Each merge writes a new immutable version. The version is committed when its last write finishes, so an interrupted
merge is invisible to readers and safe to retry. Only one merge may run on a store at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.functions import month_key, total
from tidymill.operators import aggregate, concat
from tidymill.plans.sales_cleaning import (
    SALE_KEY,
    repair_and_derive_fields,
    category_order_key,
    parse_sales,
    valid_sales,
)
from tidymill.plans.sales_enrichment import (
    ENRICHED_SALES,
    Lookups,
    weighted_sales,
    with_amounts,
    join_lookups,
)
from tidymill.plans.sales_totals import ReportTotals
from tidymill.session import run_concurrently
from tidymill.sources.literals import schema_of
from tidymill.sources.versions import VERSION, VersionStore
from tidymill.storage import checkpointed, join_path
from tidymill.tables import FLOAT, INTEGER, TEXT, TIME

_SALE_KEY = schema_of(
    order_id=INTEGER,
    customer_id=INTEGER,
    product=TEXT,
    category=TEXT,
    region=TEXT,
    order_date=TIME,
    quantity=FLOAT,
    unit_price=FLOAT,
    discount=FLOAT,
    unreadable_discount=TEXT,
)
_ORDER_KEY = schema_of(category=TEXT, region=TEXT, order_id=INTEGER)


class TotalsStore:
    """Store for the three totals tables and the keys of the sales and orders already counted in them."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType([*_SALE_KEY, *schema_of(order_month=TEXT)])
        self.sales = VersionStore(
            spark,
            join_path(folder, "counted_sales"),
            schema,
            partition_by=["order_month"],
        )
        self.orders = VersionStore(
            spark, join_path(folder, "counted_orders"), _ORDER_KEY
        )
        self.totals = ReportTotals(spark, join_path(folder, "totals"))

    def merge(self, batch: DataFrame, lookups: Lookups) -> int | None:
        """Merge the batch's new sales. Return the new version, or `None` if there was nothing to add."""
        version = self.totals.upcoming_version()
        sales = _filter_new_sales(batch, self.sales.read_all(before=version))
        if sales.isEmpty():
            return None
        _, new_orders = run_concurrently(
            sales.sparkSession,
            lambda: self.sales.write(sales, version),
            lambda: self._store_new_orders(sales, version),
        )
        self.totals.add(
            weighted_sales(repair_and_derive_fields(sales), lookups),
            new_orders,
            version,
        )
        return version

    def _store_new_orders(self, sales: DataFrame, version: int) -> DataFrame:
        """Write new order keys. IDs mostly increase over time, so a range filter skips most stored Parquet data."""
        min_id, max_id = sales.agg(F.min("order_id"), F.max("order_id")).first()
        existing = self.orders.read_all(before=version).filter(
            F.col("order_id").between(min_id, max_id)
        )
        orders = sales.select(category_order_key().alias("order")).select("order.*")
        return self.orders.write(_new_keys(orders, existing, _ORDER_KEY.names), version)


class EnrichedStore:
    """Append-only store of enriched sales, partitioned by month. A merge writes only to partitions with new rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = StructType([*ENRICHED_SALES, *schema_of(sale_key=_SALE_KEY)])
        self.versions = VersionStore(
            spark, folder, schema, partition_by=["order_month"]
        )

    def merge(self, batch: DataFrame, lookups: Lookups) -> int | None:
        """Merge the batch's new sales. Return the new version, or `None` if there was nothing to add."""
        version = self.versions.upcoming()
        sales = _filter_new_sales(
            batch,
            self.versions.read_all(before=version).select("sale_key.*", "order_month"),
        )
        if sales.isEmpty():
            return None
        detailed = join_lookups(sales, lookups).withColumn(
            "order_month", month_key("order_date")
        )
        self.versions.write(detailed, version, _enriched_with_key)
        return version

    def read(self) -> DataFrame:
        return self.versions.read_all().select(*ENRICHED_SALES.names)

    def months(self, version: int | None) -> DataFrame:
        """Return the row count, number of rows added by `version` and realized revenue for each stored month."""
        return aggregate(
            self.versions.read_all(),
            ["order_month"],
            row_count=F.count("*"),
            added_rows=F.count_if(F.col(VERSION).eqNullSafe(version)),
            realized_revenue=total("realized_revenue"),
        )


def get_delivery_boundaries(raw: DataFrame, num_batches: int) -> list[str]:
    """Divide archived sales files into `num_batches` ranges and return the starting file of all but the first."""
    files = (
        raw.select("source_file")
        .distinct()
        .repartitionByRange(num_batches, "source_file")
    )
    boundaries = sorted(
        name
        for _, name in files.groupBy(F.spark_partition_id())
        .agg(F.min("source_file"))
        .collect()
    )[1:]
    return [""] * (num_batches - 1 - len(boundaries)) + boundaries


def split_at_files(raw: DataFrame, boundaries: list[str]) -> list[DataFrame]:
    """Split archived sales before each file name in the ascending `boundaries`. Every row is in exactly one batch."""
    batches = []
    for name in boundaries:
        batches.append(raw.filter(F.col("source_file") < name))
        raw = raw.filter(F.col("source_file") >= name)
    return [*batches, raw]


def _enriched_with_key(detailed: DataFrame) -> DataFrame:
    """Repair joined sales and add amounts and `sale_key`. Runs last to avoid shuffling the fields again in the key."""
    extra_columns = [name for name in detailed.columns if name not in SALE_KEY]
    return with_amounts(
        repair_and_derive_fields(
            detailed, carry=[*extra_columns, F.struct(*SALE_KEY).alias("sale_key")]
        )
    )


def _filter_new_sales(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the batch's valid, distinct sales that are not in `existing`.

    Duplicates share an order date, so only the partitions for the batch's months are read. The number of months is
    bounded by the calendar, so they are safe to collect.
    """
    months = [
        month
        for (month,) in parse_sales(batch)
        .select(month_key("order_date"))
        .distinct()
        .collect()
        if month
    ]
    sales = _new_keys(
        valid_sales(batch), existing.filter(F.col("order_month").isin(months)), SALE_KEY
    )
    return checkpointed(sales).withColumn("order_month", month_key("order_date"))


def _new_keys(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct `keys` in `incoming` but not in `existing`, using one shuffle. Nulls compare equal."""
    combined = concat(
        [incoming.select(*keys), existing.select(*keys, F.lit(True).alias("known"))]
    )
    return (
        combined.groupBy(*keys)
        .agg(F.max("known").alias("known"))
        .filter(F.isnull("known"))
        .drop("known")
    )
