"""Restatement of stored sales for late-arriving returns, without reprocessing the raw sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tidymill.functions import month_key, total
from tidymill.operators import aggregate
from tidymill.plans.sales_batch import publish_reports
from tidymill.plans.sales_enrichment import (
    ENRICHED_SALES,
    NO_RETURN,
    Lookups,
    with_amounts,
    join_lookups,
    with_realized_revenue,
)
from tidymill.sources.literals import empty_table, schema_of
from tidymill.sources.versions import VERSION, VersionStore
from tidymill.storage import join_path, materialize_as_parquet, workspace
from tidymill.tables import RETURNS


class RestatedSales:
    """Enriched sales partitioned by month. The first version is a full snapshot; later ones hold only restated orders.

    A version becomes visible only once fully written, so an interrupted batch can safely be retried.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        schema = StructType([*ENRICHED_SALES, *schema_of(restated=BooleanType())])
        self.versions = VersionStore(
            spark,
            join_path(output, "restated_sales"),
            schema,
            partition_by=["order_month"],
        )

    def load(self, cleaned: DataFrame, customers: DataFrame) -> None:
        """Write the initial sales snapshot, with no returns applied."""
        if self.versions.latest() is not None:
            raise FileExistsError(f"{self.versions.folder} already holds sales")
        enriched = join_lookups(
            cleaned, Lookups(customers, empty_table(self.spark, RETURNS))
        )
        snapshot = enriched.withColumns(
            {"order_month": month_key("order_date"), "restated": F.lit(False)}
        )
        self.versions.write(snapshot, 0, with_amounts)

    def apply(self, returns: DataFrame) -> int | None:
        """Write the orders changed by `returns` (one row per order) as a new version. Return that version, if any."""
        incoming = returns.select("order_id", F.struct(*NO_RETURN).alias("late"))
        is_changed = ~F.col("restated") | (F.col("late") != F.struct(*NO_RETURN))
        updates = {
            name: F.coalesce(F.col("late")[name], name) for name in NO_RETURN
        } | {"restated": F.lit(True)}
        with workspace(self.spark, "returns") as tmp:
            # Materialize first, or Spark would shuffle all sales to find the superseded rows.
            matched = materialize_as_parquet(
                self.versions.read_all().join(incoming, "order_id").filter(is_changed),
                tmp,
            )
            changed = materialize_as_parquet(
                self._without_replaced(matched).withColumns(updates).drop("late"), tmp
            )
            if changed.isEmpty():
                return None
            version = self.versions.upcoming()
            self.versions.write(changed, version, with_realized_revenue)
        return version

    def read(self) -> DataFrame:
        return self._current().select(*ENRICHED_SALES.names)

    def publish(self) -> None:
        """Refresh the category, region-by-segment and monthly reports."""
        publish_reports(self.read(), self.output)

    def months(self) -> DataFrame:
        """Return each month's row count, restated row count, and realized revenue before and after restatement."""
        revenue = total("realized_revenue")
        keys = ["order_month"]
        before = aggregate(self.versions.read(0), keys, revenue_before=revenue)
        after = aggregate(
            self._current(),
            keys,
            row_count=F.count("*"),
            restated_rows=F.count_if("restated"),
            revenue_after=revenue,
        )
        return after.join(before, keys).select(
            *keys, "row_count", "restated_rows", "revenue_before", "revenue_after"
        )

    def _current(self) -> DataFrame:
        return self._without_replaced(self.versions.read_all())

    def _without_replaced(self, df: DataFrame) -> DataFrame:
        """Drop the rows superseded by a later version of the same order and month."""
        restatements = (
            self.versions.read_all()
            .filter(F.col(VERSION) > 0)
            .groupBy(
                F.col("order_id").alias("restated_order"),
                F.col(VERSION).alias("restated_in"),
            )
            .agg(F.collect_set("order_month").alias("restated_months"))
        )
        is_superseded = [
            F.col("order_id") == F.col("restated_order"),
            F.col(VERSION) < F.col("restated_in"),
            F.array_contains("restated_months", F.col("order_month")),
        ]
        return df.join(restatements, is_superseded, "anti").drop(VERSION)
