"""Streaming jobs that each maintain a running aggregate over enriched sales. Late rows are always included."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.operators import concat, fill_nulls, with_running_totals
from tidymill.plans.sales_cleaning import (
    SALE_KEY,
    repair_and_derive_fields,
    valid_sales,
)
from tidymill.plans.sales_enrichment import COPIES, Lookups, weighted_sales
from tidymill.plans.sales_outputs import REVENUE_PIVOT, write_revenue_pivot
from tidymill.plans.sales_reports import RevenuePivot
from tidymill.sources.literals import schema_of
from tidymill.sources.versions import RunningTotals
from tidymill.storage import materialize_as_parquet, workspace
from tidymill.streaming.job import StreamJob
from tidymill.streaming.sightings import clean_sales_stream, first_sightings
from tidymill.tables import FLOAT, INTEGER, TEXT


class SalesTotalsJob(StreamJob):
    """Maintains `sums` grouped by `keys`. Both refer to weighted sales columns or measures added by `measured`."""

    keys: StructType
    sums: StructType

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lookups: Lookups,
        *,
        resume: bool = False,
    ) -> None:
        super().__init__(spark, output, resume=resume)
        self.lookups = lookups
        self.totals = RunningTotals(
            spark, self.state_path("totals"), self.keys, self.sums
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return clean_sales_stream(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize first: if a lookup cannot match, Spark would skip the batch and its state would not be committed.
        with workspace(self.spark, "batch") as work_dir:
            self.totals.add(
                self.additions(materialize_as_parquet(batch_df, work_dir)), batch_id
            )

    def additions(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows that a materialized batch adds to the totals."""
        return self.measured(batch_df)

    def result(self) -> DataFrame:
        return self.totals.read()

    def measured(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the grouping keys and measures that each cleaned sale contributes to the totals."""
        measures = {
            "added_rows": F.col(COPIES),
            "total_quantity": F.col("quantity"),
            "total_revenue": F.col("realized_revenue"),
        }
        weighted_df = weighted_sales(cleaned_df, self._prepared_lookups)
        return weighted_df.withColumns(measures).select(
            *self.keys.names, *self.sums.names
        )

    @cached_property
    def _prepared_lookups(self) -> Lookups:
        return self.lookups.prepared()


class CategoryTotals(SalesTotalsJob):
    """Aggregates units and realized revenue by category and region."""

    keys = schema_of(category=TEXT, region=TEXT)
    sums = schema_of(total_quantity=INTEGER, total_revenue=FLOAT)


class MonthlyTotals(SalesTotalsJob):
    """Aggregates realized revenue by calendar month. Late data can update any month."""

    keys = schema_of(order_month=TEXT)
    sums = schema_of(realized_revenue=FLOAT)


class RegionSegmentTotals(SalesTotalsJob):
    """Aggregates realized revenue by region and segment, in long format because any batch may add a new segment."""

    keys = schema_of(region=TEXT, segment=TEXT)
    sums = schema_of(realized_revenue=FLOAT)
    outputs = (REVENUE_PIVOT,)

    def publish(self) -> None:
        write_revenue_pivot(self.totals.read(), self.output)

    def result(self) -> DataFrame:
        return RevenuePivot(self.totals.read()).cells()


class FileLog(SalesTotalsJob):
    """Tracks the rows added by each `source_file`, and the cumulative row count and revenue after it.

    Files must arrive in file name order. A duplicate sale is attributed to the first file that contains it.
    """

    keys = schema_of(source_file=TEXT)
    sums = schema_of(added_rows=INTEGER, realized_revenue=FLOAT)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Union deduplicated sales with rows containing only a file name.

        The file name rows bypass the stateful operator, which sorts by plain columns.
        """
        sales_df = first_sightings(
            valid_sales(stream_df, ["source_file"]),
            SALE_KEY,
            source_file=F.min("source_file"),
        )
        return concat([sales_df, stream_df.select("source_file")])

    def additions(self, batch_df: DataFrame) -> DataFrame:
        cleaned_df = repair_and_derive_fields(
            batch_df.filter(F.col("order_id").isNotNull()), carry=["source_file"]
        )
        return concat([self.measured(cleaned_df), batch_df.select("source_file")])

    def result(self) -> DataFrame:
        file_totals_df = fill_nulls(self.totals.read(), {"added_rows": 0})
        running_total_cols = {
            "row_count": "added_rows",
            "total_revenue": "realized_revenue",
        }
        return with_running_totals(
            file_totals_df, ["source_file"], running_total_cols
        ).drop("realized_revenue")
