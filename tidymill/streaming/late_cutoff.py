"""Count sales in an unbounded stream, keeping state bounded by dropping very late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions import month_key, total
from tidymill.functions.dates import MIN_YEAR
from tidymill.operators import aggregate, concat, group_sum
from tidymill.plans.sales_cleaning import SALE_KEY, valid_sales
from tidymill.plans.sales_outputs import Output
from tidymill.sources.literals import schema_of
from tidymill.sources.versions import RunningTotals
from tidymill.streaming.job import StreamJob
from tidymill.streaming.sightings import first_sightings
from tidymill.tables import INTEGER, TIME

LATE_ROWS = Output("late_rows", schema_of(late_rows=INTEGER))


class TimelySalesCounts(StreamJob):
    """Counts distinct sales per month, dropping late rows.

    A row is late if it is dated `cutoff_days` or more before the latest date in earlier batches. Sales that old are
    evicted, so the state holds only the last `cutoff_days` days. No sale is counted twice.
    """

    outputs = (LATE_ROWS,)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        cutoff_days: int = 35,
        *,
        resume: bool = False,
    ) -> None:
        super().__init__(spark, output, resume=resume)
        self.cutoff_days = cutoff_days
        counts_schema = schema_of(row_count=INTEGER, late_rows=INTEGER)
        self.days = RunningTotals(
            spark, self.state_path("days"), schema_of(order_date=TIME), counts_schema
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Union the dates of deduplicated sales with the dates of all valid rows.

        The watermark drops late rows silently, so the second branch is needed to count them.
        """
        # The watermark starts at the Unix epoch, so shift dates to keep pre-1970 sales from being late immediately.
        days = F.datediff(
            F.col("order_date").cast("date"),
            F.make_date(F.lit(MIN_YEAR - 1), F.lit(1), F.lit(1)),
        )
        sales_df = valid_sales(stream_df)
        recent_df = sales_df.withColumn(
            "event_time", F.timestamp_seconds(days.cast("bigint") * 86_400)
        ).withWatermark("event_time", f"{self.cutoff_days} days")
        deduped_df = first_sightings(recent_df, ["event_time", *SALE_KEY])
        return concat(
            {
                "new sale": deduped_df.select("order_date"),
                "row": sales_df.select("order_date"),
            },
            "kind",
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        epoch_day = F.unix_date(F.col("order_date").cast("date"))
        (max_epoch_day,) = self.days.read(before=batch_id).agg(F.max(epoch_day)).first()
        is_late = (
            F.lit(False)
            if max_epoch_day is None
            else epoch_day <= max_epoch_day - self.cutoff_days
        )
        is_sale = F.col("kind") == "new sale"
        counts_df = aggregate(
            batch_df,
            ["order_date"],
            row_count=F.count_if(is_sale & ~is_late),
            late_rows=F.count_if(~is_sale & is_late),
        )
        self.days.add(counts_df, batch_id)

    def publish(self) -> None:
        LATE_ROWS.write(self.late_rows(), self.output)

    def late_rows(self) -> DataFrame:
        """Return a single row with the number of valid rows dropped as late so far."""
        return aggregate(self.days.read(), [], late_rows=total("late_rows"))

    def result(self) -> DataFrame:
        daily_df = (
            self.days.read()
            .filter(F.col("row_count") > 0)
            .withColumn("order_month", month_key("order_date"))
        )
        return group_sum(daily_df, ["order_month"], {"row_count": "row_count"})
