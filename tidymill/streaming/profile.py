"""Profile an initial sample of a sales stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.operators import describe_tables, head
from tidymill.plans.inspection import (
    PREVIEW_ROWS,
    SALES_TABLE,
    inspect_sample,
    sale_fields,
)
from tidymill.plans.sales_enrichment import Lookups
from tidymill.sources.versions import VersionStore
from tidymill.storage import checkpointed
from tidymill.streaming.job import StreamJob
from tidymill.tables import ARRIVAL_ORDER, SALES


class FirstSalesProfile(StreamJob):
    """Profiles the first few rows of the first `source_file` and writes the summary as soon as they arrive."""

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
        self.samples = VersionStore(spark, self.state_path("sample"), SALES)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.samples.latest(before=batch_id) is not None:
            return
        preview_df = checkpointed(head(batch_df, ARRIVAL_ORDER, PREVIEW_ROWS))
        if first_row := preview_df.first():
            sample_df = sale_fields(
                preview_df.filter(F.col("source_file") == first_row["source_file"])
            )
            inspect_sample(
                self.samples.write(sample_df, batch_id), self.lookups, self.output
            )

    def publish(self) -> None:
        if self.samples.latest() is None:
            inspect_sample(self.samples.read(None), self.lookups, self.output)

    def result(self) -> DataFrame:
        return describe_tables(
            {SALES_TABLE: self.samples.read(self.samples.latest())}
        ).drop("table_name")
