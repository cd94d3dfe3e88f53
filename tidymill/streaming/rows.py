"""Streaming jobs with append-only CSV output. Appended rows are never updated, deleted or duplicated."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidymill.plans.sales_enrichment import Lookups, enrich_sales
from tidymill.plans.sales_outputs import CLEANED, ENRICHED, Output
from tidymill.streaming.job import StreamJob
from tidymill.streaming.sightings import clean_sales_stream


class CsvAppender(StreamJob):
    """Appends every row of a stream to `table`."""

    def __init__(
        self, spark: SparkSession, output: str, table: Output, *, resume: bool = False
    ) -> None:
        super().__init__(spark, output, resume=resume)
        self.table = table
        self.outputs = (table,)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self.table.schema.names)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, self.output, batch_id)

    def result(self) -> DataFrame:
        return self.table.read(self.spark, self.output)


class CleanedSalesAppender(CsvAppender):
    """Cleans raw sales as they arrive and appends them to `cleaned_sales`."""

    def __init__(
        self, spark: SparkSession, output: str, *, resume: bool = False
    ) -> None:
        super().__init__(spark, output, CLEANED, resume=resume)

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return clean_sales_stream(stream_df)


class EnrichedSalesAppender(CsvAppender):
    """Cleans and enriches raw sales as they arrive and appends them to `enriched_sales`."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        lookups: Lookups,
        *,
        resume: bool = False,
    ) -> None:
        super().__init__(spark, output, ENRICHED, resume=resume)
        self.lookups = lookups

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return clean_sales_stream(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Enrich the batch and append it to the output.

        Enrichment reads the batch several times, so it is cached first to run the stateful operators only once.
        """
        try:
            batch_df.persist().count()
            super().commit(enrich_sales(batch_df, self._screened_lookups), batch_id)
        finally:
            batch_df.unpersist()

    @cached_property
    def _screened_lookups(self) -> Lookups:
        return self.lookups.screened()
