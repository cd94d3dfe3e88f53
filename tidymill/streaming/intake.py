"""Exactly-once ingestion of incoming CSV files with any column layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.functions.columns import as_columns
from tidymill.plans.sales_outputs import QUARANTINED_SALES
from tidymill.sources import accepted, rejected, scan_csv
from tidymill.sources.csv_files import RECORD_NO, scan_schema
from tidymill.sources.files import FILE_NAME
from tidymill.sources.versions import VERSION, VersionStore
from tidymill.streaming.job import StreamJob
from tidymill.streaming.sources import get_batch_paths


class UploadIntake(StreamJob):
    """Appends the files of a `stream_file_paths` stream to a versioned table, parsing each with its own header.

    Overlong records go to `quarantine/sales`. A micro-batch contains only paths, up to the stream's per-batch limit.
    """

    outputs = (QUARANTINED_SALES,)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType,
        *,
        resume: bool = False,
    ) -> None:
        super().__init__(spark, output, resume=resume)
        self.schema = schema
        file_field, rejected_field = QUARANTINED_SALES.schema
        self.records = VersionStore(
            spark,
            self.state_path("records"),
            StructType([file_field, *schema, rejected_field]),
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("path")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        paths = get_batch_paths(batch_df)
        if not paths:
            return
        scan_df = self.records.write(
            scan_csv(batch_df.sparkSession, paths, self.schema), batch_id
        )
        QUARANTINED_SALES.append(rejected(scan_df), self.output, batch_id)

    def result(self) -> DataFrame:
        return accepted(self.records.read_all()).drop(VERSION)


class RecordIntake(StreamJob):
    """Appends `feed_csv` batches to a versioned table, tracking each record's position in its file and its `batch_no`.

    If set, the feed's `max_rows` limits the batch size, and a job that stops mid-file resumes where it left off.
    """

    outputs = (QUARANTINED_SALES,)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        schema: StructType,
        *,
        resume: bool = False,
    ) -> None:
        super().__init__(spark, output, resume=resume)
        self.schema = schema
        self.records = VersionStore(
            spark, self.state_path("records"), scan_schema(schema)
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not (
            rejected_df := rejected(self.records.write(batch_df, batch_id))
        ).isEmpty():
            QUARANTINED_SALES.append(rejected_df, self.output, batch_id)

    def result(self) -> DataFrame:
        lineage_cols = FILE_NAME, RECORD_NO, F.col(VERSION).alias("batch_no")
        return accepted(self.records.read_all()).select(
            *lineage_cols, *as_columns(self.schema.names)
        )
