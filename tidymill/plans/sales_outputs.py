"""Output tables shared by the batch and streaming sales jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.functions.dates import ISO_DATE
from tidymill.plans.sales_cleaning import CLEANED_SALES
from tidymill.plans.sales_enrichment import ENRICHED_SALES
from tidymill.plans.sales_reports import RevenuePivot
from tidymill.session import run_concurrently
from tidymill.sources.exports import (
    SUCCESS_MARKER,
    read_csv_export,
    write_csv,
    write_csv_matrix,
)
from tidymill.sources.literals import empty_table, schema_of
from tidymill.storage import join_path, exists, list_names, make_folder
from tidymill.tables import FLOAT, INTEGER, TEXT, TIME

RUNS_FOLDER = "_runs"

_DIALECT = {"keep_empty_text": True, "time_format": f"{ISO_DATE}[ HH:mm:ss]"}


@dataclass(frozen=True)
class Output:
    """A named CSV export in an output folder. Empty strings remain distinct from nulls."""

    name: str
    schema: StructType

    def write(self, df: DataFrame, output: str) -> None:
        write_csv(_format_timestamps(df), join_path(output, self.name), **_DIALECT)

    def append(self, df: DataFrame, output: str, batch_id: int) -> None:
        """Write a batch to its own folder. A replayed batch overwrites that folder, so appends are idempotent."""
        write_csv(
            _format_timestamps(df),
            join_path(output, self.name, f"batch={batch_id}"),
            **_DIALECT,
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return read_csv_export(
            spark, join_path(output, self.name), self.schema, **_DIALECT
        )

    def is_written(self, spark: SparkSession, output: str) -> bool:
        return exists(spark, join_path(output, self.name, SUCCESS_MARKER))


CLEANED = Output("cleaned_sales", CLEANED_SALES)
ENRICHED = Output("enriched_sales", ENRICHED_SALES)
BY_CATEGORY = Output(
    "sales_by_category",
    schema_of(
        category=TEXT,
        region=TEXT,
        total_orders=INTEGER,
        total_quantity=INTEGER,
        total_revenue=FLOAT,
    ),
)
# The pivot table has an additional column for each segment in the data.
REVENUE_PIVOT = Output("sales_pivot_region_segment", schema_of(region=TEXT))
MONTHLY = Output("monthly_revenue", schema_of(order_month=TEXT, realized_revenue=FLOAT))
QUARANTINED_SALES = Output("quarantine/sales", schema_of(file_name=TEXT, rejected=TEXT))
ALL_OUTPUTS = (
    CLEANED,
    ENRICHED,
    BY_CATEGORY,
    REVENUE_PIVOT,
    MONTHLY,
    QUARANTINED_SALES,
)
DATE_FORMATS = Output(
    "date_forms", schema_of(file_name=TEXT, date_format=TEXT, unread_dates=INTEGER)
)


@dataclass(frozen=True)
class RunSummary:
    """A run's enriched row count, total realized revenue and output path."""

    row_count: int
    total_revenue: float
    output: str


def write_revenue_pivot(revenue: DataFrame, output: str) -> RevenuePivot:
    """Export `REVENUE_PIVOT` from sales or subtotals, with regions and segments sorted."""
    pivot = RevenuePivot(revenue)
    write_csv_matrix(
        pivot.rows(),
        [*REVENUE_PIVOT.schema.names, *pivot.segments],
        join_path(output, REVENUE_PIVOT.name),
    )
    return pivot


def reset_outputs(spark: SparkSession, tables: tuple[Output, ...], output: str) -> None:
    """Overwrite each of `tables` with a header-only export."""
    run_concurrently(
        spark,
        *[
            partial(table.write, empty_table(spark, table.schema), output)
            for table in tables
        ],
    )


def stream_run_folder(spark: SparkSession, output: str, resume: bool) -> str:
    """Return a streaming run's state folder: the latest one if `resume` is set, otherwise the next in sequence."""
    runs_dir = join_path(output, RUNS_FOLDER)
    latest_run_id = max(
        (int(name) for name in list_names(spark, runs_dir) if name.isdigit()), default=0
    )
    return join_path(
        runs_dir, f"{max(latest_run_id, 1) if resume else latest_run_id + 1:06d}"
    )


def invalidate_stream_runs(spark: SparkSession, output: str) -> None:
    """Make the next streaming run start from scratch. Resuming would append to outputs overwritten by another job."""
    if exists(spark, join_path(output, RUNS_FOLDER)):
        make_folder(spark, stream_run_folder(spark, output, resume=False))


def quarantine_path(output: str, source: str) -> str:
    return join_path(output, "quarantine", source)


def _format_timestamps(df: DataFrame) -> DataFrame:
    """Format timestamp columns as strings, omitting the time when it is midnight."""
    time_columns = [field.name for field in df.schema if field.dataType == TIME]
    return df.withColumns(
        {
            name: F.replace(F.col(name).cast("string"), F.lit(" 00:00:00"))
            for name in time_columns
        }
    )
