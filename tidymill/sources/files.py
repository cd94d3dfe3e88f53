"""Shared helpers for the CSV and JSON readers.

A *scan* is a DataFrame of all input records, each with its source `FILE_NAME`. Malformed records are not dropped:
their raw text is stored in the `REJECTED` column, which is null for valid records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidymill.sources.exports import write_csv
from tidymill.storage import materialize_as_parquet

FILE_NAME = "file_name"
REJECTED = "rejected"
MAX_COLUMNS = 20_480

Paths = str | list[str]


def read_text(
    spark: SparkSession, paths: Paths, pattern: str, whole_files: bool
) -> DataFrame:
    """Read files matching `pattern` into a `value` column, one row per file or per line. Lines split on LF only."""
    return spark.read.text(
        paths, wholetext=whole_files, lineSep="\n", pathGlobFilter=pattern
    )


def take_columns(columns_df: DataFrame, most_columns: int) -> list[Row]:
    """Collect one row per inferred column. Raise if the limit is exceeded, as the names are then likely data values."""
    rows = columns_df.take(most_columns + 1)
    if len(rows) > most_columns:
        raise ValueError(
            f"the files have more than {most_columns} column names; if that is so, raise most_columns"
        )
    return rows


def source_file_name() -> Column:
    """Return the decoded source file name, which Spark reports percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    ).alias(FILE_NAME)


def file_size() -> Column:
    """Return the source file size. Filters on this column prune the file listing before any file is opened."""
    return F.col("_metadata.file_size")


def accepted(scan_df: DataFrame) -> DataFrame:
    return scan_df.filter(F.col(REJECTED).isNull()).drop(REJECTED)


def rejected(scan_df: DataFrame) -> DataFrame:
    return scan_df.filter(F.col(REJECTED).isNotNull()).select(FILE_NAME, REJECTED)


def quarantine(
    scan_df: DataFrame, path: str, workspace: str | None = None
) -> DataFrame:
    """Export rejected records to `path` and return the valid ones. The source files are parsed only once."""
    materialized_df = materialize_as_parquet(scan_df, workspace)
    write_csv(rejected(materialized_df), path)
    return accepted(materialized_df)
