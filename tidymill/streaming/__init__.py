"""Structured Streaming jobs for incoming sales data. See `StreamJob` for how to start, resume and read them."""

from tidymill.streaming.feeds import Feed, feed_csv, feed_parquet
from tidymill.streaming.intake import RecordIntake, UploadIntake
from tidymill.streaming.job import StreamJob
from tidymill.streaming.late_cutoff import TimelySalesCounts
from tidymill.streaming.profile import FirstSalesProfile
from tidymill.streaming.rows import (
    CleanedSalesAppender,
    CsvAppender,
    EnrichedSalesAppender,
)
from tidymill.streaming.sources import stream_file_paths, stream_parquet
from tidymill.streaming.totals import (
    CategoryTotals,
    FileLog,
    MonthlyTotals,
    RegionSegmentTotals,
)

__all__ = [
    "CategoryTotals",
    "CleanedSalesAppender",
    "CsvAppender",
    "EnrichedSalesAppender",
    "Feed",
    "FileLog",
    "FirstSalesProfile",
    "MonthlyTotals",
    "RecordIntake",
    "RegionSegmentTotals",
    "StreamJob",
    "TimelySalesCounts",
    "UploadIntake",
    "feed_csv",
    "feed_parquet",
    "stream_file_paths",
    "stream_parquet",
]
