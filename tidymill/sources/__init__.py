"""Readers and writers for CSV, JSON and SQL databases."""

from tidymill.sources.databases import Database, open_database
from tidymill.sources.exports import (
    read_csv_export,
    write_csv,
    write_json_arrays,
    write_json_lines,
)
from tidymill.sources.files import accepted, quarantine, rejected
from tidymill.sources.json_inference import infer_json_columns, json_table
from tidymill.sources.literals import from_columns, from_records

__all__ = [
    "Database",
    "accepted",
    "from_columns",
    "from_records",
    "infer_json_columns",
    "json_table",
    "open_database",
    "quarantine",
    "read_csv_export",
    "rejected",
    "write_csv",
    "write_json_arrays",
    "write_json_lines",
]
