"""Data wrangling on Spark: read messy tables, profile, clean, combine and reshape them, and report on sales."""

from tidymill.plans.basics_export import run_basics_export
from tidymill.plans.sales_outputs import RunSummary
from tidymill.session import build_session

__all__ = [
    "RunSummary",
    "build_session",
    "run_basics_export",
]
