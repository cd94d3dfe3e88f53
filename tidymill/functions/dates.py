"""Time-zone-independent datetime parsing and month key formatting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidymill.functions.columns import ColumnOrName, as_column

ISO_DATE = "yyyy-MM-dd"

# Full years within the nanosecond timestamp range. Dates outside it, such as 9999-12-31, are sentinel values.
MIN_YEAR = 1678
_YEARS_1678_TO_2261 = r"167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01]"

_FIELD_PATTERNS = {
    "yyyy": f"(?<year>{_YEARS_1678_TO_2261})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?<hour>\d\d)",
    "mm": r"(?<minute>\d\d)",
    "ss": r"(?<second>\d\d)",
}
_FORMAT_TOKEN_PATTERN = re.compile("|".join(_FIELD_PATTERNS) + "|.", re.DOTALL)
_ISO_FORMAT_PATTERN = re.compile("yyyy-MM?-dd?([ T]HH:mm(:ss)?)?")


def coerce_datetime(text: ColumnOrName, forms: Sequence[str] = (ISO_DATE,)) -> Column:
    """Parse a string with the first format in `forms` that yields a valid timestamp, or return null.

    Formats consist of `yyyy`, `MM`, `dd`, `HH`, `mm`, `ss` and literal characters; `M` and `d` also accept one
    digit. The entire string must match. Unlike `try_to_timestamp`, this ignores the session time zone.
    """
    text = as_column(text)
    return F.coalesce(
        *[_to_iso_string(text, fmt).try_cast("timestamp_ntz") for fmt in forms]
    )


def month_key(moment: ColumnOrName) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return F.date_format(as_column(moment).cast("date"), "yyyy-MM")


def _to_iso_string(text: Column, fmt: str) -> Column:
    """Convert a string to the ISO format that Spark can cast, or return null if it does not match `fmt`."""
    token_patterns = [
        _FIELD_PATTERNS.get(token, re.escape(token))
        for token in _FORMAT_TOKEN_PATTERN.findall(fmt)
    ]
    pattern = r"\A" + "".join(token_patterns) + r"\z"
    fields = re.findall(r"\(\?<(\w+)>", pattern)
    if not {"year", "month", "day"} <= set(fields) or len(set(fields)) < len(fields):
        raise ValueError(
            f"a date form needs a year, a month and a day, each once: {fmt!r}"
        )
    if _ISO_FORMAT_PATTERN.fullmatch(fmt):
        return F.when(text.rlike(pattern), text)
    time_template = ":".join(
        f"${{{field}}}" if field in fields else "00"
        for field in ("hour", "minute", "second")
    )
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "${year}-${month}-${day} " + time_template),
    )
