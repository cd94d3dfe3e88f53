"""Pure Python reference implementations of logic that is hard to express in SQL, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import statistics
from collections.abc import Sequence
from datetime import datetime

# Cell values that are parsed as null.
MISSING_WORDS = (
    *(
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
    ),
    *("<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"),
)
DATE_FORMS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%Y/%m/%d", "%d/%m/%Y", "%m/%d/%Y")


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(r"[\s\d.eE+-]+", text, re.ASCII):
        return None
    try:
        return value if math.isfinite(value := float(text)) else None
    except ValueError:
        return None


def parse_csv_table(text: str) -> tuple[list[str], list[list[str | None]], int]:
    """Return the header, records padded to its width (missing cells as None), and the count of dropped overlong rows."""
    rows = [
        row
        for row in csv.reader(
            io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        )
        if row
    ]
    header, *records = rows or [[]]
    padded = [
        record + [""] * (len(header) - len(record))
        for record in records
        if len(record) <= len(header)
    ]
    cells = [
        [None if cell in MISSING_WORDS else cell for cell in record]
        for record in padded
    ]
    return header, cells, len(records) - len(padded)


def csv_rows(files: Sequence[tuple[str, str]], columns: Sequence[str]) -> list[tuple]:
    rows = []
    for name, text in files:
        header, records, _ = parse_csv_table(text)
        rows += [
            (name, *map(dict(zip(header, record)).get, columns)) for record in records
        ]
    return rows


def csv_column_types(files: Sequence[tuple[str, str]]) -> list[tuple]:
    def is_integer(cell: str | None) -> bool:
        return (
            bool(cell and re.fullmatch(r"\s*[+-]?\d+\s*", cell, re.ASCII))
            and -(2**63) <= int(cell) < 2**63
        )

    rows = []
    for name, text in files:
        header, records, _ = parse_csv_table(text)
        for position, column in enumerate(header):
            cells = [record[position] for record in records]
            values = [cell for cell in cells if cell is not None]
            is_numeric = cells and all(number(value) is not None for value in values)
            inferred_type = (
                ("integer" if all(map(is_integer, cells)) else "float")
                if is_numeric
                else "text"
            )
            rows.append((name, position, column, inferred_type, len(values)))
    return rows


def json_objects(name: str, text: str) -> list[dict]:
    def try_parse(json_text: str) -> object:
        try:
            return json.loads(json_text)
        except ValueError:
            return None

    if name.endswith(".jsonl"):
        return [
            value
            for value in map(try_parse, text.split("\n"))
            if isinstance(value, dict)
        ]
    array = try_parse(text) if name.endswith(".json") else None
    return (
        array
        if isinstance(array, list) and all(isinstance(value, dict) for value in array)
        else []
    )


def json_rows(
    files: Sequence[tuple[str, str]], extension: str, columns: Sequence[str]
) -> list[tuple]:
    matching_files = [(name, text) for name, text in files if name.endswith(extension)]
    return [
        (name, *map(record.get, columns))
        for name, text in matching_files
        for record in json_objects(name, text)
    ]


def json_columns(files: Sequence[tuple[str, str]]) -> list[tuple]:
    def infer_type(values: list, has_nulls: bool) -> str:
        numbers = [
            number(v) if isinstance(v, str) else v if type(v) in (int, float) else None
            for v in values
        ]
        if None not in numbers:
            return (
                "float"
                if has_nulls or any(n % 1 or not -(2**63) <= n < 2**63 for n in numbers)
                else "integer"
            )
        if any(isinstance(value, list | dict) for value in values):
            return "nested"
        return "boolean" if all(isinstance(value, bool) for value in values) else "text"

    rows = []
    for name, text in files:
        records = json_objects(name, text)
        for position, key in enumerate(
            dict.fromkeys(key for record in records for key in record)
        ):
            values = [record[key] for record in records if record.get(key) is not None]
            rows.append(
                (
                    name,
                    key,
                    position,
                    infer_type(values, len(values) < len(records)),
                    len(records),
                    len(values),
                )
            )
    return rows


def parse_dates_by_first_format(
    dates: Sequence[tuple[str, str | None]],
) -> list[datetime | None]:
    """Parse ordered (file, text) pairs using the format of each file's first parseable date."""

    def try_parse(text: str | None, fmt: str | None) -> datetime | None:
        try:
            timestamp = datetime.strptime(text, fmt)
        except (TypeError, ValueError):
            return None
        return (
            timestamp
            if 1678 <= timestamp.year <= 2261 and text == text.strip()
            else None
        )

    format_by_file = {}
    for file, text in dates:
        format_by_file[file] = format_by_file.get(file) or next(
            (fmt for fmt in DATE_FORMS if try_parse(text, fmt)), None
        )
    return [try_parse(text, format_by_file[file]) for file, text in dates]


def sigma_clip(values: Sequence[float], num_stddevs: float, tolerance: float) -> tuple:
    retained, iterations = list(values), 0
    while True:
        mean, threshold = (
            statistics.fmean(retained),
            num_stddevs * statistics.pstdev(retained) + tolerance,
        )
        inliers = [value for value in retained if abs(value - mean) <= threshold]
        if len(inliers) == len(retained):
            low, high = min(retained), max(retained)
            return (
                len(values),
                len(retained),
                iterations,
                low,
                high,
                statistics.fmean(min(max(v, low), high) for v in values),
            )
        retained, iterations = inliers, iterations + 1
