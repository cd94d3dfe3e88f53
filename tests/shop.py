"""Sample data for a fictional baking supply shop: seven sales, few enough to compute the expected reports by hand."""

from __future__ import annotations

import json
import sqlite3
from pathlib import Path

from tests.awkward_tables import csv_text
from tidymill.tables import SALE_FIELDS

# Inline comments give each sale's realized revenue.
MARCH_SALES = [
    (501, 21, "Rye flour", "Pantry", "Harbour", "2024-03-13", "4", "12.50", "0"),  # 50
    (
        502,
        22,
        "Proofing basket",
        "Tools",
        "Hills",
        "2024-03-19",
        "2",
        "30",
        "0.5",
    ),  # 21: discount capped at 30%, one of two returned
    (
        502,
        22,
        "Sea salt",
        "Pantry",
        "Hills",
        "2024-03-19",
        "5",
        "4",
        None,
    ),  # 16: the order's return also applies to this line
    (
        503,
        23,
        "Dutch oven",
        " Tools",
        "Harbour",
        "2024-03-21",
        "1",
        "200",
        "0.25",
    ),  # 150
]
APRIL_SALES = [
    MARCH_SALES[-1],
    (
        504,
        21,
        "Rye flour",
        "Pantry",
        None,
        "2024-04-02",
        "8.6",
        "12.50",
        "0.2",
    ),  # 80: quantity truncated to 8
    (
        505,
        99,
        "Apron",
        "Linen",
        "Hills",
        "2024-04-15",
        "3",
        "20",
        "0.1",
    ),  # 54, from an unknown customer
    (
        506,
        23,
        "Dough scraper",
        "Tools",
        "Harbour",
        "2024-04-28",
        "6",
        "5",
        "0",
    ),  # 20: two of six returned
]
SEGMENTS = {21: "Bakery", 22: "Home", 23: "Cafe"}
RETURNED_UNITS = {502: 1, 506: 2}

ORDER_IDS = [501, 502, 502, 503, 504, 505, 506]
ROW_COUNT, TOTAL_REVENUE = 7, 391.0
EXPECTED_MONTHLY = [("2024-03", 237.0), ("2024-04", 154.0)]
EXPECTED_BY_CATEGORY = [
    ("Linen", "Hills", 1, 3, 54.0),
    ("Pantry", "Nao Informado", 1, 8, 80.0),
    ("Pantry", "Harbour", 1, 4, 50.0),
    ("Pantry", "Hills", 1, 5, 16.0),
    ("Tools", "Harbour", 2, 7, 170.0),
    ("Tools", "Hills", 1, 2, 21.0),
]
EXPECTED_PIVOT = [
    ("region", "Bakery", "Cafe", "Home"),
    ("Harbour", 50, 170, 0),
    ("Hills", 0, 0, 37),
    ("Nao Informado", 80, 0, 0),
]


def write_sales(directory: Path, filename: str, sales: list[tuple]) -> None:
    (directory / filename).write_text(csv_text([SALE_FIELDS, *sales]))
