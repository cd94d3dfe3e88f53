"""Small raw tables of edge-case values. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidymill.arrow_types import arrow_schema
from tidymill.tables import CUSTOMERS, SALE_FIELDS, SCHEMAS

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

TEXTS = [
    *[
        "Pen",
        "pen",
        "Pen ",
        "\tPen\N{NO-BREAK SPACE}",
        "Pen\N{ZERO WIDTH SPACE}",
        "",
        " ",
        "NA",
        "NA ",
        "null",
        None,
    ],
    *["a,b", 'say "hi"', '"', "two\nlines", "cr\r\nlf", "lone\rcr", "back\\", "#hash"],
    *["é", "e\N{COMBINING ACUTE ACCENT}"],
    *[
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
        "a.b",
        "`",
        "region",
        "0",
        "x" * 3000,
    ],
]
NUMBERS = [
    *[
        "1",
        "1.0",
        "+1",
        " 1 ",
        "\t2\n",
        "03",
        ".3e1",
        "2.7",
        "-1.5",
        "0",
        "-0",
        "-0.4",
        "5.",
        "1E1",
    ],
    *["0.1", "0.10", "0.31"],
    *[
        "",
        "NA",
        "NaN",
        "inf",
        "-Infinity",
        "2,5",
        "1d",
        "0x10",
        "10%",
        "1_0",
        "1e999",
        ".",
        "e1",
        "1e",
        "--1",
        None,
    ],
    *["\N{FULLWIDTH DIGIT THREE}", "1\N{NO-BREAK SPACE}"],
]
DATES = [
    "2025-01-05",
    "2025-01-31",
    "2025-03-01",
    "2024-02-29",
    "2025-08-10",
    "2018-11-04",
]
EDGE_CASE_DATES = [
    *[
        "2025-02-30",
        "2025-1-5",
        "9999-12-31",
        "1677-12-31",
        "2262-01-01",
        " 2025-01-05",
        "2025-01-05\n",
        "",
        None,
    ],
    *[
        "2025-01-05 23:59:59",
        "2025-01-05 24:00:00",
        "2018-11-04 00:30:00",
        "05/01/2025",
        "31/04/2025",
        "yesterday",
    ],
]
TIMES = [
    *[
        datetime(2018, 11, 4, 0, 30),
        datetime(2018, 10, 31, 23, 59, 59, 999999),
        datetime(2018, 11, 1),
    ],
    *[
        datetime(2019, 2, 16, 23, 30),
        datetime(2020, 2, 29, 12),
        datetime(2018, 11, 19, 0, 30),
        None,
    ],
]
FRACTIONS = [0.0, -0.0, 0.1, 0.3, 0.31, -0.05, 8.35, 6.5, -7.5, math.nan, None]
ORDER_IDS = [*range(1, 25), -3, 2**53 + 1, 2**53, LARGEST, SMALLEST]
CUSTOMER_IDS = [*range(1, 30), 2**53 + 1]
FILE_NAMES = [
    "b.csv",
    "B.csv",
    "a b+c.csv",
    "\N{GRINNING FACE}.csv",
    "\N{FULLWIDTH TILDE}.csv",
    "_[x]{y}*%20:.csv",
]


def build_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    pick = rng.choice

    def pick_weighted(typical: list, edge_cases: list) -> object:
        return pick(typical if rng.random() < 0.8 else edge_cases)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = [
            *rows,
            *rng.choices(rows, k=len(rows) // 4),
            *[(None,) * len(rows[0])] * 2,
        ]
        rng.shuffle(rows)
        return rows

    def generate_sale() -> tuple:
        ids = pick_weighted(ORDER_IDS, [1, 2, None]), pick_weighted(
            CUSTOMER_IDS, [99, 99, None]
        )
        names = [pick_weighted(TEXTS[:3], TEXTS) for _ in range(3)]
        return (
            *ids,
            *names,
            pick_weighted(DATES, EDGE_CASE_DATES),
            *[pick_weighted(NUMBERS[:17], NUMBERS) for _ in range(3)],
        )

    sales = [generate_sale() for _ in range(300)]
    near_duplicates = [
        (*row[:8], pick(NUMBERS)) for row in sales[:10] for _ in range(10)
    ]
    sales = add_duplicates(
        [
            *sales,
            *near_duplicates,
            (1, 1, "Pen", "Pen", "Pen", DATES[0], "9223372036854775808", "1", "0"),
        ]
    )
    customers = add_duplicates(
        [(pick(CUSTOMER_IDS), pick(TEXTS), pick(TEXTS), pick(TEXTS)) for _ in range(35)]
    )
    amounts = [*range(-3, 9), None]
    stores = [1, 1, 1, 2, 3, 4, None]
    areas = ["SP", "sp", "SP ", "", "RJ", "MG", None]
    months = ["2018-11", "2018-10", "11/2018", "", "NA", None]
    return {
        "till_sales": [
            (*row, FILE_NAMES[index % 6], index) for index, row in enumerate(sales[::3])
        ],
        "sales_raw": [
            (*row, pick(FILE_NAMES), 3 * index - 50) for index, row in enumerate(sales)
        ]
        + [
            (*sales[0], "", 9),
            (*sales[1], "", 2),
            (*[None] * 9, "only invalid rows", 1),
        ],
        "customer_records": customers,
        "order_returns": [
            (order_id, pick([0, 1, 5, -1]), pick(TEXTS) or "")
            for order_id in [*ORDER_IDS[::2], 777]
        ],
        "sales_files": _sales_files(rng, sales),
        "customer_files": _customer_files(customers),
        "product_listings": add_duplicates(
            [
                (
                    pick(TEXTS),
                    pick(NUMBERS),
                    pick(FRACTIONS),
                    pick(["Camping", "camping", "", None]),
                )
                for _ in range(120)
            ]
        ),
        "store_series": [
            (7 * index - 90, pick(stores), pick(TIMES), pick(amounts))
            for index in range(150)
        ]
        + [
            (LARGEST, 5, datetime(1969, 12, 31, 23), 4),
            (SMALLEST, 6, None, None),
            (5000, 7, TIMES[0], None),
        ],
        "region_sheet": add_duplicates(
            [
                (pick([*stores, *range(9)]), pick(months), *rng.choices(amounts, k=4))
                for _ in range(40)
            ]
        )
        + [(50, "", None, None, None, None), (50, None, 1, 2, 3, LARGEST)],
        "area_population": add_duplicates(
            [
                (pick(areas), pick([2020, 2021, 2025, None]), pick(FRACTIONS))
                for _ in range(16)
            ]
        ),
        "area_gdp": add_duplicates(
            [(pick(areas), pick([2021, 2025, None]), pick(amounts)) for _ in range(8)]
        ),
        "student_grades": add_duplicates(
            [
                (text, pick([*FRACTIONS, math.inf]), pick(["007", *TEXTS]))
                for text in TEXTS
            ]
        ),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all raw tables as Parquet; those missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def csv_text(
    rows: list, line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    lines = []
    for row in rows:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_terminator)
    return "".join(lines)


def _sales_files(rng: random.Random, sales: list[tuple]) -> list[tuple]:
    files = [
        ("empty.csv", ""),
        ("blank.csv", "\n\r\n"),
        ("header only.csv", ",".join(SALE_FIELDS)),
    ]
    for name in [*FILE_NAMES, "no ending", ".hidden.csv", "in/folder.csv"]:
        header = rng.sample([*SALE_FIELDS, "an, extra"], k=10)
        if rng.random() < 0.3:
            header.remove("discount")
        records = []
        for sale in rng.sample(sales, k=60):
            cells = dict(zip(SALE_FIELDS, sale))
            if rng.random() < 0.2:
                cells[rng.choice(SALE_FIELDS[:2])] = rng.choice(NUMBERS)
            record = [cells.get(column, "x") for column in header]
            records.append(
                rng.choices(
                    [record, record[:4], [*record, ""], []], weights=[20, 1, 1, 1]
                )[0]
            )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = csv_text([header, *records], rng.choice(["\n", "\r\n"]), quoting)
        prefix = rng.choice(["", "\N{BYTE ORDER MARK}", "\n"])
        files.append((name, prefix + rng.choice([text, text.rstrip("\r\n")])))
    return files


def _customer_files(customers: list[tuple]) -> list[tuple]:
    records = [dict(zip(CUSTOMERS.names, customer)) for customer in customers]
    edge_cases = [
        {},
        {
            "city": "Ur",
            "Segment": "other case",
            "tags": [1, {"city": "x"}],
            "customer_id": LARGEST,
        },
    ]
    lines = [json.dumps(record) for record in [*records, *edge_cases]]
    malformed = [
        "",
        "  ",
        lines[0][:-3],
        lines[0] + " x",
        lines[0] + lines[1],
        f"[{lines[0]}]",
    ]
    malformed += ["null", "7", "{'city': 'x'}"]
    return [
        ("a.json", json.dumps(records[:20], indent=2, ensure_ascii=False)),
        ("b c.json", json.dumps([*records[20:], *edge_cases]) + "\r\n"),
        ("none.json", "[]"),
        ("empty.json", ""),
        ("cut.json", json.dumps(records)[:-20]),
        ("object.json", lines[0]),
        ("trailing.json", f"[{lines[0]}] []"),
        ("null element.json", f"[{lines[0]}, null]"),
        ("number element.json", f"[{lines[0]}, 1]"),
        ("a.jsonl", "\n".join(lines)),
        ("damaged.jsonl", "\r\n".join([*lines[:3], *malformed, *lines[3:5]]) + "\r\n"),
        ("empty.jsonl", ""),
        ("notes.txt", lines[0]),
    ]
