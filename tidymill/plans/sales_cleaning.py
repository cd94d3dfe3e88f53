"""Parse, validate and deduplicate raw sales.

Batch and streaming jobs share three cleaning steps: `valid_sales` parses and validates, each job applies its own
deduplication on `SALE_KEY`, and `repair_and_derive_fields` repairs values and computes revenue. Deduplication runs
before repairs, so discounts `0.1` and `0.10` are equal, but "Mouse" and "Mouse " are distinct sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidymill.functions import (
    clip,
    coerce_datetime,
    coerce_numeric,
    discounted,
    month_key,
    normalize_missing,
    strip_text,
    whole_number,
)
from tidymill.operators.selection import with_pushdown_barrier
from tidymill.sources.literals import schema_of
from tidymill.tables import FLOAT, INTEGER, SALE_FIELDS, TEXT, TIME

# Business rules: the allowed discount range and the default for a missing region.
MIN_DISCOUNT, MAX_DISCOUNT = 0.0, 0.30
UNKNOWN_REGION = "Nao Informado"

REQUIRED_FIELDS = ("order_id", "customer_id", "order_date", "quantity", "unit_price")
_ID_FIELDS = ("order_id", "customer_id")
_INTEGER_FIELDS = (*_ID_FIELDS, "quantity")
_PARSED_FIELDS = (*REQUIRED_FIELDS, "discount")

# Rows with the same ROW_KEY are duplicates. In a valid sale, only the discount can be unparseable.
ROW_KEY = (*SALE_FIELDS, *(f"unreadable_{field}" for field in _PARSED_FIELDS))
SALE_KEY = (*SALE_FIELDS, "unreadable_discount")

# Sort by date and order ID. Other fields break ties, so the sort is deterministic and a huge order can span tasks.
SALES_ORDER = tuple(dict.fromkeys(("order_date", "order_id", *SALE_FIELDS)))

CLEANED_SALES = schema_of(
    order_id=INTEGER,
    customer_id=INTEGER,
    product=TEXT,
    category=TEXT,
    region=TEXT,
    order_date=TIME,
    quantity=INTEGER,
    unit_price=FLOAT,
    discount=FLOAT,
    order_month=TEXT,
    gross_revenue=FLOAT,
    net_revenue=FLOAT,
)

# These are cheaper to recompute from the other fields than to shuffle or store.
DERIVED_FIELDS = ("order_month", "gross_revenue", "net_revenue")


def clean_sales(raw: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Return valid sales as `CLEANED_SALES`, deduplicated on `SALE_KEY` and any `extra_keys`."""
    return repair_and_derive_fields(valid_sales(raw, extra_keys).distinct())


def parse_sales(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse each raw row into `ROW_KEY`, the `carry` columns and `problem` (its first invalid required field, if any).

    Unparseable text is preserved in `unreadable_<field>` so that it still distinguishes rows. Integer IDs and typed
    dates are used as is. All other fields are parsed from strings, with IDs following the same rules as quantities.
    """
    typed_fields = {
        field
        for field in _ID_FIELDS
        if isinstance(raw.schema[field].dataType, IntegralType)
    }
    if raw.schema["order_date"].dataType == TIME:
        typed_fields.add("order_date")
    text_fields = tuple(field for field in SALE_FIELDS if field not in typed_fields)
    for columns in _parsing_steps(text_fields):
        raw = raw.select(*columns, *carry)
    return raw


def valid_sales(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the `SALE_KEY` and `carry` columns of rows whose required fields are all valid."""
    parsed = with_pushdown_barrier(
        parse_sales(raw, carry).select(*SALE_KEY, *carry, "problem")
    )
    return parsed.filter(F.col("problem").isNull()).drop("problem")


def repair_and_derive_fields(
    sales: DataFrame, carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Repair the values of `valid_sales` rows and add the month and revenue columns."""
    return with_month_and_revenue(sales.select(*_repaired_fields().values(), *carry))


def with_month_and_revenue(repaired: DataFrame) -> DataFrame:
    """Compute the `DERIVED_FIELDS` for repaired sales."""
    gross = F.col("quantity") * F.col("unit_price")
    return repaired.withColumns(
        {
            "order_month": month_key("order_date"),
            "gross_revenue": gross,
            "net_revenue": discounted(gross, "discount"),
        }
    )


def category_order_key() -> Column:
    """Build the category report's distinct-count key for a `valid_sales` row: category, region and order ID."""
    return F.struct(
        *[_repaired_fields()[field] for field in ("category", "region", "order_id")]
    )


# Cache these expressions: building them takes thousands of JVM calls, and every micro-batch needs them.


@cache
def _parsing_steps(texts: tuple[str, ...]) -> tuple[list[Column], ...]:
    """Build three successive projections that normalize, parse and validate the fields named in `texts`."""
    normalized = [
        normalize_missing(F.col(field).cast("string")).alias(field) for field in texts
    ]
    normalized += [
        F.col(field).cast(CLEANED_SALES[field].dataType)
        for field in SALE_FIELDS
        if field not in texts
    ]

    parsers = dict.fromkeys(_PARSED_FIELDS, coerce_numeric) | {
        "order_date": coerce_datetime
    }
    parsers = {field: parser for field, parser in parsers.items() if field in texts}
    parsed = [parsers.get(field, F.col)(field).alias(field) for field in SALE_FIELDS]
    parsed += [
        F.col(field).cast("string").alias(f"{field}_text") for field in _PARSED_FIELDS
    ]

    def flag_invalid(field: str) -> Column:
        value = (
            whole_number(field)
            if field in _INTEGER_FIELDS and field in texts
            else F.col(field)
        )
        return F.when(value.isNull(), field)

    def get_unparseable_text(field: str) -> Column:
        return F.when(F.col(field).isNull(), F.col(f"{field}_text")).alias(
            f"unreadable_{field}"
        )

    key_columns = [*map(F.col, SALE_FIELDS), *map(get_unparseable_text, _PARSED_FIELDS)]
    return (
        normalized,
        parsed,
        [
            *key_columns,
            F.coalesce(*map(flag_invalid, REQUIRED_FIELDS)).alias("problem"),
        ],
    )


@cache
def _repaired_fields() -> dict[str, Column]:
    repairs = {
        **{field: F.col(field).cast("bigint") for field in _INTEGER_FIELDS},
        "product": strip_text("product"),
        "category": strip_text("category"),
        "region": F.coalesce("region", F.lit(UNKNOWN_REGION)),
        "discount": clip(
            F.coalesce("discount", F.lit(0.0)), MIN_DISCOUNT, MAX_DISCOUNT
        ),
    }
    return {
        field: repairs.get(field, F.col(field)).alias(field) for field in SALE_FIELDS
    }
