"""Enrich cleaned sales with customer and return data."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill.functions import discounted, ratio
from tidymill.operators import concat, derive_columns, fill_nulls, map_columns, merge
from tidymill.operators.id_filters import build_bloom_filter, split_by_bloom_filter
from tidymill.operators.skew import SAMPLE_STEP, find_hot_keys, salted_left_join
from tidymill.plans.sales_cleaning import (
    CLEANED_SALES,
    DERIVED_FIELDS,
    with_month_and_revenue,
)
from tidymill.sources.literals import schema_of
from tidymill.storage import materialize_as_parquet
from tidymill.tables import CUSTOMERS, FLOAT, RETURNS, SALE_FIELDS

# Default values for sales with no matching return.
NO_RETURN = {"returned_qty": 0, "return_reason": "Sem devolucao"}

# Up to this row count, broadcasting returns is cheaper than applying a Bloom filter to sales.
FEW_RETURNS = 100_000

COPIES = "copies"
_AMOUNTS = (
    "quantity",
    "gross_revenue",
    "net_revenue",
    "returned_value",
    "realized_revenue",
)

_DETAILS = StructType([*CUSTOMERS[1:], *RETURNS[1:]])
ENRICHED_SALES = StructType(
    [
        *CLEANED_SALES,
        *_DETAILS,
        *schema_of(returned_value=FLOAT, realized_revenue=FLOAT, average_ticket=FLOAT),
    ]
)


@dataclass(frozen=True)
class Lookups:
    """The customer and return lookup tables used to enrich sales."""

    customers: DataFrame
    returns: DataFrame
    stored_segments: DataFrame | None = None
    returned_orders: DataFrame | None = None

    def segments(self) -> DataFrame:
        """Return the record count per customer and segment in the `COPIES` column."""
        if self.stored_segments is not None:
            return self.stored_segments
        return self.customers.groupBy("customer_id", "segment").agg(
            F.count("*").alias(COPIES)
        )

    def prepared(self) -> Lookups:
        """Return a copy with `segments` materialized for reuse across batches."""
        return replace(self, stored_segments=materialize_as_parquet(self.segments()))

    def screened(self, work_dir: str | None = None) -> Lookups:
        """Add a `returned_orders` Bloom filter so that non-matching sales skip the returns join.

        Has no effect for `FEW_RETURNS` returns or fewer. With the filter, sales are read twice and should be
        materialized or cached. The returns must not change afterwards.
        """
        if self.returns.count() <= FEW_RETURNS:
            return self
        return replace(
            self,
            returned_orders=materialize_as_parquet(
                build_bloom_filter(self.returns, "order_id"), work_dir
            ),
        )


def enrich_sales(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    """Left join customer and return details and compute realized revenue. All sales are preserved.

    A sale appears once per matching customer record, and every line of a returned order is charged the full return;
    `sales_audit.join_key_audit` reports the affected keys. Both lookups grow with the business, so neither has a
    broadcast hint. Hot customer keys are salted, and adaptive query execution (AQE) handles skewed orders.
    Customers are joined last so that their names are never shuffled with the sales.
    """
    added_columns = ENRICHED_SALES.names[len(CLEANED_SALES) :]
    return with_amounts(join_lookups(cleaned, lookups)).select(
        *cleaned.columns, *added_columns
    )


def join_lookups(sales: DataFrame, lookups: Lookups) -> DataFrame:
    """Join returns and customers to sales, omitting the columns that `with_amounts` can compute later.

    Batch input is scanned once up front to detect hot customer keys. AQE alone would not split a skewed partition
    until it is several times the size of the others.
    """
    salt = F.hash(*SALE_FIELDS)
    hot_keys = (
        {}
        if sales.isStreaming
        else find_hot_keys(sales.filter(salt % SAMPLE_STEP == 0), F.col("customer_id"))
    )
    with_returns = _with_returns(sales.drop(*DERIVED_FIELDS), lookups)
    return salted_left_join(
        with_returns,
        lookups.customers.select(*CUSTOMERS.names),
        "customer_id",
        hot_keys,
        salt,
    )


def with_amounts(detailed: DataFrame) -> DataFrame:
    """Add derived columns to `join_lookups` output. The `ENRICHED_SALES` columns come first, then any extras."""
    enriched = with_realized_revenue(with_month_and_revenue(detailed))
    return enriched.select(*dict.fromkeys([*ENRICHED_SALES.names, *detailed.columns]))


def weighted_sales(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich sales for additive reports, with segment as the only customer attribute.

    A customer's records in one segment produce a single row per sale, with quantity and revenue weighted by the
    record count in `COPIES`. This avoids join fan-out for high-volume customers with many duplicate records.
    """
    joined = merge(
        _with_returns(cleaned, lookups), lookups.segments(), ["customer_id"], "left"
    )
    joined = fill_nulls(joined, {COPIES: 1})
    return map_columns(
        with_realized_revenue(joined), _AMOUNTS, lambda amount: amount * F.col(COPIES)
    )


def row_weight(sales: DataFrame) -> Column:
    """Return the number of enriched rows that each row represents: `COPIES` for weighted sales, otherwise 1."""
    return F.col(COPIES) if COPIES in sales.columns else F.lit(1)


def _with_returns(cleaned: DataFrame, lookups: Lookups) -> DataFrame:
    returns = lookups.returns.select(*RETURNS.names)
    if lookups.returned_orders is None:
        return cleaned.join(returns, "order_id", "left")
    candidates, unmatched = split_by_bloom_filter(
        cleaned, "order_id", lookups.returned_orders
    )
    return concat([candidates.join(returns, "order_id", "left"), unmatched])


def with_realized_revenue(joined: DataFrame) -> DataFrame:
    """Compute or recompute each sale's returned value, realized revenue and average ticket."""
    return derive_columns(
        fill_nulls(joined, NO_RETURN),
        returned_value=discounted(
            F.col("returned_qty") * F.col("unit_price"), "discount"
        ),
        realized_revenue=F.col("net_revenue") - F.col("returned_value"),
        average_ticket=ratio("realized_revenue", "quantity"),
    )
