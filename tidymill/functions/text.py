"""Whitespace trimming and type coercion for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from tidymill.functions.columns import ColumnOrName, as_column
from tidymill.functions.numbers import coerce_numeric, coerce_truncated_integer

# All characters with the Unicode White_Space property, which excludes the zero-width space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` only removes spaces."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def parse_as(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string as `data_type`, returning null for invalid values.

    Integers keep full 64-bit precision. Values like `1001.0` are accepted, as many tools export nullable IDs that way.
    """
    text = as_column(text)
    if isinstance(data_type, IntegralType):
        return coerce_truncated_integer(text).try_cast(data_type)
    if isinstance(data_type, (FloatType, DoubleType)):
        return coerce_numeric(text).try_cast(data_type)
    return text.try_cast(data_type)
