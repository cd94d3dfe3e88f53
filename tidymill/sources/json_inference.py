"""Schema inference for JSON records.

All functions take the accepted rows of `scan_json_objects`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from tidymill.functions.numbers import coerce_numeric, coerce_truncated_integer
from tidymill.functions.text import parse_as
from tidymill.sources.files import FILE_NAME, MAX_COLUMNS, take_columns

_TYPES = {"integer": LongType(), "float": DoubleType(), "boolean": BooleanType()}


def infer_json_columns(df: DataFrame) -> DataFrame:
    """Return `column_name`, `column_position`, `inferred_type`, `row_count` and `non_null` per file and top-level key.

    Columns are numbered in order of first appearance. Numeric strings count as numbers. A column is 'integer' if every
    record has a 64-bit integer in it, else 'float' if it contains only numbers, else 'nested' if it contains an array
    or an object, else 'boolean' if it contains only booleans, and otherwise 'text'.
    """
    row_counts_df = df.groupBy(FILE_NAME).agg(F.count("*").alias("row_count"))
    column_stats_df = _summarise_columns(df, [FILE_NAME]).join(row_counts_df, FILE_NAME)
    position = (
        F.row_number().over(Window.partitionBy(FILE_NAME).orderBy("first_seen")) - 1
    )
    is_nullable_integer = (F.col("kind") == "integer") & (
        F.col("non_null") < F.col("row_count")
    )
    return column_stats_df.select(
        FILE_NAME,
        "column_name",
        position.cast("bigint").alias("column_position"),
        F.when(is_nullable_integer, "float")
        .otherwise(F.col("kind"))
        .alias("inferred_type"),
        "row_count",
        "non_null",
    )


def json_table(df: DataFrame, most_columns: int = MAX_COLUMNS) -> DataFrame:
    """Expand the records into one column per key across all files, using the narrowest type that fits its values.

    Integer columns with nulls stay integers, so long IDs do not lose precision. Nested values remain JSON strings.
    """
    columns = take_columns(
        _summarise_columns(df, []).orderBy("first_seen").select("column_name", "kind"),
        most_columns,
    )

    def parse_field(name: str, inferred_type: str):
        return parse_as(
            F.col("record")[name].cast("string"),
            _TYPES.get(inferred_type, StringType()),
        ).alias(name)

    return df.select(*[parse_field(*column) for column in columns])


def _summarise_columns(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the `first_seen` position, `non_null` count and type (`kind`) per `group_keys` and `column_name`."""
    fields_df = df.select(
        FILE_NAME,
        "place",
        F.posexplode("record").alias("field_no", "column_name", "value"),
    )
    fields_df = fields_df.withColumns(
        {
            "json_type": F.schema_of_variant("value"),
            "text": F.col("value").cast("string"),
        }
    )
    json_type = F.col("json_type")
    non_null_count = F.count("text")
    is_numeric = (json_type == "DOUBLE") | coerce_numeric("text").isNotNull()
    is_integer = (coerce_numeric("text") % 1 == 0) & coerce_truncated_integer(
        "text"
    ).isNotNull()
    inferred_type = (
        F.when(
            (non_null_count > 0) & (F.count_if(is_integer) == non_null_count), "integer"
        )
        .when(F.count_if(is_numeric) == non_null_count, "float")
        .when(F.bool_or(json_type.rlike("^(ARRAY|OBJECT)")), "nested")
        .when(F.count_if(json_type == "BOOLEAN") == non_null_count, "boolean")
        .otherwise("text")
    )
    first_seen = F.min(F.struct(FILE_NAME, "place", "field_no"))
    return fields_df.groupBy(*group_keys, "column_name").agg(
        first_seen.alias("first_seen"),
        non_null_count.alias("non_null"),
        inferred_type.alias("kind"),
    )
