"""Round-trip exports to CSV, JSON and SQL that show what downstream consumers will read."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from tidymill import sources
from tidymill.functions import normalize_missing, total
from tidymill.functions.columns import as_column
from tidymill.operators import concat, map_columns
from tidymill.operators.cleaning import non_finite_to_nulls, text_columns
from tidymill.session import run_concurrently
from tidymill.sources.files import FILE_NAME
from tidymill.storage import join_path, escape_glob

# Surrogate key added to the SQL table so that it can be read in parallel even without a natural key.
ROW_ID = "row_id"


def round_trip_all_formats(
    df: DataFrame, name: str, output_dir: str, database_url: str
) -> DataFrame:
    """Write `df` as CSV and JSON arrays under `output_dir` and as the SQL table `name`, and read all three back.

    `file_format` identifies each row's source. NaN and infinities are read back as null. CSV cannot distinguish
    strings such as `NA` from missing values, so they also become null in that format.
    """
    spark = df.sparkSession
    cleaned = non_finite_to_nulls(df)

    def round_trip_csv() -> DataFrame:
        path = join_path(output_dir, f"{name}_csv")
        sources.write_csv(cleaned, path)
        return map_columns(
            sources.read_csv_export(spark, path, df.schema),
            text_columns(df),
            normalize_missing,
        )

    def round_trip_json() -> DataFrame:
        return round_trip_json_arrays(cleaned, join_path(output_dir, f"{name}_json"))

    def round_trip_sql() -> DataFrame:
        database = sources.open_database(spark, database_url)
        sources.replace_table(
            cleaned.withColumn(ROW_ID, F.monotonically_increasing_id()),
            database,
            name,
            key=[ROW_ID],
        )
        return sources.read_query(
            database, f"SELECT * FROM {name}", df.schema, split_by=ROW_ID
        )

    results = run_concurrently(spark, round_trip_csv, round_trip_json, round_trip_sql)
    return concat(dict(zip(("csv", "json", "sql"), results)), "file_format")


def describe_queries(
    database: sources.Database, queries: Mapping[str, str]
) -> DataFrame:
    """Run named SQL queries with schema inference and profile each result column.

    Reports the `column_position`, an `inferred_type` of 'integer', 'float' or 'text', the result's `row_count`,
    the `non_null` count, and `total`: the sum of the values, or of their lengths for text columns.
    """

    def profile_column(position: int, field: StructField) -> Column:
        value = as_column(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        inferred_type = (
            "integer"
            if isinstance(field.dataType, IntegralType)
            else "float" if is_numeric else "text"
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).cast("bigint").alias("column_position"),
            F.lit(inferred_type).alias("inferred_type"),
            F.count("*").alias("row_count"),
            F.count(value).alias("non_null"),
            total((value if is_numeric else F.length(value)).cast("double")).alias(
                "total"
            ),
        )

    def profile(result: DataFrame) -> DataFrame:
        columns = F.array(
            *[
                profile_column(position, field)
                for position, field in enumerate(result.schema)
            ]
        )
        return result.agg(columns.alias("columns")).select(F.inline("columns"))

    return concat(
        {
            name: profile(sources.read_query(database, sql))
            for name, sql in queries.items()
        },
        "query_name",
    )


def round_trip_json_arrays(df: DataFrame, path: str) -> DataFrame:
    """Export `df` as JSON arrays and read the export back."""
    sources.write_json_arrays(df, path)
    return sources.accepted(
        sources.scan_json_arrays(df.sparkSession, escape_glob(path), df.schema)
    ).drop(FILE_NAME)


def round_trip_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Export `df` as JSON Lines and read the export back."""
    sources.write_json_lines(df, path)
    return sources.accepted(
        sources.scan_json_lines(df.sparkSession, escape_glob(path), df.schema)
    ).drop(FILE_NAME)
