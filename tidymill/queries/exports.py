"""Export queries whose results reflect the data as it is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymill.operators import concat
from tidymill.plans import exchange
from tidymill.plans.basics_export import run_basics_export
from tidymill.queries import sql_parts as sql
from tidymill.queries.groups import GROUP_SUM_SQL, JOIN_INNER_SQL
from tidymill.queries.prices import CLEAN_PRODUCTS_SQL
from tidymill.queries.series import ROLLING_MONTHLY_SQL
from tidymill.sources import read_csv_export, write_csv
from tidymill.sources.databases import default_database_url
from tidymill.storage import join_path, create_scratch_folder
from tidymill.tables import CUSTOMERS, load_table


def sink_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the customers as CSV and read them back. Empty strings are read as null."""
    path = join_path(output or create_scratch_folder(spark, "export"), "customers_csv")
    write_csv(load_table(spark, data_dir, "customer_records"), path)
    return read_csv_export(spark, path, CUSTOMERS)


SINK_CSV_SQL = """
SELECT customer_id, nullif(customer_name, '') AS customer_name, nullif(segment, '') AS segment, nullif(city, '') AS city
FROM customer_records
"""


def sink_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the customers as JSON arrays and as JSON Lines, and read both back."""
    customers = load_table(spark, data_dir, "customer_records")
    output = output or create_scratch_folder(spark, "export")
    layouts = {
        "array": exchange.round_trip_json_arrays(
            customers, join_path(output, "customers_json")
        ),
        "lines": exchange.round_trip_json_lines(
            customers, join_path(output, "customers_jsonl")
        ),
    }
    return concat(layouts, "layout")


SINK_JSON_SQL = "SELECT unnest(['array', 'lines']) AS layout, * FROM customer_records"


def format_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Export the grades as CSV, JSON and a SQL table, and read all three back."""
    grades = load_table(spark, data_dir, "student_grades")
    output = output or create_scratch_folder(spark, "exchange")
    return exchange.round_trip_all_formats(
        grades, "students", output, database_url or default_database_url(spark, output)
    )


FORMAT_ROUND_TRIP_SQL = f"""
SELECT 'csv' AS file_format, {sql.null_if_missing("aluno")} AS aluno, {sql.null_if_non_finite("nota")} AS nota,
       {sql.null_if_missing("turma")} AS turma
FROM student_grades
UNION ALL
SELECT unnest(['json', 'sql']), aluno, {sql.null_if_non_finite("nota")}, turma FROM student_grades
"""


def basics_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export five example tables as CSV and return the row and column counts of each."""
    return run_basics_export(
        spark, data_dir, output or create_scratch_folder(spark, "basics")
    )


BASICS_EXPORT_JOB_SQL = f"""
SELECT 'dataframe_example' AS output_name, count(*) AS row_count, 3::BIGINT AS column_count FROM area_population
UNION ALL SELECT 'cleaning_example', count(*), 5 FROM ({CLEAN_PRODUCTS_SQL})
UNION ALL SELECT 'groupby_example', count(*), 4 FROM ({GROUP_SUM_SQL})
UNION ALL SELECT 'merge_example', count(*), 5 FROM ({JOIN_INNER_SQL})
UNION ALL SELECT 'time_series_monthly', count(*), 3 FROM ({ROLLING_MONTHLY_SQL})
"""
