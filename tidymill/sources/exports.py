"""Export DataFrames as CSV and JSON.

An export is a folder of self-contained part files, one or more per task. If the DataFrame is sorted, reading the
files in name order preserves its row order. Writing to the same path overwrites the export.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidymill import storage
from tidymill.functions.columns import as_columns, string_array_literal
from tidymill.operators.cleaning import float_columns, non_finite_to_nulls

SUCCESS_MARKER = "_SUCCESS"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d{5}|_temporary$|__magic|\.spark-staging|\w+="
)

# Spark's defaults would escape quotes with backslashes, drop a NUL next to a quote, and trim every field.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_DIALECT = {
    **CSV_QUOTING,
    "header": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's writer strips enclosing single quotes from column names and mishandles blank names, so both need extra quotes.
_MANGLED_NAME = re.compile(r"'.+'|[\x00- ]+", re.DOTALL)
FULL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_JSON_DIALECT = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_VERBATIM_CSV_OPTIONS = {"sep": "\x01", "quote": "\x02", "escape": "\x02"}


def replacing(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites a complete or partial export. Raise if `path` holds unrelated files instead."""
    spark = df.sparkSession
    if not storage.exists(spark, storage.join_path(path, SUCCESS_MARKER)):
        if unrelated := [
            name
            for name in storage.list_names(spark, path)
            if not _SPARK_OUTPUT_PATTERN.match(name)
        ]:
            raise FileExistsError(
                f"{path} is not an earlier export, as it holds {unrelated[0]}; it was left as it is"
            )
    return df.write.mode("overwrite").options(
        path=path, partitionOverwriteMode="static", **{_MARK_SUCCESS: True}
    )


def write_csv(
    df: DataFrame,
    path: str,
    keep_empty_text: bool = False,
    time_format: str = FULL_TIME_FORMAT,
) -> None:
    """Export as UTF-8 CSV with a header in every file. Null and NaN are written as empty fields.

    Empty strings are also written as empty fields, or as a pair of quotes if `keep_empty_text` is set. In
    single-column output all empty fields are quoted, including nulls, since readers skip empty lines.
    """
    positional_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    float_cols = set(float_columns(positional_df))
    output_df = positional_df.selectExpr(
        *[
            f"if(isnan({c}), NULL, {c})" if c in float_cols else c
            for c in positional_df.columns
        ]
    )
    header = [
        f"'{name}'" if _MANGLED_NAME.fullmatch(name) else name for name in df.columns
    ]
    replacing(output_df.toDF(*header), path).options(
        **_CSV_DIALECT,
        emptyValue='""' if keep_empty_text or len(df.columns) == 1 else "",
        nullValue='""' if len(df.columns) == 1 else "",
        timestampNTZFormat=time_format,
    ).save(format="csv")


def write_csv_matrix(df: DataFrame, header: Sequence[str], path: str) -> None:
    """Export (label, numeric array) rows as CSV, with one field per array element and `header` in every file.

    The arrays are never expanded into Spark columns, so the number of fields is not limited.
    """
    spark, (label, values) = df.sparkSession, as_columns(df.columns)
    header_line = F.array_join(
        F.transform(string_array_literal(header), _quote_csv_field), ","
    )
    data_line = F.concat_ws(",", _quote_csv_field(label), values.cast("array<string>"))
    is_first_in_partition = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    lines_df = df.select(
        F.concat_ws("\n", F.when(is_first_in_partition, header_line), data_line)
    )
    if df.isEmpty():
        lines_df = spark.range(1, numPartitions=1).select(header_line)
    # Defer the success marker until the part files, of which there are few, have been renamed to .csv.
    replacing(lines_df, path).option(_MARK_SUCCESS, False).save(format="text")
    for part in storage.list_names(spark, path):
        storage.rename(
            spark,
            storage.join_path(path, part),
            storage.join_path(path, part.replace(".txt", ".csv")),
        )
    storage.write_text(spark, storage.join_path(path, SUCCESS_MARKER), "")


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_empty_text: bool = False,
    time_format: str = FULL_TIME_FORMAT,
) -> DataFrame:
    """Recursively read `write_csv` output from `path`. The options must match those used to write it."""
    # Spark also reads quoted empty strings as null, unless nullValue is a sentinel that never occurs in the data.
    null_value = uuid.uuid4().hex if keep_empty_text else ""
    return spark.read.options(
        **_CSV_DIALECT,
        multiLine=True,
        nullValue=null_value,
        timestampNTZFormat=time_format,
        recursiveFileLookup=True,
    ).csv(storage.escape_glob(path), schema)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Export as JSON Lines, keeping null fields. NaN and infinities are written as null."""
    _json_writer(_json_objects(df), path, "jsonl").save()


def write_json_arrays(df: DataFrame, path: str, file_bytes: int = 16 * 2**20) -> None:
    """Export as files that each contain one JSON array of objects.

    An array must be read in full, so output rolls over to a new file after about `file_bytes`. Rows are serialized in
    the JVM, then concatenated within each partition without a shuffle.
    """

    def batch_into_arrays(batches):
        def build_array_batch(objects):
            return pa.record_batch([["[" + ",".join(objects) + "]"]], names=["value"])

        buffer, buffered_bytes = [], 0
        for batch in batches:
            if buffered_bytes >= file_bytes:
                yield build_array_batch(buffer)
                buffer, buffered_bytes = [], 0
            buffer += batch.column(0).to_pylist()
            buffered_bytes += batch.nbytes
        yield build_array_batch(buffer)

    spark = df.sparkSession
    if df.isEmpty():
        arrays_df = spark.range(1, numPartitions=1).select(F.lit("[]"))
    else:
        arrays_df = _json_objects(df).mapInArrow(batch_into_arrays, "value string")
    _json_writer(arrays_df, path, "json").option("maxRecordsPerFile", 1).save()


def _json_objects(df: DataFrame) -> DataFrame:
    return non_finite_to_nulls(df).select(
        F.to_json(F.struct(*as_columns(df.columns)), _JSON_DIALECT).alias("value")
    )


def _json_writer(lines_df: DataFrame, path: str, extension: str) -> DataFrameWriter:
    """Return a writer for JSON strings. Only Spark's CSV writer can set the extension, which avoids renaming files.

    The delimiter, quote and escape are control characters that never occur in JSON, so lines are written verbatim.
    """
    return (
        replacing(lines_df, path)
        .format("csv")
        .options(extension=extension, lineSep="\n", **_VERBATIM_CSV_OPTIONS)
    )


def _quote_csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A[^",\r\n]+\z'), text).otherwise(quoted)
