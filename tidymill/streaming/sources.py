"""Streaming file sources. Files are processed in arrival order, at most `files_per_batch` per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tidymill.session import (
    get_unset_defaults,
    create_isolated_session,
    small_file_settings,
)
from tidymill.storage import escape_glob

_FILE_STATUS = "path string, modificationTime timestamp, length bigint, content binary"
# Matches the glob metacharacters *?[\]{} as they appear in a percent-encoded path.
_GLOB_CHARS_PATTERN = r"\*|%(3F|5[BCD]|7[BD])"


def stream_parquet(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files directly from `input_dir`. Paths must not contain glob metacharacters.

    Spark would duplicate the rows of a batch containing such a path, so the stream fails instead.
    Use `feed_parquet` for arbitrary file names.
    """
    path = F.col("_metadata.file_path")
    glob_error = F.raise_error(
        F.concat(
            path, F.lit(" looks like a pattern; read this folder with feed_parquet")
        )
    )
    stream_df = (
        _reader(spark, files_per_batch)
        .schema(schema)
        .parquet(input_dir, recursiveFileLookup=True)
    )
    return stream_df.filter(
        F.when(path.rlike(_GLOB_CHARS_PATTERN), glob_error).otherwise(True)
    )


def stream_file_paths(
    spark: SparkSession, input_dir: str, files_per_batch: int, pattern: str = "*"
) -> DataFrame:
    """Stream the `path` of each new file without opening it."""
    files_df = _reader(spark, files_per_batch).load(
        input_dir, "binaryFile", _FILE_STATUS, pathGlobFilter=pattern
    )
    return files_df.select("path")


def get_batch_paths(batch_df: DataFrame) -> list[str]:
    """Return the distinct paths in a `stream_file_paths` batch, glob-escaped for Spark's readers."""
    return sorted({escape_glob(path) for (path,) in batch_df.collect()})


def _reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a stream reader in an isolated session, so its settings do not leak into other queries.

    Spark resolves each batch's files in this session, not in the cloned session that runs the query.
    """
    session = create_isolated_session(spark)
    for key, value in get_unset_defaults(session, small_file_settings(session)).items():
        session.conf.set(key, value)
    reader = session.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
