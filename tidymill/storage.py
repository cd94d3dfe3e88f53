"""Helpers for Hadoop file systems and for materializing intermediate results that survive executor loss.

Intermediate data is written to the shared folder configured by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_TEMPORARY_FOLDER: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.mkdirs(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(jvm_path)
    )


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.rename(jvm_path, hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file."""
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tidymill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder inside the shared folder. It is deleted when the application exits."""
    file_system, jvm_path = hadoop_path(
        spark, join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")
    )
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return file_system.makeQualified(jvm_path).toString()


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the `with` block exits."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        remove_own_folder(spark, folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Set this thread's default folder for `materialize_as_parquet` and delete it when the `with` block exits."""
    with workspace(spark, "temporary") as folder:
        token = _TEMPORARY_FOLDER.set(folder)
        try:
            yield
        finally:
            _TEMPORARY_FOLDER.reset(token)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete `folder`. Use only on folders that the caller created."""
    file_system, jvm_path = hadoop_path(spark, folder)
    file_system.delete(jvm_path, True)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, preserving its partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `df` as Parquet under `folder` or a scratch folder and read it back, so it is computed only once.

    Prefer this to `checkpointed` for wide DataFrames whose consumers benefit from column pruning.
    """
    spark = df.sparkSession
    path = join_path(
        folder or _TEMPORARY_FOLDER.get() or create_scratch_folder(spark, "table"),
        uuid.uuid4().hex,
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
