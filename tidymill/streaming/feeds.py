"""Feed a streaming job from files of any name, schema and size.

Spark's file source applies one schema to all files, reads a quoted CSV file in a single task, and can only limit a
micro-batch by whole files. A feed streams only the paths. It loads each batch of files with a batch reader, splits the
rows into chunks (*deliveries*), and publishes them one at a time as Parquet in the run folder for the job to consume.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidymill import storage
from tidymill.operators import with_row_index
from tidymill.sources.csv_files import RECORD_NO, scan_csv, scan_schema
from tidymill.sources.csv_records import SMALL_FILE_BYTES
from tidymill.sources.exports import SUCCESS_MARKER, replacing
from tidymill.sources.files import FILE_NAME
from tidymill.sources.literals import empty_table
from tidymill.streaming.sources import (
    get_batch_paths,
    stream_file_paths,
    stream_parquet,
)

_DELIVERY = "_delivery"


@dataclass(frozen=True)
class Feed:
    """A stream of file `paths` and a `read` function that loads a batch of them with the given `schema`.

    Each batch of files is one delivery, unless `max_rows` is set, in which case it is split in `order_by` order.
    """

    paths: DataFrame
    read: Callable[[SparkSession, list[str]], DataFrame]
    schema: StructType
    max_rows: int | None = None
    order_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.max_rows is not None and self.max_rows < 1:
            raise ValueError("a batch needs room for at least one row")


def feed_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int,
    pattern: str = "*",
    max_rows: int | None = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> Feed:
    """Create a feed of `scan_csv` rows in batches of at most `max_rows` records. Larger files span multiple batches."""

    def read_files(session: SparkSession, paths: list[str]) -> DataFrame:
        return scan_csv(session, paths, schema, small_file_bytes=small_file_bytes)

    paths_df = stream_file_paths(spark, folder, files_per_batch, pattern)
    return Feed(
        paths_df, read_files, scan_schema(schema), max_rows, (FILE_NAME, RECORD_NO)
    )


def feed_parquet(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int
) -> Feed:
    """Create a feed from Parquet files with arbitrary, externally assigned names."""
    paths_df = stream_file_paths(spark, folder, files_per_batch)
    return Feed(
        paths_df,
        lambda session, paths: session.read.schema(schema).parquet(*paths),
        schema,
    )


class LandingZone:
    """The area of a run folder where a feed's deliveries are staged and published."""

    def __init__(self, spark: SparkSession, feed: Feed, run_folder: str) -> None:
        self.spark = spark
        self.feed = feed
        self.waiting, self.landed, self.progress = (
            storage.join_path(run_folder, "feed", name)
            for name in ("waiting", "landed", "checkpoint")
        )

    def stream(self) -> DataFrame:
        storage.make_folder(self.spark, self.landed)
        return stream_parquet(self.spark, self.landed, self.feed.schema)

    def first_delivery(self) -> DataFrame:
        names = storage.list_names(self.spark, self.landed)
        if not names:
            return empty_table(self.spark, self.feed.schema)
        return self.spark.read.schema(self.feed.schema).parquet(
            storage.join_path(self.landed, names[0])
        )

    def deliver(
        self, consumer: StreamingQuery, batch_df: DataFrame, batch_id: int
    ) -> None:
        """Stage a batch of files, then publish each delivery once `consumer` has processed the previous one.

        A batch is parsed once and deliveries are published by rename, so a replay publishes only those still staged.
        """
        staging_path = storage.join_path(self.waiting, str(batch_id))
        if not storage.exists(
            self.spark, storage.join_path(staging_path, SUCCESS_MARKER)
        ) and (paths := get_batch_paths(batch_df)):
            with storage.temporary_tables(self.spark):
                deliveries_df = self._with_delivery(
                    self.feed.read(batch_df.sparkSession, paths)
                )
                replacing(deliveries_df, staging_path).partitionBy(_DELIVERY).save(
                    format="parquet"
                )
        entries = [
            name.partition("=") for name in storage.list_names(self.spark, staging_path)
        ]
        for delivery_id in sorted(
            int(value) for key, _, value in entries if key == _DELIVERY
        ):
            consumer.processAllAvailable()
            target_path = storage.join_path(
                self.landed, f"{batch_id:010d}-{delivery_id:010d}"
            )
            storage.rename(
                self.spark,
                storage.join_path(staging_path, f"{_DELIVERY}={delivery_id}"),
                target_path,
            )

    def _with_delivery(self, df: DataFrame) -> DataFrame:
        if self.feed.max_rows is None:
            return df.withColumn(_DELIVERY, F.lit(0))
        indexed_df = with_row_index(df, self.feed.order_by, _DELIVERY)
        return indexed_df.withColumn(
            _DELIVERY, F.expr(f"{_DELIVERY} div {self.feed.max_rows:d}")
        )
