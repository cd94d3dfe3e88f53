"""Base class for streaming jobs, handling new and resumed runs and exactly-once batch commits."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidymill import storage
from tidymill.plans.sales_outputs import Output, reset_outputs, stream_run_folder
from tidymill.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    get_unset_defaults,
    overridden,
    small_file_settings,
)
from tidymill.streaming.feeds import Feed, LandingZone

# State grows with the number of distinct keys, so use RocksDB to keep it on disk instead of the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STATE_PARTITIONS = "spark.sql.shuffle.partitions"
# A batch may be materialized several times before reaching the outputs, so use zstd to keep those copies small.
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


class StreamJob(ABC):
    """Base class for a streaming query and its outputs.

    Each run stores its checkpoint and totals in a numbered directory under `<output>/_runs`. A new run takes the
    next number and resets its outputs; with `resume`, the latest run continues from its checkpoint.

    After a failure, Spark replays the last batch with the same ID. To stay idempotent, `commit` only writes to
    paths derived from the batch ID, so a replay overwrites the previous attempt.
    """

    outputs: tuple[Output, ...] = ()
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, output: str, *, resume: bool = False
    ) -> None:
        self.spark = spark
        self.output = output
        self.run_folder = stream_run_folder(spark, output, resume)

    @abstractmethod
    def plan(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including all stateful operations."""

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the plan's output. It must be fully consumed, or its state is not committed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Can be called at any time, even from another session."""

    def publish(self) -> None:
        """Export any outputs derived from the stored result. Called at the end of `run`."""

    def start(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with an available-now trigger, or trigger every `interval` (e.g. "1 minute") if given.

        `state_partitions` is fixed when a run first starts and defaults to the session's shuffle partition count.
        """
        checkpoint_path = self.state_path("checkpoint")
        if not storage.exists(self.spark, checkpoint_path):
            storage.make_folder(self.spark, self.run_folder)
            reset_outputs(self.spark, self.outputs, self.output)

        writer = (
            self.plan(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit_adaptively)
        )
        overrides = (
            {}
            if state_partitions is None
            else {_STATE_PARTITIONS: str(state_partitions)}
        )
        return _start(
            stream_df.sparkSession, writer, checkpoint_path, interval, overrides
        )

    def process(
        self,
        source: DataFrame | Feed,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Start the job on a stream or feed and block until the input is consumed, or indefinitely with `interval`."""
        with ExitStack() as stack:

            def stop_on_exit(query: StreamingQuery) -> StreamingQuery:
                stack.callback(query.stop)
                return query

            if isinstance(source, Feed):
                landing = LandingZone(self.spark, source, self.run_folder)
                job_query = stop_on_exit(
                    self.start(
                        landing.stream(),
                        interval or "100 milliseconds",
                        state_partitions,
                    )
                )
                writer = source.paths.writeStream.foreachBatch(
                    partial(landing.deliver, job_query)
                )
                feed_query = stop_on_exit(
                    _start(
                        source.paths.sparkSession,
                        writer,
                        landing.progress,
                        interval,
                        {},
                    )
                )
                feed_query.awaitTermination()
                job_query.processAllAvailable()
            else:
                stop_on_exit(
                    self.start(source, interval, state_partitions)
                ).awaitTermination()

    def run(
        self, source: DataFrame | Feed, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all available input, publish, and return the result."""
        self.process(source, state_partitions=state_partitions)
        self.publish()
        return self.result()

    def state_path(self, name: str) -> str:
        return storage.join_path(self.run_folder, name)

    def _commit_adaptively(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run `commit` with AQE enabled to handle skewed joins, since Spark disables it for stateful streams."""
        with overridden(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.commit(batch_df, batch_id)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    overrides: Mapping[str, str],
) -> StreamingQuery:
    """Start a streaming query with the default settings and any `overrides`.

    Each state partition adds overhead to every batch, so local mode defaults to one per core. A cluster may scale
    up after the query starts, so its state partition count is not derived from the core count.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    defaults = {
        **_STATE_SETTINGS,
        **_COMPRESSION_SETTINGS,
        **SHUFFLE_CLEANUP_SETTINGS,
        **small_file_settings(spark),
    }
    if spark.sparkContext.master.startswith("local"):
        defaults[_STATE_PARTITIONS] = num_cores
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with overridden(spark, {**get_unset_defaults(spark, defaults), **overrides}):
        return (
            writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
        )
