"""Versioned Parquet tables with idempotent writes that are safe to retry or interrupt."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidymill import storage
from tidymill.operators.combine import concat
from tidymill.operators.grouping import aggregate
from tidymill.sources.exports import SUCCESS_MARKER, replacing
from tidymill.sources.literals import empty_table

VERSION = "version"

# Spark config key for how many running-total versions a job retains, counting only those it wrote itself.
KEPT_VERSIONS_SETTING = "spark.tidymill.keptVersions"


class VersionStore:
    """A Parquet table with one subfolder per version. A version is committed once its success marker exists."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def write(
        self,
        df: DataFrame,
        version: int,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Write `df` as `version`, overwriting any earlier attempt, and return the stored rows.

        `transform` is applied after rebalancing, so any columns it derives are not shuffled.
        """
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if transform:
            df = transform(df)
        typed_df = df.select(
            *[F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        replacing(typed_df, self.path(version)).partitionBy(*self.partition_by).save(
            format="parquet", compression="zstd"
        )
        return self.read(version)

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below `before`, if given), or `None` if there is none."""
        entries = [
            name.partition("=") for name in storage.list_names(self.spark, self.folder)
        ]
        for version in sorted(
            (int(value) for key, _, value in entries if key == VERSION), reverse=True
        ):
            in_range = before is None or version < before
            if in_range and storage.exists(
                self.spark, storage.join_path(self.path(version), SUCCESS_MARKER)
            ):
                return version
        return None

    def upcoming(self) -> int:
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def read(self, version: int | None) -> DataFrame:
        """Read one version, or return an empty DataFrame if `version` is `None`."""
        if version is None:
            return empty_table(self.spark, self.schema)
        return self._load(self.path(version), self.schema)

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read all versions below `before` (by default, all committed versions), including a `version` column."""
        before = self.upcoming() if before is None else before
        schema = StructType([*self.schema, StructField(VERSION, LongType())])
        if before == 0:
            return empty_table(self.spark, schema)
        return self._load(self.folder, schema).filter(F.col(VERSION) < before)

    def path(self, version: int) -> str:
        return storage.join_path(self.folder, f"{VERSION}={version}")

    def _load(self, path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(storage.escape_glob(path))
            .select(*schema.names)
        )


class RunningTotals:
    """Running sums by key. Each version is a full snapshot, built incrementally from the previous one.

    `KEPT_VERSIONS_SETTING` controls how many of the versions written by this instance are retained: 10 by default, and
    at least the two needed for a replay. Pre-existing versions are not cleaned up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: StructType,
        sums: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.keys = keys.names
        self.sums = sums.names
        self.versions = VersionStore(
            spark, folder, StructType([*keys, *sums]), partition_by
        )
        self._kept_versions = max(int(spark.conf.get(KEPT_VERSIONS_SETTING, "10")), 2)
        self._written: deque[int] = deque()

    def add(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, incrementing the sums of existing keys. Replaying a version does not double-count.

        Rows with a null key are dropped. A sum stays null until it receives a non-null value.
        """
        combined_df = concat([self.read(before=version), df])
        self.versions.write(
            aggregate(
                combined_df, self.keys, **{name: F.sum(name) for name in self.sums}
            ),
            version,
        )
        if version not in self._written:
            self._written.append(version)
        if len(self._written) > self._kept_versions:
            storage.remove_own_folder(
                self.versions.spark, self.versions.path(self._written.popleft())
            )

    def read(self, before: int | None = None) -> DataFrame:
        return self.versions.read(self.versions.latest(before))
