"""Helpers for applying NumPy functions to a DataFrame in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidymill.arrow_types import arrow_schema
from tidymill.functions.columns import ColumnOrName, as_column, as_columns
from tidymill.llm.ragged import offsets_of, run_starts

MIB = 2**20
SPANS_TYPE = "array<struct<start: long, end: long>>"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("binary"), F.lit(b""))


def text_key(text: ColumnOrName) -> Column:
    """Hash text to a non-null 128-bit join key. Null and empty strings share a key."""
    return F.coalesce(F.unhex(F.substring(F.sha2(utf8(text), 256), 1, 32)), F.lit(b""))


def passthrough_columns(keep: Sequence[str], output_cols: Iterable[str]) -> list[str]:
    """Return the names in `keep` that do not collide with an output column, ignoring case."""
    output_names = {name.lower() for name in output_cols}
    return [name for name in keep if name.lower() not in output_names]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_schema: str | StructType,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, casting the columns it yields to `output_schema`."""
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    fields = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            arrays = [
                _as_array(column, field.type)
                for column, field in zip(columns, fields, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, fields.names)

    return _map_in_arrow(df, process_partition, schema)


def map_rows(
    df: DataFrame,
    input_cols: Sequence[ColumnOrName],
    func: Callable[..., Sequence],
    output_ddl: str,
    keep: Sequence[str],
    chunk_size: int = MIB,
) -> DataFrame:
    """Return one row per input row: the `keep` columns, then the columns that `func` computes from `input_cols`.

    `func` receives one Arrow array per input column. The values in the first array have a total length of about
    `chunk_size`, or more if a single value exceeds it. Outputs replace passthrough columns of the same name.
    """
    output_schema = StructType.fromDDL(output_ddl)
    output_types = arrow_schema(output_schema).types
    keep_cols = passthrough_columns(keep, output_schema.names)
    input_df = df.select(*as_columns([*keep_cols, *input_cols]))
    schema = StructType(
        [
            StructField(f.name, f.dataType)
            for f in [*input_df.schema[: len(keep_cols)], *output_schema]
        ]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(
                lengths(batch.column(len(keep_cols))), chunk_size
            ):
                columns = batch.slice(start, end - start).columns
                results = zip(
                    func(*columns[len(keep_cols) :]), output_types, strict=True
                )
                arrays = [
                    *columns[: len(keep_cols)],
                    *(_as_array(*result) for result in results),
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return _map_in_arrow(
        input_df.toDF(*[f"c{i}" for i in range(len(input_df.columns))]),
        process_partition,
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    func: Callable[[pa.RecordBatch], Sequence],
    output_ddl: str,
    chunk_bytes: int = MIB,
) -> DataFrame:
    """Apply `func` to batches of complete groups, sorted by the integer `key` and then by `order_by`.

    Unlike `applyInArrow`, small groups are batched into one call. The caller must ensure each group fits in memory.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in _rebatch_by_group(batches, key):
            group_offsets = np.append(
                np.flatnonzero(run_starts(batch[key].to_numpy())), batch.num_rows
            )
            group_sizes = np.add.reduceat(
                sum(lengths(column) for column in batch.columns), group_offsets[:-1]
            )
            for start, end in chunk_bounds(group_sizes, chunk_bytes):
                yield func(
                    batch.slice(
                        group_offsets[start], group_offsets[end] - group_offsets[start]
                    )
                )

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        process_partition,
        output_ddl,
    )


def chunk_bounds(sizes: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split items into `(start, end)` ranges whose total size is less than `chunk_size` plus one item."""
    starts = np.flatnonzero(run_starts(offsets_of(sizes)[:-1] // chunk_size))
    return pairwise([*starts.tolist(), len(sizes)])


def lengths(values: pa.Array) -> np.ndarray:
    """Return the length of each value: the element count for lists, otherwise the size in bytes."""
    if pa.types.is_primitive(values.type):
        return np.full(len(values), values.type.bit_width // 8)
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _map_in_arrow(df: DataFrame, func: Callable, schema: StructType) -> DataFrame:
    """Run `mapInArrow` while limiting off-heap memory usage.

    The JVM and Python hold several copies of each batch, so a small batch size is set unless the session already
    configures one. Workers are reused, so each task first releases unused pool memory left by the previous task.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(4 * MIB))

    def release_memory_and_run(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return func(batches)

    return df.mapInArrow(release_memory_and_run, schema)


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def _as_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
