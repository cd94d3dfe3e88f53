"""Read and write a tokenized corpus as flat binary files that a training job can memory-map.

Each partition covers a range of document IDs and has three files:

- `<name>.tokens`: the concatenated token IDs of its documents, as little-endian unsigned 16- or 32-bit integers;
- `<name>.offsets`: little-endian unsigned 64-bit integers, with document `i` in `tokens[offsets[i] : offsets[i + 1]]`;
- `<name>.parquet`: the `doc_id` of each document.

The Parquet table `manifest` lists the partitions with `token_base` and `doc_base`, the total token and document counts
of all preceding partitions. Each task attempt writes under a unique name and the manifest is written last, so files
from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column
from tidymill.llm.batches import MIB, chunk_bounds, lengths, map_batches, utf8
from tidymill.llm.vocabularies import Vocabulary, id_column, id_column_type
from tidymill.operators.ordering import with_running_totals
from tidymill.storage import (
    join_path,
    exists,
    hadoop_path,
    make_folder,
    materialize_as_parquet,
)

MANIFEST = "manifest"

_OFFSET_DTYPE = np.dtype("<u8")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    text: str = "text",
    doc_id: str = "doc_id",
    part_bytes: int = 96 * MIB,
) -> None:
    """Tokenize each text, append `end_id`, and write the tokens to `folder` in ascending order of the integer `doc_id`.

    Each partition holds up to roughly `part_bytes` of text and is streamed to its files. `folder` must be accessible
    to PyArrow on every executor and must not already contain a corpus. A null or empty text produces only `end_id`.
    Null IDs sort last, ties on ID are broken by text hash, and duplicate rows are preserved. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    if exists(spark, join_path(folder, MANIFEST)):
        raise FileExistsError(f"{folder} already holds token files")
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} is not a token id")
    vocabulary = Vocabulary(tokenizer_file)
    token_dtype = (
        "<u2"
        if max(end_id, *vocabulary.tokenizer.get_vocab().values()) < 2**16
        else "<u4"
    )
    make_folder(spark, folder)
    base_uri = _qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        partition_id = TaskContext.get().partitionId()
        name = f"part-{partition_id:06d}-{uuid.uuid4().hex}"
        fs, path = _resolve_filesystem(f"{base_uri}/{name}")
        n_docs = n_tokens = 0
        with (
            fs.open_output_stream(f"{path}.tokens") as token_file,
            fs.open_output_stream(f"{path}.offsets") as offset_file,
            pq.ParquetWriter(
                f"{path}.parquet", first_batch.select(["doc_id"]).schema, filesystem=fs
            ) as id_file,
        ):
            offset_file.write(np.zeros(1, _OFFSET_DTYPE))
            for batch in chain([first_batch], batches):
                id_file.write(batch.select(["doc_id"]))
                for start, end in chunk_bounds(lengths(batch["text"]), 4 * MIB):
                    token_ids, offsets = vocabulary.encode(batch["text"][start:end])
                    token_file.write(
                        np.insert(token_ids.astype(token_dtype), offsets[1:], end_id)
                    )
                    end_offsets = n_tokens + offsets[1:] + np.arange(1, len(offsets))
                    offset_file.write(end_offsets.astype(_OFFSET_DTYPE))
                    n_docs, n_tokens = n_docs + len(end_offsets), int(end_offsets[-1])
        yield [partition_id], [name], [token_dtype], [n_docs], [n_tokens]

    rows = docs.select(
        as_column(doc_id).cast("long").alias("doc_id"), utf8(text).alias("text")
    )
    total_bytes = (
        rows.agg(F.sum(F.length("text") + _OFFSET_DTYPE.itemsize)).first()[0] or 0
    )
    n_partitions = max(
        total_bytes // part_bytes + 1, spark.sparkContext.defaultParallelism
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    # Duplicate rows can be written in any order, so use the source partition ID to spread them across partitions.
    sorted_rows = rows.repartitionByRange(
        n_partitions, *sort_keys, F.spark_partition_id()
    ).sortWithinPartitions(*sort_keys)
    parts = materialize_as_parquet(
        map_batches(
            sorted_rows,
            write_partition,
            "part int, name string, dtype string, n_docs long, n_tokens long",
        )
    )
    totals = with_running_totals(
        parts, ["part"], {"doc_base": "n_docs", "token_base": "n_tokens"}
    )
    base_offsets = {
        "doc_base": F.col("doc_base") - F.col("n_docs"),
        "token_base": F.col("token_base") - F.col("n_tokens"),
    }
    totals.withColumns(base_offsets).write.parquet(join_path(folder, MANIFEST))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `token_ids`.

    `token_ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers. Files on a
    mounted file system are memory-mapped; other files are accessed with range reads.
    """
    base_uri = _qualify_path(spark, folder)

    def read_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = _resolve_filesystem(f"{base_uri}/{part['name']}")
            open_file = (
                pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
            )
            with (
                open_file(f"{path}.tokens") as token_file,
                open_file(f"{path}.offsets") as offset_file,
                pq.ParquetFile(f"{path}.parquet", filesystem=fs) as id_file,
            ):
                doc_ids = id_file.read()["doc_id"].combine_chunks()
                offsets = _read_array_slice(
                    offset_file, _OFFSET_DTYPE, 0, part["n_docs"] + 1
                ).astype(np.int64)
                for start, end in chunk_bounds(np.diff(offsets), MIB):
                    bounds = offsets[start : end + 1]
                    token_ids = _read_array_slice(
                        token_file, np.dtype(part["dtype"]), bounds[0], bounds[-1]
                    )
                    token_column = id_column(token_ids, bounds - bounds[0], packed)
                    yield doc_ids[start:end], part["token_base"] + bounds[:-1], np.diff(
                        bounds
                    ), token_column

    manifest = spark.read.parquet(join_path(folder, MANIFEST))
    schema = (
        f"doc_id long, start long, n_tokens long, token_ids {id_column_type(packed)}"
    )
    return map_batches(
        manifest.repartitionByRange(max(manifest.count(), 1), "part"),
        read_partitions,
        schema,
    )


def _read_array_slice(
    file: pa.NativeFile, dtype: np.dtype, start: int, end: int
) -> np.ndarray:
    file.seek(start * dtype.itemsize)
    return np.frombuffer(file.read_buffer((end - start) * dtype.itemsize), dtype)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    fs, path = hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow file system and path."""
    scheme = urlsplit(uri).scheme
    if scheme == "file":
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(
        uri.replace("s3a:", "s3:", 1) if scheme == "s3a" else uri
    )
