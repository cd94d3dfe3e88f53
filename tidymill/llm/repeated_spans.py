"""Exact substring deduplication with per-shard suffix arrays.

A *window* is a substring of `min_bytes` bytes. A global suffix array would make equal windows adjacent, but cannot be
built at scale, and sharding by document would require comparing every pair of shards. The corpus is therefore sharded
by content:

1. A window's *anchor* (its minimizer) is the smallest hash among its substrings of half its length, so equal windows
   have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor occurs only once in the corpus cannot contain a duplicate. All other segments are sharded by
   anchor; a frequent anchor is salted across as many shards as it needs.
3. Each shard builds a suffix array and a longest common prefix (LCP) array to find duplicate windows within the shard.
4. Each shard of a salted anchor emits its distinct windows as a sorted run. The runs are merged by binary search to
   find duplicate windows across shards.

Hashes are used only for partitioning. Every duplicate is confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column, as_columns
from tidymill.llm.batches import (
    MIB,
    SPANS_TYPE,
    chunk_bounds,
    lengths,
    map_batches,
    map_groups,
    map_rows,
    numpy_columns,
    text_key,
    passthrough_columns,
)
from tidymill.llm.ragged import (
    binary_array,
    flat_bytes,
    merge_spans,
    concat_ranges,
    row_indices,
    run_starts,
    span_lists,
)
from tidymill.llm.suffix_arrays import lcp_array, suffix_array
from tidymill.llm.words import (
    GOLDEN_RATIO_64,
    deterministic_random,
    mix64,
    sliding_uint64,
)
from tidymill.operators.combine import merge
from tidymill.storage import materialize_as_parquet

_BLOCK_WINDOWS = 2**14
_BUCKETS_PER_SHARD = 64
_OUTPUTS = {
    "n_bytes": "long",
    "n_removed": "long",
    "spans": SPANS_TYPE,
    "remaining": "binary",
}


class AnchorSegmenter:
    """Splits texts into segments using a rolling hash and a sliding-window minimum."""

    def __init__(self, window_size: int):
        self._window = window_size
        self._gram = (window_size + 1) // 2
        size = _BLOCK_WINDOWS + window_size
        self._byte_values = deterministic_random(256, seed=2)
        self._powers = np.cumprod(np.full(size, GOLDEN_RATIO_64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
        )
        self._places = np.arange(size)
        self._place_mask = 2 ** size.bit_length() - 1

    def segments(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield a four-row array per block: each segment's anchor, start, window count and anchor occurrence count."""
        data = np.frombuffer(text, np.uint8)
        for block_start in range(0, len(data) - self._window + 1, _BLOCK_WINDOWS):
            hashes = self._gram_hashes(
                data[block_start : block_start + _BLOCK_WINDOWS + self._window - 1]
            )
            minima = hashes & ~self._place_mask | self._places[: len(hashes)]
            width = 1
            grams_per_window = self._window - self._gram + 1
            while width < grams_per_window:
                step = min(width, grams_per_window - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            change_points = np.flatnonzero(run_starts(minima))
            anchors = hashes[minima[change_points] & self._place_mask]
            # In periodic text the minimum changes position but not value, so the whole region forms one segment.
            runs = np.append(np.flatnonzero(run_starts(anchors)), len(change_points))
            bounds = np.append(change_points, len(minima))[runs] + block_start
            yield np.array(
                [
                    anchors[runs[:-1]],
                    bounds[:-1],
                    bounds[1:] - bounds[:-1],
                    runs[1:] - runs[:-1],
                ]
            )

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            self._byte_values.take(data) * self._powers[: len(data)],
            out=prefix_sums[1:],
        )
        gram_sums = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return (gram_sums * self._inverse_powers[: len(gram_sums)]).view(np.int64)


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = MIB // 2,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once in the input.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All occurrences are removed,
    including the first. Returns the `keep` columns, `n_bytes` of the UTF-8 text, `n_removed`, the maximal removed
    `spans` as half-open byte ranges, and the `remaining` bytes. With `whole_characters`, spans are expanded to UTF-8
    character boundaries so that `remaining` can be cast to a string.

    A null text has zero bytes and remains null. Duplicate rows are preserved and count as separate occurrences of their
    text. IDs do not affect matching, so they may be null or duplicated.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    keep_cols = passthrough_columns(keep, _OUTPUTS)
    keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    rows = docs.select(*as_columns(keep_cols), as_column(text).cast("binary")).toDF(
        *keep_aliases, "text"
    )
    rows = rows.withColumn("text_key", text_key("text"))

    texts, with_text = _distinct_texts(rows, keep_aliases, min_bytes)
    candidates = _candidate_segments(
        with_text(texts).select("text_no", "copies", "text"), min_bytes, shard_bytes
    )
    segments = _extract_segments(
        with_text(texts.join(candidates, "text_no")), min_bytes
    )
    repeats = texts.join(
        _find_repeats(segments, min_bytes, shard_bytes), "text_no"
    ).select("text_key", "found")

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> tuple:
        return _remove_spans(texts, spans, whole_characters)

    schema = ", ".join(f"{name} {data_type}" for name, data_type in _OUTPUTS.items())
    result = map_rows(
        rows.join(repeats, "text_key", "left"),
        ["text", "found"],
        remove_batch_spans,
        schema,
        keep_aliases,
    )
    return result.toDF(*keep_cols, *_OUTPUTS)


def _distinct_texts(
    rows: DataFrame, keep_aliases: Sequence[str], min_bytes: int
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return `text_no` and `copies` per distinct text of at least `min_bytes`, and a function that joins `text` back.

    One representative row is selected per text. Every join with `rows` uses only `text_key` as the join key and
    references all of its columns, so Spark shuffles the corpus once and reuses the exchange. If every row of a text has
    an exact duplicate, no filter can select just one, so those texts are deduplicated and materialized separately.
    """
    row_hash = F.xxhash64(F.to_json(F.struct("text_key", *keep_aliases)))
    texts = materialize_as_parquet(
        rows.filter(F.length("text") >= min_bytes)
        .groupBy("text_key", row_hash.alias("row_hash"))
        .count()
        .groupBy("text_key")
        .agg(
            F.sum("count").alias("copies"),
            F.min(F.when(F.col("count") == 1, F.col("row_hash"))).alias("chosen"),
        )
        .withColumn("text_no", F.monotonically_increasing_id())
    )

    def join_representatives(df: DataFrame) -> DataFrame:
        # Compare with XOR because Spark would make a plain equality part of the join key.
        return (
            rows.join(df, "text_key")
            .filter(row_hash.bitwiseXOR(F.col("chosen")) == 0)
            .drop(*keep_aliases)
        )

    fallback_keys = texts.filter(F.col("chosen").isNull()).select("text_key")
    if fallback_keys.isEmpty():
        return texts, join_representatives
    fallback_texts = materialize_as_parquet(
        rows.join(materialize_as_parquet(fallback_keys), "text_key")
        .select("text_key", "text")
        .distinct()
    )
    return texts, lambda df: join_representatives(df).unionByName(
        fallback_texts.join(df, "text_key")
    )


def _candidate_segments(
    texts: DataFrame, window_size: int, shard_bytes: int
) -> DataFrame:
    """Return each text's `segments` whose anchor occurs more than once, along with the anchor's shard count."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        segmenter = AnchorSegmenter(window_size)
        for batch in batches:
            text_ids, copies = numpy_columns(batch, "text_no", "copies")
            for lo, hi in chunk_bounds(lengths(batch["text"]), MIB):
                text_segments = [
                    np.hstack(list(segmenter.segments(text)))
                    for text in batch["text"][lo:hi].to_pylist()
                ]
                rows = np.repeat(
                    np.arange(lo, hi), [segments.shape[1] for segments in text_segments]
                )
                anchor, start, n_windows, occurrences = np.hstack(text_segments)
                yield anchor, text_ids[
                    rows
                ], start << 16 | n_windows, occurrences * copies[rows] > 1

    segments = map_batches(
        texts, segment_batches, "anchor long, text_no long, extent long, recurs boolean"
    )
    start = F.shiftright("extent", 16)
    n_windows = F.col("extent").bitwiseAND(2**16 - 1)
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("uses"),
            F.sum(n_windows + window_size).alias("size"),
        )
        .filter(F.col("uses") > 1)
        .select("anchor", F.ceil(F.col("size") / shard_bytes).alias("spread"))
    )
    segment = F.struct(
        "anchor", "spread", start.alias("start"), n_windows.alias("windows")
    )
    return (
        merge(segments, repeated_anchors, ["anchor"])
        .groupBy("text_no")
        .agg(F.collect_list(segment).alias("segments"))
    )


def _extract_segments(texts: DataFrame, window_size: int) -> DataFrame:
    def with_bytes(segment: Column) -> Column:
        return segment.withField(
            "bytes",
            F.substring("text", segment.start + 1, segment.windows + window_size - 1),
        )

    extracted = texts.select(
        "text_no", "copies", F.transform("segments", with_bytes).alias("segments")
    )
    shard = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("text_no", "start"), F.col("spread"))
    )
    # Only salted anchors are needed downstream, to merge their shards.
    anchor = F.when(F.col("spread") > 1, F.col("anchor")).otherwise(0)
    return extracted.select("*", F.inline("segments")).select(
        shard.alias("shard"),
        anchor.alias("anchor"),
        "spread",
        "text_no",
        "copies",
        "start",
        "bytes",
    )


def _find_repeats(segments: DataFrame, window_size: int, shard_bytes: int) -> DataFrame:
    """Return each text's repeated spans in the `found` column, unsorted and not yet merged."""
    schema = "bucket long, text_no long, start long, end long, shard long, place long, window binary"
    findings = map_groups(
        segments,
        "shard",
        [],
        lambda shard: _search_shard(shard, window_size),
        schema,
        shard_bytes,
    )
    spans = map_groups(
        findings,
        "bucket",
        ["shard", "place"],
        _merge_shards,
        "text_no long, start long, end long",
    )
    return spans.groupBy("text_no").agg(
        F.collect_list(F.struct("start", "end")).alias("found")
    )


def _search_shard(shard: pa.RecordBatch, window_size: int) -> tuple:
    """Return the spans repeated within a shard, followed by the distinct windows of its salted anchors in suffix order.

    Span rows have an empty `window` column and are bucketed by text ID. Window rows are bucketed by content hash.
    """
    text_ids, starts, anchors, shard_counts, shard_ids, copies = numpy_columns(
        shard, "text_no", "start", "anchor", "spread", "shard", "copies"
    )
    encoded = shard["bytes"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), flat_bytes(encoded.dictionary)
    segment_ids = row_indices(offsets)

    suffixes = suffix_array(np.frombuffer(data, np.uint8))
    group_ids = np.cumsum(lcp_array(data, suffixes, window_size) < window_size)
    is_window = suffixes + window_size <= offsets[1:][segment_ids[suffixes]]
    suffixes = suffixes[is_window]
    group_ids = group_ids[is_window]
    occurrences = np.bincount(
        group_ids, np.bincount(codes, copies)[segment_ids[suffixes]]
    )

    is_repeat = np.zeros(len(data), bool)
    is_repeat[suffixes[occurrences[group_ids] > 1]] = True
    repeat_starts = np.flatnonzero(is_repeat)
    is_run_start = run_starts(
        repeat_starts + segment_ids[repeat_starts] - np.arange(len(repeat_starts))
    )
    first_starts = repeat_starts[is_run_start]
    last_starts = repeat_starts[np.roll(is_run_start, -1)]
    run_offsets = np.searchsorted(first_starts, offsets)
    run_indices = concat_ranges(run_offsets[codes], np.diff(run_offsets)[codes])
    span_rows = np.repeat(np.arange(len(codes)), np.diff(run_offsets)[codes])

    segment_rows = np.unique(codes, return_index=True)[1]
    window_starts = suffixes[
        run_starts(group_ids) & (shard_counts[segment_rows] > 1)[segment_ids[suffixes]]
    ]
    window_rows = segment_rows[segment_ids[window_starts]]
    windows = sliding_window_view(np.frombuffer(data, np.uint8), window_size)[
        window_starts
    ]
    sub_buckets = _window_hashes(data, window_starts, window_size) % (
        shard_counts[window_rows] * _BUCKETS_PER_SHARD
    )

    rows = np.r_[span_rows, window_rows]
    shift = starts[rows] - offsets[codes[rows]]
    positions = np.r_[np.zeros(len(run_indices), np.int64), np.arange(len(windows) + 1)]
    return (
        np.r_[text_ids[span_rows], anchors[window_rows] ^ sub_buckets],
        text_ids[rows],
        np.r_[first_starts[run_indices], window_starts] + shift,
        np.r_[last_starts[run_indices], window_starts] + shift + window_size,
        np.r_[np.zeros(len(run_indices), np.int64), shard_ids[window_rows]],
        positions[:-1],
        binary_array(windows.ravel(), positions * window_size),
    )


def _window_hashes(data: bytes, starts: np.ndarray, window_size: int) -> np.ndarray:
    view = sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, window_size, 8):
        hashes = mix64(
            hashes + (view[starts + offset] << 8 * max(offset + 8 - window_size, 0))
        )
    return hashes.view(np.int64)


def _merge_shards(findings: pa.RecordBatch) -> tuple:
    """Merge the spans found within shards with the windows that occur in more than one shard."""
    text_ids, starts, ends, buckets, shard_ids = numpy_columns(
        findings, "text_no", "start", "end", "bucket", "shard"
    )
    data, offsets = flat_bytes(findings["window"])
    is_repeat = np.diff(offsets) == 0
    rows = np.flatnonzero(~is_repeat)
    if len(rows):
        windows = np.frombuffer(data, f"S{len(data) // len(rows)}")
        bounds = np.flatnonzero(run_starts(buckets[rows]) | run_starts(shard_ids[rows]))
        runs = [
            (windows[start:end], rows[start:end])
            for start, end in pairwise([*bounds, len(rows)])
        ]
        _merge_runs(runs, is_repeat)
    unique_ids, text_indices = np.unique(text_ids[is_repeat], return_inverse=True)
    text_indices, starts, ends = merge_spans(
        text_indices, starts[is_repeat], ends[is_repeat]
    )
    return unique_ids[text_indices], starts, ends


def _merge_runs(
    runs: list[tuple[np.ndarray, np.ndarray]], is_repeat: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of distinct (windows, rows), setting `is_repeat` for rows whose window is in multiple runs."""
    if len(runs) == 1:
        return runs[0]
    left, left_rows = _merge_runs(runs[: len(runs) // 2], is_repeat)
    right, right_rows = _merge_runs(runs[len(runs) // 2 :], is_repeat)
    indices = np.searchsorted(left, right)
    is_new = left.take(indices, mode="clip") != right
    is_repeat[left_rows[indices[~is_new]]] = is_repeat[right_rows[~is_new]] = True
    return np.insert(left, indices[is_new], right[is_new]), np.insert(
        left_rows, indices[is_new], right_rows[is_new]
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, whole_characters: bool) -> tuple:
    data, offsets = flat_bytes(texts)
    data = np.frombuffer(data, np.uint8)
    rows = np.repeat(np.arange(len(texts)), lengths(spans))
    starts, ends = (
        offsets[rows] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    rows, starts, ends = merge_spans(rows, starts, ends)
    n_removed = np.bincount(rows, ends - starts, len(texts)).astype(np.int64)
    run_lengths = np.diff(np.r_[0, np.column_stack([starts, ends]).ravel(), len(data)])
    remaining_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    remaining = binary_array(remaining_bytes, offsets - np.r_[0, np.cumsum(n_removed)])
    nullable_indices = pa.array(
        np.arange(len(texts)), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
    spans = span_lists(rows, starts - offsets[rows], ends - offsets[rows], len(texts))
    return np.diff(offsets), n_removed, spans, remaining.take(nullable_indices)
