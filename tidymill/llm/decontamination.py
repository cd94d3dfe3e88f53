"""Benchmark contamination detection using one FM-index per shard of training text.

Each task splits its documents into shards, indexes the words in each shard, and runs a backward search for every
benchmark window (word n-gram). Matches are located through a sampled suffix array and merged into spans. The corpus
is never shuffled, and words are compared by value rather than by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column, as_columns
from tidymill.llm.batches import MIB, SPANS_TYPE, map_rows, passthrough_columns, utf8
from tidymill.llm.fm_index import PADDING, FMIndex
from tidymill.llm.ragged import (
    list_array,
    merge_spans,
    offsets_of,
    concat_ranges,
    row_indices,
    span_lists,
)
from tidymill.llm.words import ALPHANUMERIC, Words, split_words, word_array
from tidymill.operators.ordering import with_running_totals
from tidymill.storage import materialize_as_parquet

_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_OUTPUTS = {
    "n_words": "long",
    "n_hit": "long",
    "spans": SPANS_TYPE,
    "item_ids": "array<string>",
}


class BenchmarkWindows:
    """Distinct word n-grams of a benchmark block, dictionary-encoded per block and mapped to their source items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = split_words(texts, ALPHANUMERIC)
        encoded = word_array(words).dictionary_encode()
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        word_counts = np.diff(words.offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        item_idx = np.repeat(np.arange(len(texts)), window_counts)
        word_idx = concat_ranges(
            words.offsets[:-1] + np.minimum(word_counts, window), window_counts
        )[:, None] - np.arange(window, 0, -1)
        ngrams = np.where(
            word_idx >= words.offsets[item_idx, None],
            symbols.take(word_idx, mode="clip"),
            PADDING,
        )

        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._phrases, window_idx, frequencies = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        self._items = item_idx[np.argsort(window_idx.ravel())]
        self._item_offsets = offsets_of(frequencies)

    def search(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the document, window, first-word and last-word indices of every match in a shard."""
        # Prepend the benchmark vocabulary so that its words get the same IDs in every shard.
        encoded = pa.concat_arrays(
            [self._vocabulary, word_array(words)]
        ).dictionary_encode()
        symbols = encoded.indices.to_numpy()[len(self._vocabulary) :] + _FIRST_WORD
        index = FMIndex(
            np.insert(symbols, words.offsets[1:], _END_OF_DOCUMENT),
            len(encoded.dictionary) + _FIRST_WORD,
        )
        window_idx, positions = index.find(self._phrases)
        doc_idx = (
            np.searchsorted(
                words.offsets + np.arange(len(words.offsets)), positions, side="right"
            )
            - 1
        )
        window_sizes = (self._phrases != PADDING).sum(axis=1)
        return (
            doc_idx,
            window_idx,
            positions - doc_idx,
            positions - doc_idx + window_sizes[window_idx] - 1,
        )

    def items_of(
        self, doc_idx: np.ndarray, window_idx: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (document index, item ID) pairs for the given window matches."""
        doc_idx, window_idx = np.divmod(np.unique(doc_idx << 32 | window_idx), 2**32)
        item_counts = np.diff(self._item_offsets)[window_idx]
        item_idx = self._items[
            concat_ranges(self._item_offsets[window_idx], item_counts)
        ]
        doc_idx, item_idx = np.divmod(
            np.unique(np.repeat(doc_idx, item_counts) << 32 | item_idx), 2**32
        )
        return doc_idx, self._item_ids.take(item_idx)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = 2 * MIB,
    block_bytes: int = 2 * MIB,
) -> DataFrame:
    """Match each row of `docs` against all benchmark n-grams of `window` words. Shorter items form a single n-gram.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Returns the `keep`
    columns and:

    - `n_words`, the word count, and `n_hit`, the number of words covered by a match;
    - `spans`, the half-open UTF-8 byte ranges to delete in order to remove the matches;
    - `item_ids`, the distinct IDs of the matching items, as sorted strings;
    - `contaminated`, true if there are matches and they cover at least `min_percent` of the words.

    The benchmark is sent to tasks in blocks smaller than `block_bytes` plus one item, with one pass over `docs` per
    block. Null and empty texts in either input have no words. Items with a null ID match but are not listed, and an
    empty benchmark matches nothing. Duplicate rows are preserved, and texts longer than `shard_bytes` are not split.
    """
    keep_cols = passthrough_columns(keep, [*_OUTPUTS, "contaminated"])
    keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    matches_df = docs.select(*as_columns(keep_cols), utf8(text)).toDF(
        *keep_aliases, "text"
    )
    matches_df = matches_df.withColumns(
        {name: F.array().cast(_OUTPUTS[name]) for name in ("spans", "item_ids")}
    )
    for block, is_last in _iter_benchmark_blocks(
        benchmark, item_id, item_text, block_bytes
    ):
        windows = BenchmarkWindows(
            block["item_id"].combine_chunks(), block["text"].combine_chunks(), window
        )
        matches_df = _add_matches(
            matches_df,
            windows,
            keep_aliases if is_last else [*keep_aliases, "text"],
            shard_bytes,
        )
        matches_df = matches_df if is_last else materialize_as_parquet(matches_df)
    hit_count = F.col("n_hit")
    word_count = F.col("n_words")
    return matches_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "contaminated": (hit_count > 0)
            & (100 * hit_count >= min_percent * word_count),
        }
    ).toDF(*keep_cols, *_OUTPUTS, "contaminated")


def _iter_benchmark_blocks(
    benchmark: DataFrame, item_id: str, text: str, block_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield `(table, is_last)` for each block of benchmark items. At least one block is always yielded."""
    items_df = benchmark.select(
        as_column(item_id).cast("string").alias("item_id"), utf8(text).alias("text")
    )
    sized_df = items_df.withColumn(
        "size", F.length("text") + F.octet_length(F.concat_ws("", "item_id")) + 1
    )
    if (sized_df.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        yield items_df.toArrow(), True
        return
    running_totals_df = with_running_totals(
        sized_df, [F.xxhash64("item_id", "text")], {"end": "size"}
    )
    blocks_df = running_totals_df.withColumn(
        "block", F.floor((F.col("end") - F.col("size")) / block_bytes)
    )
    block_ids = [
        block_id for (block_id,) in blocks_df.select("block").distinct().collect()
    ]
    for block_id in block_ids:
        yield blocks_df.filter(F.col("block") == block_id).select(
            "item_id", "text"
        ).toArrow(), block_id == block_ids[-1]


def _add_matches(
    matches_df: DataFrame,
    benchmark: BenchmarkWindows,
    keep: Sequence[str],
    shard_bytes: int,
) -> DataFrame:
    """Merge one block's matches into the `spans` and `item_ids` accumulated from previous blocks."""

    def match_shard(
        texts: pa.Array, prev_spans: pa.Array, prev_item_ids: pa.Array
    ) -> tuple:
        words = split_words(texts, ALPHANUMERIC)
        doc_idx, window_idx, first_words, last_words = benchmark.search(words)

        item_doc_idx, item_ids = benchmark.items_of(doc_idx, window_idx)
        item_doc_idx = np.concatenate(
            [item_doc_idx, row_indices(prev_item_ids.offsets.to_numpy())]
        )
        doc_order = np.argsort(item_doc_idx)
        item_ids = pa.concat_arrays([item_ids, prev_item_ids.flatten()]).take(doc_order)

        span_doc_idx = row_indices(prev_spans.offsets.to_numpy())
        starts, ends = (
            np.searchsorted(
                words.starts, words.text_starts[span_doc_idx] + bounds.to_numpy()
            )
            for bounds in prev_spans.flatten().flatten()
        )
        doc_idx, starts, ends = merge_spans(
            np.r_[doc_idx, span_doc_idx],
            np.r_[first_words, starts],
            np.r_[last_words + 1, ends],
        )
        doc_offsets = words.text_starts[doc_idx]
        return (
            np.diff(words.offsets),
            np.bincount(doc_idx, ends - starts, len(texts)).astype(np.int64),
            span_lists(
                doc_idx,
                words.starts[starts] - doc_offsets,
                words.ends[ends - 1] - doc_offsets,
                len(texts),
            ),
            list_array(item_doc_idx[doc_order], item_ids, len(texts)),
        )

    output_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUTS.items()
    )
    return map_rows(
        matches_df,
        ["text", "spans", "item_ids"],
        match_shard,
        output_ddl,
        keep,
        shard_bytes,
    )
