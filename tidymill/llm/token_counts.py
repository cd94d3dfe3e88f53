"""Exact BPE token counting with vectorized merges over ragged arrays.

Thousands of pre-tokens are concatenated into one symbol array. In each step, every pre-token merges its own
lowest-ranked pair. A pre-token with no mergeable pair is removed, and its remaining symbols are counted as its tokens.

A very long pre-token would need one step for each of thousands of ranks. To avoid this, it is periodically split
between symbols that no later merge can join, and the parts are processed as independent sequences.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tidymill.llm.batches import MIB, lengths, map_rows, utf8
from tidymill.llm.ragged import offsets_of, row_sums, run_starts
from tidymill.llm.vocabularies import PieceCache, Vocabulary

_NO_MERGE = np.iinfo(np.int32).max
_STEPS_BETWEEN_SPLITS = 32


class MergeTable:
    """The alphabet and ranked merges of a byte-level BPE model, stored as arrays."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("token counting needs a plain byte-level BPE model")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = ByteLevel.alphabet()
        self._inner, self._final = np.zeros((2, max(map(ord, alphabet)) + 1), np.int64)
        for character in alphabet:
            if character not in vocab or character + suffix not in vocab:
                raise ValueError("token counting needs a token for every byte")
            self._inner[ord(character)], self._final[ord(character)] = (
                vocab[character],
                vocab[character + suffix],
            )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        sort_order = np.argsort(pairs)
        self._pairs = np.append(pairs[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Count the tokens in each pre-token. Pre-tokens must be non-empty and use the byte-level alphabet."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        is_last = np.zeros(len(code_points), bool)
        is_last[np.cumsum(sizes) - 1] = True
        symbols = np.where(is_last, self._final[code_points], self._inner[code_points])
        ranks = self._rank_after(symbols, is_last, np.arange(len(symbols)))

        counts = np.zeros_like(sizes)
        pre_token_ids = np.arange(len(sizes))
        steps = 0
        while len(pre_token_ids):
            steps += 1
            if steps % _STEPS_BETWEEN_SPLITS == 0:
                is_last[:-1] |= ~self._may_join(symbols[:-1], symbols[1:])
                ends = np.flatnonzero(is_last)
                pre_token_ids = np.repeat(pre_token_ids, sizes)[ends]
                sizes = np.diff(ends, prepend=-1)
            offsets = offsets_of(sizes)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, sizes)
            keep_mask = target_ranks != _NO_MERGE
            positions = _drop_overlaps(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[positions] = self._merged[ranks[positions]]
            is_last[positions] = is_last[positions + 1]
            keep_mask[positions + 1] = False
            done = min_ranks == _NO_MERGE
            np.add.at(counts, pre_token_ids[done], sizes[done])
            pre_token_ids = pre_token_ids[~done]
            sizes = (sizes - np.diff(np.searchsorted(positions, offsets)))[~done]

            # Recompute ranks only for the pairs on either side of a merged symbol; the rest are unchanged.
            ranks[positions] = -1
            symbols = symbols[keep_mask]
            is_last = is_last[keep_mask]
            ranks = ranks[keep_mask]
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate(
                [merged_positions, merged_positions[merged_positions > 0] - 1]
            )
            ranks[stale_positions] = self._rank_after(symbols, is_last, stale_positions)
        return counts

    def _rank_after(
        self, symbols: np.ndarray, is_last: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            (self._pairs[indices] == pairs) & ~is_last[positions],
            self._ranks[indices],
            _NO_MERGE,
        )

    def _may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        return (
            self._joinable.take(np.searchsorted(self._joinable, pairs), mode="clip")
            == pairs
        )

    @cached_property
    def _joinable(self) -> np.ndarray:
        """Sorted symbol pairs that can be adjacent across a merge boundary, directly or as parts of larger symbols."""
        left_ids, right_ids = (
            side.tolist() for side in np.divmod(self._pairs[:-1], 2**32)
        )
        merged_ids = self._merged[self._ranks[:-1]].tolist()
        get_suffixes = _edge_symbols(merged_ids, right_ids)
        get_prefixes = _edge_symbols(merged_ids, left_ids)
        boundaries = zip(
            map(get_suffixes, left_ids), map(get_prefixes, right_ids), strict=True
        )
        return np.unique(
            [
                suffix << 32 | prefix
                for left, right in boundaries
                for suffix in left
                for prefix in right
            ]
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns with the `n_bytes` and `n_tokens` of its text, using a byte-level BPE tokenizer.

    Counts match the `tokenizers` library with `add_special_tokens=False`. The library's normalizer and pre-tokenizer
    are used, but its model is not. A special token in the text counts as one token. Null and empty texts count as 0,
    long texts are not truncated, duplicate rows are preserved, and no shuffle is required.
    """
    vocabulary = Vocabulary(tokenizer_file)
    config = json.loads(vocabulary.definition)
    merge_table = MergeTable(config["model"])
    special_pattern = _special_token_pattern(config["added_tokens"])

    def count_piece_tokens(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        normalizer = vocabulary.tokenizer.normalizer
        pre_tokenizer = vocabulary.tokenizer.pre_tokenizer
        pre_tokens, offsets, special_counts = [], [0], []
        for piece in pieces:
            parts = special_pattern.split(piece)
            for part in (
                parts if normalizer is None else map(normalizer.normalize_str, parts)
            ):
                pre_tokens += [
                    pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(part)
                ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        return row_sums(
            merge_table.count(pre_tokens), np.array(offsets)
        ) + special_counts, np.ones(len(pieces), np.int64)

    piece_cache = PieceCache(count_piece_tokens)

    def count_bytes_and_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return lengths(texts), row_sums(*piece_cache.apply(texts))

    return map_rows(
        docs,
        [utf8(text)],
        count_bytes_and_tokens,
        "n_bytes long, n_tokens long",
        keep,
        chunk_size=4 * MIB,
    )


def _edge_symbols(
    merged_ids: list[int], child_ids: list[int]
) -> Callable[[int], set[int]]:
    """Given each merge's left (or right) child, return a lookup of a symbol's possible prefix (or suffix) symbols."""
    children_by_symbol = defaultdict(list)
    for symbol, child in zip(merged_ids, child_ids, strict=True):
        children_by_symbol[symbol].append(child)

    @cache
    def collect_edge_symbols(symbol: int) -> set[int]:
        return {symbol}.union(*map(collect_edge_symbols, children_by_symbol[symbol]))

    return collect_edge_symbols


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Drop overlapping merges, as in `aaaa`, by keeping the first, third, etc. of each run of consecutive positions."""
    indices = np.arange(len(positions))
    run_start_indices = np.maximum.accumulate(
        np.where(run_starts(positions - indices), indices, 0)
    )
    return positions[(indices - run_start_indices) % 2 == 0]


def _special_token_pattern(added_tokens: list[dict]) -> re.Pattern:
    if any(
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError("token counting needs added tokens that match literally")
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
