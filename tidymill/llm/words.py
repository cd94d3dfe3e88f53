"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidymill.llm.ragged import (
    binary_array,
    flat_bytes,
    offsets_of,
    concat_ranges,
    row_sums,
)

_SPACE = string.whitespace.encode()
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)

# Lookup tables that map each byte to a class. A word is a maximal run of bytes of the same nonzero class.
NON_WHITESPACE = bytes(byte not in _SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte in _ALPHANUMERIC for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    non_space + alnum
    for non_space, alnum in zip(NON_WHITESPACE, ALPHANUMERIC, strict=True)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def deterministic_random(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and NumPy versions."""
    return mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + (seed << 32)) * GOLDEN_RATIO_64
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded 8-byte window at each offset from 0 through `len(data)` as a little-endian integer."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


class Words(NamedTuple):
    """Word spans for a batch of texts.

    Word `j` is `data[starts[j] : ends[j]]`. Text `i` starts at byte `text_starts[i]` and at word `offsets[i]`.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, class_table: bytes, fold_case: bool = True) -> Words:
    """Split `texts` into words using a byte class lookup table. `fold_case` lowercases ASCII letters only."""
    data, text_starts = flat_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.empty(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    return Words(
        data.lower() if fold_case else data,
        text_starts,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
    )


def word_array(words: Words) -> pa.Array:
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    return binary_array(words.data, boundaries).take(
        np.arange(0, len(boundaries) - 1, 2)
    )


def word_hashes(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over all of its bytes."""
    view = sliding_uint64(words.data)

    def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_RATIO_64
        )

    sizes = words.ends - words.starts
    hashes = hash_chunks(words.starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    hashes[long_words] += row_sums(
        hash_chunks(words.starts[word_idx] + offsets, sizes[word_idx] - offsets),
        offsets_of(extra_chunks),
    )
    return hashes


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each row and their offsets. Sorts each row of `values` in place."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    indices = np.flatnonzero(is_first[:-1])
    return values[indices], np.searchsorted(indices, offsets)
