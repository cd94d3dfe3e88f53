"""MinHash signatures of word shingles, LSH bands, and odd sketches (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch hashes every MinHash sample to one bit and stores the parity. Samples shared by two documents cancel in
the XOR of their sketches, so the Hamming distance estimates how many differ. This needs only a few bits per sample,
and the estimate is more accurate for more similar documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidymill.llm.ragged import (
    binary_array,
    flat_bytes,
    offsets_of,
    concat_ranges,
    row_sums,
)
from tidymill.llm.words import (
    NON_WHITESPACE,
    GOLDEN_RATIO_64,
    distinct_per_row,
    deterministic_random,
    mix64,
    split_words,
    word_hashes,
)

# The sketch test accepts a pair at the threshold unless its estimate is this many standard deviations too low.
_SAFETY_FACTOR = 5
# Upper bound on the probability that LSH banding misses a pair at the threshold.
_BAND_MISS_PROBABILITY = 1e-5


@dataclass(frozen=True)
class Similarity:
    """Match texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent` / 100.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words has
    one shingle, and a text without words has none. The other fields tune the search cost, not the match criterion.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    bands: int = 32
    sketch_words: int = 8

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and 0 < self.bands <= self.samples
            and self.shingle_words > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def band_rows(self) -> int:
        """The largest band size whose miss probability at the threshold is below `_BAND_MISS_PROBABILITY`, or 1."""
        band_sizes = range(1, self.samples // self.bands + 1)
        threshold = self.percent / 100
        return max(
            (
                rows
                for rows in band_sizes
                if (1 - threshold**rows) ** self.bands < _BAND_MISS_PROBABILITY
            ),
            default=1,
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and per-text offsets."""
        words = split_words(texts, NON_WHITESPACE)
        word_counts = np.diff(words.offsets)
        padding = self.shingle_words - 1
        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        padded_hashes = np.zeros(words.offsets[-1] + padding * len(texts), np.uint64)
        padded_hashes[concat_ranges(starts, word_counts)] = word_hashes(words)
        shingles = np.zeros(len(padded_hashes) - padding, np.uint64)
        for position in range(self.shingle_words):
            shingles = (
                shingles * GOLDEN_RATIO_64
                + padded_hashes[position : position + len(shingles)]
            )
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - padding, 1), 0
        )
        return distinct_per_row(
            mix64(shingles[concat_ranges(starts, shingle_counts)]),
            offsets_of(shingle_counts),
        )

    def sign(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return the distinct shingle count, LSH band keys and odd sketch of each text."""
        shingles, offsets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32) | 1
        starts = offsets[non_empty]
        minhashes = np.zeros((self.samples, len(texts)), np.uint64)
        # Multiplying by an odd number permutes the odd 32-bit integers.
        for row, multiplier in zip(
            minhashes,
            deterministic_random(self.samples, seed=3).astype(np.uint32) | 1,
            strict=True,
        ):
            row[non_empty] = np.minimum.reduceat(values * multiplier, starts)
        minhashes = mix64(minhashes.T + deterministic_random(self.samples, seed=4))

        rows = np.arange(len(texts) + 1)
        n_bits = 64 * self.sketch_words
        band_keys = (
            minhashes[:, : self.bands * self.band_rows]
            .reshape(-1, self.band_rows)
            .sum(axis=1)
            .view(np.int64)
        )
        bit_positions = rows[:-1, None] * n_bits + (
            (minhashes >> 32) * n_bits >> 32
        ).astype(np.int64)
        sketches = np.packbits(
            np.bincount(bit_positions.ravel(), minlength=len(texts) * n_bits) & 1
        )
        bands = pa.ListArray.from_arrays(rows * self.bands, band_keys)
        return np.diff(offsets), bands, binary_array(sketches, rows * n_bits // 8)

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two odd sketches."""
        n_bits = 64 * self.sketch_words
        parity_bias = np.maximum(1 - 2 * hamming_distances / n_bits, 1e-300)
        return np.maximum(1 + n_bits / (4 * self.samples) * np.log(parity_bias), 0)

    def lowest_estimate(self) -> float:
        """Return the threshold minus a safety margin for MinHash sampling error and sketch collisions."""
        threshold = self.percent / 100
        n_bits = 64 * self.sketch_words
        load = 4 * self.samples * (1 - threshold) / n_bits
        sketch_variance = (
            n_bits * (math.expm1(2 * load) - 2 * load) / (4 * self.samples) ** 2
        )
        return threshold - _SAFETY_FACTOR * math.sqrt(
            threshold * (1 - threshold) / self.samples + sketch_variance
        )

    def sketch_test(
        self, sketches: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that flags possible matches by comparing the rows' odd sketches."""
        words = np.frombuffer(flat_bytes(sketches)[0], np.uint64).reshape(
            len(sketches), self.sketch_words
        )
        meets_threshold = (
            self.estimate(np.arange(64 * self.sketch_words + 1))
            >= self.lowest_estimate()
        )
        return lambda row, candidates: meets_threshold[
            np.bitwise_count(words[candidates] ^ words[row]).sum(axis=1)
        ]

    def exact_test(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate that matches rows by exact Jaccard similarity. All shingle sets must be non-empty."""
        shingles, offsets = self.shingle_sets(texts)
        unique_shingles, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)
        in_row = np.zeros(len(unique_shingles), np.int32)

        def is_match(row: int, candidates: np.ndarray) -> np.ndarray:
            row_codes = codes[offsets[row] : offsets[row + 1]]
            in_row[row_codes] = 1
            overlap = row_sums(
                in_row[codes[concat_ranges(offsets[candidates], sizes[candidates])]],
                offsets_of(sizes[candidates]),
            )
            in_row[row_codes] = 0
            return 100 * overlap >= self.percent * (
                sizes[row] + sizes[candidates] - overlap
            )

        return is_match
