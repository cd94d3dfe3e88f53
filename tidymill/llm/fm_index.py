"""An FM-index over one shard of integer symbols, with vectorized search for batches of phrases."""

from __future__ import annotations

import numpy as np

from tidymill.llm.ragged import offsets_of, concat_ranges
from tidymill.llm.suffix_arrays import suffix_array

PADDING = -1

_BITS_BELOW = np.array([2**bit - 1 for bit in range(64)], np.uint64)


class RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self._bytes = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        self._bytes[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = self._bytes.view("<u8")
        self._ones_before = offsets_of(np.bitwise_count(self._words).astype(np.int64))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (self._bytes[positions >> 3] >> (positions & 7)) & 1 != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & _BITS_BELOW[positions & 63]
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map `positions` to the next level, where zeros precede ones, following the branches given by `bits`."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


class WaveletTree:
    """A pointerless wavelet tree, stored level by level.

    It branches on the least significant bit first, so the leaves are in symbol order. A root-to-leaf traversal yields
    the number of smaller symbols plus the symbol's rank, which is the sum needed for the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its own occurrences before the given position."""
        for level, bit_vector in enumerate(self._levels):
            positions = bit_vector.descend(positions, symbols & (1 << level) != 0)
        return positions

    def sorted_place(self, positions: np.ndarray) -> np.ndarray:
        """Return the `sorted_rank` of the symbols stored at `positions`."""
        for bit_vector in self._levels:
            positions = bit_vector.descend(positions, bit_vector.at(positions))
        return positions


class FMIndex:
    """A text's Burrows-Wheeler transform in a wavelet tree, with a suffix array sampled every `sample_step` symbols.

    Symbols range from 1 to `alphabet_size - 1`; 0 is the end-of-text sentinel.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_step: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1], alphabet_size)
        is_sampled = suffixes // sample_step * sample_step == suffixes
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match. Phrases may be left-padded with `PADDING`."""
        starts, ends = self._backward_search(phrases)
        return np.repeat(np.arange(len(phrases)), ends - starts), self._locate(
            concat_ranges(starts, ends - starts)
        )

    def _backward_search(self, phrases: np.ndarray) -> np.ndarray:
        """Return the suffix array range of the suffixes that start with each phrase."""
        bounds = np.zeros((2, len(phrases)), np.int64)
        bounds[1] = self._sampled.zeros + len(self._samples)
        active = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            active = active[
                (phrases[active, column] != PADDING)
                & (bounds[0, active] < bounds[1, active])
            ]
            bounds[:, active] = self._transform.sorted_rank(
                phrases[active, column], bounds[:, active]
            )
        return bounds

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled suffix is reached."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(rows):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            rows = self._transform.sorted_place(rows[~is_sampled])
            pending = pending[~is_sampled]
            positions[pending] += 1
        return positions
