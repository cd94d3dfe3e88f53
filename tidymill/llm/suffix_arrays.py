"""Suffix array and longest common prefix (LCP) array construction for a single shard, in NumPy."""

from __future__ import annotations

import numpy as np

from tidymill.llm.words import sliding_uint64

_STRIPE = 128


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of small non-negative integers.

    Uses Larsson-Sadakane prefix doubling. Suffixes are first grouped by as many symbols as fit in one key. Each round
    then sorts only the groups that still have ties, by the rank of the suffix `depth` positions ahead, which doubles
    the depth. A group's rank is its position in the array, so refining one group does not renumber the others.
    """
    size = len(symbols)
    index_bits = size.bit_length()
    symbol_bits = (int(symbols.max(initial=0)) + 1).bit_length()
    depth = max((63 - index_bits) // symbol_bits, 1)
    padded = np.concatenate([symbols.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = padded[:size].copy()
    for step in range(1, depth):
        keys <<= symbol_bits
        keys |= padded[step : step + size]

    order = np.empty(size, np.int64)
    rank_by_suffix = np.zeros(size + 1, np.uint32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, permutation = _sort_with_indices(keys)
        order[slots] = suffixes = suffixes[permutation]
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = keys[1:] != keys[:-1]
        rank_by_suffix[suffixes] = ranks = (
            np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] << index_bits | rank_by_suffix.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return order


def lcp_array(data: bytes, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array `order`, capped at `limit` bytes.

    Uses Kasai's algorithm: in text order, each match is at most one byte shorter than the previous one, so comparison
    resumes from that length. The text is split into stripes that are scanned in lockstep, eight bytes per comparison.
    """
    size = len(data)
    view = sliding_uint64(data + bytes(limit + 8))
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    lcp = np.zeros(size, np.int64)
    n_matched = np.zeros(-(-size // _STRIPE), np.int64)
    for step in range(min(_STRIPE, size)):
        starts = np.arange(step, size, _STRIPE)
        prev_starts = predecessors[starts]
        n_matched = np.maximum(n_matched[: len(starts)] - 1, 0)
        active = np.arange(len(starts))
        while len(active):
            offsets = n_matched[active]
            diff_bits = (
                view[starts[active] + offsets] ^ view[prev_starts[active] + offsets]
            )
            equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            n_matched[active] = offsets = offsets + equal_bytes
            active = active[(equal_bytes == 8) & (offsets < limit)]
        lcp[starts] = n_matched = np.minimum(
            n_matched, np.minimum(size - np.maximum(starts, prev_starts), limit)
        )
    return lcp[order]


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. For speed, indices are packed into the keys when they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        permutation = np.argsort(keys, kind="stable")
        return keys[permutation], permutation
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)
