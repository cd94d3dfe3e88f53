"""NumPy helpers for ragged arrays: flat values, with row `i` in `values[offsets[i] : offsets[i + 1]]`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros((len(is_nonempty), *values.shape[1:]), sums.dtype)
    result[is_nonempty] = sums
    return result


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = offsets_of(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row. The result is sorted by row and start."""
    stride = int(ends.max(initial=0)) + 1
    base = rows.astype(np.int64) * stride
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    rows, starts = np.divmod(starts[is_gap[:-1]], stride)
    return rows, starts, ends[is_gap[1:]] % stride


def list_array(rows: np.ndarray, values: pa.Array, row_count: int) -> pa.ListArray:
    """Group `values` into one list per row. The input must be sorted by `rows`."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), values
    )


def span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, row_count: int
) -> pa.ListArray:
    return list_array(
        rows, pa.StructArray.from_arrays([starts, ends], ["start", "end"]), row_count
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from `data` and byte offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
