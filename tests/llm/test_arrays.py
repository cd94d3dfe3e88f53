from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidymill.llm.fm_index import PADDING, FMIndex
from tidymill.llm.suffix_arrays import lcp_array, suffix_array
from tidymill.llm.words import NON_WHITESPACE, split_words, word_array, word_hashes

property_settings = settings(deadline=None, database=None, derandomize=True)
repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"ab", b"\x00", b"\xff", b"abcdefghij" * 3]), max_size=60
).map(b"".join)


@property_settings
@given(repetitive_bytes, st.integers(1, 80))
def test_suffix_and_lcp_arrays_match_brute_force(data, limit):
    order = suffix_array(np.frombuffer(data, np.uint8))
    suffixes = sorted(data[start:] for start in range(len(data)))
    assert [data[start:] for start in order] == suffixes
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert lcp_array(data, order, limit).tolist() == [
        min(length, limit) for length in lcp_lengths
    ]


def test_suffix_array_handles_symbols_too_wide_to_pack():
    symbols = [2**61, 5, 2**61, 5, 7]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(5), key=lambda start: symbols[start:]
    )


@property_settings
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(st.lists(st.integers(1, 5), min_size=1, max_size=4)),
)
def test_fm_index_finds_every_occurrence(text, patterns):
    padded = np.array(
        [[PADDING] * (4 - len(pattern)) + pattern for pattern in patterns], int
    ).reshape(-1, 4)
    pattern_ids, starts = FMIndex(
        np.array(text, int), alphabet_size=6, sample_step=5
    ).find(padded)
    assert sorted(zip(pattern_ids, starts, strict=True)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@property_settings
@given(
    st.lists(
        st.none()
        | st.text("aAé\x00 \n", max_size=40)
        | st.text("ab", min_size=7, max_size=26)
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()), NON_WHITESPACE)
    expected = [(text or "").encode().lower().split() for text in texts]
    flat_words = sum(expected, [])
    hashes = word_hashes(words).tolist()
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    assert word_array(words).to_pylist() == flat_words
    assert (
        len(set(flat_words))
        == len(set(hashes))
        == len(set(zip(flat_words, hashes, strict=True)))
    )
