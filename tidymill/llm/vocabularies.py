"""Tokenizer loading and cached tokenization that encodes each distinct word once.

Texts are split into pieces at boundaries that no token can span. Each task caches the result for every piece. Since
most pieces recur, the tokenizer processes only a small fraction of the text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidymill.llm.ragged import binary_array, flat_bytes, offsets_of

TOKEN_ID_DTYPE = np.dtype("<u4")

_SPACE, _UNSURE, _SIGN, _STOP, _LETTER = range(5)
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SPLIT_PROBE_TEXT = (
    "It's a test, really.  Two\n\nlines:\tÉté   42 x?! ' s é . 語 end. "
)
_PIECES_PER_CALL = 8192


def _byte_class(byte: int) -> int:
    if byte in b" \t\n\r":
        return _SPACE
    if byte < 0x20 or byte in _UNICODE_SPACE_LEAD_BYTES:
        return _UNSURE
    if byte in b".,;:!?":
        return _STOP
    return _LETTER if bytes([byte]).isalpha() else _SIGN


_CLASSES = bytes(map(_byte_class, range(256)))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces and return them with the offset of each text's first piece.

    A piece starts at the last whitespace before a visible character, or at punctuation that follows a letter.
    """
    data, text_starts = flat_bytes(texts)
    byte_classes = np.frombuffer(data.translate(_CLASSES), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (byte_classes[1:] > _UNSURE)
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_starts)


class PieceCache:
    """Cache of the integers that `compute` returns for each piece, limited to roughly `capacity` pieces.

    `compute` takes a list of pieces and returns their concatenated integers and the count per piece.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        capacity: int = 1_000_000,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the integers for all pieces of `texts`, concatenated in order, and each text's offset."""
        if len(self._known) > self._capacity or self._known_bytes > 32 * self._capacity:
            self._known, self._known_bytes = {}, 0
        pieces, text_starts = split_into_pieces(texts)
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.fromiter(map(self._known.get, distinct), object, len(distinct))
        cache_misses = np.flatnonzero(np.equal(results, None))
        for start in range(0, len(cache_misses), _PIECES_PER_CALL):
            indices = cache_misses[start : start + _PIECES_PER_CALL]
            results[indices] = self._learn(distinct[indices])
        data, offsets = flat_bytes(
            pa.array(results, pa.large_binary()).take(encoded.indices)
        )
        return (
            np.frombuffer(data, TOKEN_ID_DTYPE),
            offsets[text_starts] // TOKEN_ID_DTYPE.itemsize,
        )

    def _learn(self, pieces: Sequence[bytes]) -> np.ndarray:
        values, counts = self._compute(
            [piece.decode(errors="replace") for piece in pieces]
        )
        packed = pack_ids(values, offsets_of(counts)).to_numpy(zero_copy_only=False)
        self._known.update(zip(pieces, packed, strict=True))
        self._known_bytes += sum(map(len, pieces))
        return packed


class Vocabulary:
    """A tokenizer loaded from a `tokenizers` file. The file is read on the driver and serialized with the tasks.

    Its pre-tokenizer must separate words from each other and from punctuation, as byte-level BPE pre-tokenizers do.
    Special tokens in a text are encoded as their special ids; nothing is added, truncated or padded.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = _SPLIT_PROBE_TEXT + "".join(
            f"a  {token}  b{token}" for token in added_tokens
        )
        if self.encode(pa.array([probe]))[0].tolist() != self.encode_whole([probe])[0]:
            raise ValueError(
                f"{path} does not tokenize words independently of each other"
            )

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> PieceCache:
        tokenizer = self.tokenizer

        def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            ids = _encode_to_ids(tokenizer, pieces)
            return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.fromiter(
                map(len, ids), np.int64, len(ids)
            )

        return PieceCache(encode_pieces)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and their offsets. Null texts are treated as empty."""
        return self._memo.apply(texts)

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, bypassing the cache. Intended for a few one-off texts."""
        return _encode_to_ids(self.tokenizer, texts)


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's ids into one binary value as little-endian unsigned 32-bit integers."""
    return binary_array(
        np.ascontiguousarray(ids, TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
    )


def id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    return (
        pack_ids(ids, offsets)
        if packed
        else pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
    )


def id_column_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _encode_to_ids(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
