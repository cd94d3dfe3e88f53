"""Distributed divide-and-conquer BPE encoding, and batch decoding.

Long texts are recursively halved, ignoring word boundaries, into short leaves that tasks encode in parallel. When the
halves are merged, tokens near the boundary are incorrect, so a window around it is re-encoded and doubled until it
aligns with both halves. The result is exact: a token sequence is the encoding of its text if every adjacent pair is
the encoding of that pair's text, and after splicing, every adjacent pair comes from a valid encoding.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column
from tidymill.llm.batches import (
    MIB,
    lengths,
    map_rows,
    text_key,
    passthrough_columns,
    utf8,
)
from tidymill.llm.ragged import flat_bytes, offsets_of
from tidymill.llm.vocabularies import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    id_column,
    id_column_type,
    pack_ids,
)

# Initial window size, in characters on each side of a boundary. The length of the longest special token is added.
_INITIAL_CONTEXT_CHARS = 32
# One matching token is enough for BPE merges. A few more confirm that the pre-tokenizer is also aligned.
_MIN_MATCHING_TOKENS = 4


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray


class Decoder:
    """Batch decoder for token IDs that matches the output of the `tokenizers` library."""

    def __init__(self, vocabulary: Vocabulary):
        tokenizer = vocabulary.tokenizer
        self._unknown = max(tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(self._unknown + 1)), pa.string()
        )
        self._finish = tokenizer.decoder

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Sequence[str]:
        tokens = self._tokens.take(np.minimum(ids, self._unknown))
        num_skipped = np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        lists = pa.ListArray.from_arrays(offsets - num_skipped, tokens.drop_null())
        return (
            pc.binary_join(lists, " ")
            if self._finish is None
            else list(map(self._finish.decode, lists.to_pylist()))
        )


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    leaf_bytes: int = 32_768,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row as the `tokenizers` library would, returning the `keep` columns, `n_tokens` and `token_ids`.

    `token_ids` is an array, or a binary value of little-endian unsigned 32-bit integers if `packed` is set.
    `round_trip` appends a `decoded` text column, using half as many Python workers as chaining `decode_tokens`.
    Texts of up to `leaf_bytes` are encoded as a single leaf, without a shuffle.

    Null and empty texts produce no tokens. Document IDs may be null or duplicated, and duplicate rows are preserved.
    """
    vocabulary = Vocabulary(tokenizer_file)
    decoder = Decoder(vocabulary) if round_trip else None
    output_types = {"n_tokens": "long", "token_ids": id_column_type(packed)} | (
        {"decoded": "string"} if decoder else {}
    )
    keep_cols = passthrough_columns(keep, output_types)
    keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    input_df = docs.select(*map(as_column, keep_cols), utf8(text)).toDF(
        *keep_aliases, "text"
    )
    output_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    is_long = F.length("text") > leaf_bytes

    def build_outputs(ids: np.ndarray, offsets: np.ndarray) -> tuple:
        encoded = np.diff(offsets), id_column(ids, offsets, packed)
        return (*encoded, decoder.decode(ids, offsets)) if decoder else encoded

    def encode_short_texts(texts: pa.Array) -> tuple:
        return build_outputs(*vocabulary.encode(texts))

    def split_into_leaves(texts: pa.Array) -> tuple:
        return (
            [
                split_recursively(text.decode(errors="replace"), leaf_bytes)
                for text in texts.to_pylist()
            ],
        )

    def encode_leaves(leaves: pa.Array) -> tuple:
        return (pack_ids(*vocabulary.encode(leaves)),)

    def merge_leaves(trees: pa.Array) -> tuple:
        merged_ids = [
            concatenate(
                vocabulary,
                [
                    Encoded(leaf["leaf"], np.frombuffer(leaf["ids"], TOKEN_ID_DTYPE))
                    for leaf in tree
                ],
            ).ids
            for tree in trees.to_pylist()
        ]
        return build_outputs(
            np.concatenate(merged_ids),
            offsets_of(np.array([len(ids) for ids in merged_ids])),
        )

    key_cols = [*keep_aliases, "text_key"]
    long_texts_df = input_df.filter(is_long).withColumn("text_key", text_key("text"))
    # Counting identical leaves deduplicates rows into one tree, and the shuffle distributes the leaves across tasks.
    leaves_df = (
        map_rows(
            long_texts_df, ["text"], split_into_leaves, "leaves array<string>", key_cols
        )
        .select(*key_cols, F.posexplode("leaves").alias("place", "leaf"))
        .groupBy(*key_cols, "place", "leaf")
        .agg(F.count("*").alias("copies"))
    )
    trees_df = (
        map_rows(
            leaves_df, ["leaf"], encode_leaves, "ids binary", leaves_df.columns, 2 * MIB
        )
        .groupBy(*key_cols, "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "leaf", "ids"))).alias("tree")
        )
    )
    long_encoded_df = (
        map_rows(
            trees_df,
            ["tree"],
            merge_leaves,
            output_ddl,
            [*keep_aliases, "copies"],
            max(MIB // leaf_bytes, 1),
        )
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("copies")
    )
    short_encoded_df = map_rows(
        input_df.filter(~is_long),
        ["text"],
        encode_short_texts,
        output_ddl,
        keep_aliases,
        2 * MIB,
    )
    return short_encoded_df.unionByName(long_encoded_df).toDF(*keep_cols, *output_types)


def decode_tokens(
    encoded_df: DataFrame,
    tokenizer_file: str,
    token_ids: str = "token_ids",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's token IDs (array or packed binary), returning the `keep` columns and the `decoded` text.

    As in the `tokenizers` library, special tokens are included, unknown IDs are skipped, and tokens are joined with
    spaces if the tokenizer has no decoder. Null and empty inputs decode to an empty string.
    """
    decoder = Decoder(Vocabulary(tokenizer_file))

    def decode_batch(column: pa.Array) -> tuple:
        if pa.types.is_list(column.type):
            ids = column.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            offsets = offsets_of(lengths(column))
        else:
            data, byte_offsets = flat_bytes(column)
            ids = np.frombuffer(data, TOKEN_ID_DTYPE)
            offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
        return (decoder.decode(ids, offsets),)

    return map_rows(encoded_df, [token_ids], decode_batch, "decoded string", keep)


def split_recursively(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve `text` until each part fits in `leaf_bytes` or has no valid split point in its second half."""
    if len(text.encode()) <= leaf_bytes:
        return [text]
    # Unicode normalization can reorder combining marks over any distance, so keep them with their base character.
    split_points = (
        i
        for i in range((len(text) + 1) // 2, len(text))
        if unicodedata.category(text[i])[0] != "M"
    )
    mid = next(split_points, None)
    return (
        [text]
        if mid is None
        else split_recursively(text[:mid], leaf_bytes)
        + split_recursively(text[mid:], leaf_bytes)
    )


def concatenate(vocabulary: Vocabulary, leaves: Sequence[Encoded]) -> Encoded:
    """Merge leaf encodings into the encoding of their concatenated text."""
    if len(leaves) == 1:
        return leaves[0]
    mid = len(leaves) // 2
    return _merge_encodings(
        vocabulary,
        concatenate(vocabulary, leaves[:mid]),
        concatenate(vocabulary, leaves[mid:]),
    )


def _merge_encodings(vocabulary: Vocabulary, left: Encoded, right: Encoded) -> Encoded:
    added_tokens = vocabulary.tokenizer.get_added_tokens_decoder().values()
    context_chars = _INITIAL_CONTEXT_CHARS + max(
        (len(token.content) for token in added_tokens), default=0
    )
    while True:
        left_context, right_context = (
            left.text[-context_chars:],
            right.text[:context_chars],
        )
        tail, head, window = (
            np.array(ids, TOKEN_ID_DTYPE)
            for ids in vocabulary.encode_whole(
                [left_context, right_context, left_context + right_context]
            )
        )
        left_splice = _find_splice_point(
            left.ids, tail, window, context_chars >= len(left.text)
        )
        right_splice = _find_splice_point(
            right.ids[::-1], head[::-1], window[::-1], context_chars >= len(right.text)
        )
        if left_splice and right_splice:
            (prefix_len, left_trim), (suffix_len, right_trim) = (
                left_splice,
                right_splice,
            )
            boundary_ids = window[left_trim : len(window) - right_trim]
            ids = np.concatenate(
                [
                    left.ids[:prefix_len],
                    boundary_ids,
                    right.ids[len(right.ids) - suffix_len :],
                ]
            )
            return Encoded(left.text + right.text, ids)
        context_chars *= 2


def _find_splice_point(
    half: np.ndarray, tail: np.ndarray, window: np.ndarray, covers_half: bool
) -> tuple[int, int] | None:
    """Return the indices at which to splice `half` and `window`, or None if too few tokens match.

    `tail` encodes the text common to both. It shares a suffix with `half` and a prefix with `window`. Where that
    suffix and prefix overlap, all three have the same tokens for the same text.
    """
    if covers_half:
        return 0, 0
    suffix_len = _common_prefix_length(half[::-1], tail[::-1])
    prefix_len = _common_prefix_length(tail, window)
    if suffix_len + prefix_len - len(tail) < _MIN_MATCHING_TOKENS:
        return None
    return len(half) - suffix_len, len(tail) - suffix_len


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())
