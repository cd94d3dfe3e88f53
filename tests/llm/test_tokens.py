from __future__ import annotations

import json
import random
import string
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import load_tokenizer, token_ids
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import (
    count_tokens,
    decode_tokens,
    encode_texts,
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from tidymill.llm.bpe import Encoded, concatenate, split_recursively
from tidymill.llm.corpus import BYTE_TOKENIZER
from tidymill.llm.token_counts import MergeTable
from tidymill.llm.vocabularies import TOKEN_ID_DTYPE, Vocabulary
from tidymill.storage import materialize_as_parquet

FRAGMENTS = [
    *"aels'.,!?1 \t\n\r\x0b\x1c\x85\xa0 　éİΣ語🙂̖́각",
    *[
        "'ll",
        "'s",
        "the",
        "ing",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        " " * 70,
        "a" * 90,
        "=" * 75,
        "̖" * 60,
    ],
]
fuzz_text = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)


def make_fuzz_rows() -> list[tuple[int, str]]:
    rng = random.Random(0)
    return [(100 + i, "".join(rng.choices(FRAGMENTS, k=i))) for i in range(150)]


def test_piecewise_and_tree_encoding_match_reference_tokenizer(tokenizer_file):
    vocabulary = Vocabulary(tokenizer_file)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        fuzz_text | st.text("abcdeht", min_size=300, max_size=600),
        st.sampled_from([7, 40, 150]),
    )
    def assert_matches_reference(text, leaf_bytes):
        expected = token_ids(tokenizer_file, text)
        assert tuple(vocabulary.encode(pa.array([text]))[0]) == expected
        chunks = split_recursively(text, leaf_bytes)
        leaves = [
            Encoded(chunk, np.array(token_ids(tokenizer_file, chunk), TOKEN_ID_DTYPE))
            for chunk in chunks
        ]
        assert tuple(concatenate(vocabulary, leaves).ids) == expected

    assert_matches_reference()


def test_encode_and_decode_edge_cases(spark, tokenizer_file):
    rows = [
        *edge_case_rows(),
        *make_fuzz_rows(),
        (50, "a" * 5001),
        (51, generate_text(6, 3000).replace(" ", "")),
    ]
    options = {"keep": ["doc_id", "token_ids"], "leaf_bytes": 200, "round_trip": True}
    encoded_df = materialize_as_parquet(
        encode_texts(create_documents_df(spark, rows), tokenizer_file, **options)
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = token_ids(tokenizer_file, text)
        expected[
            doc_id,
            len(ids),
            ids,
            load_tokenizer(tokenizer_file).decode(ids, skip_special_tokens=False),
        ] += 1
    assert to_multiset(encoded_df) == expected
    assert (
        to_multiset(decode_tokens(encoded_df, tokenizer_file, keep=encoded_df.columns))
        == expected
    )


def test_decoding_skips_unknown_ids(spark, tokenizer_file):
    ids_df = spark.createDataFrame(
        [(1, [64, 999_999, None, -5, 65]), (2, None)],
        "doc_id long, token_ids array<int>",
    )
    assert to_multiset(decode_tokens(ids_df, tokenizer_file)) == {
        (1, load_tokenizer(tokenizer_file).decode([64, 65])): 1,
        (2, ""): 1,
    }


def test_packed_ids_decode_like_arrays(spark, tokenizer_file):
    packed_df = encode_texts(
        create_documents_df(spark, edge_case_rows()[:6]),
        tokenizer_file,
        packed=True,
        round_trip=True,
    )
    assert to_multiset(decode_tokens(packed_df, tokenizer_file)) == to_multiset(
        packed_df.select("doc_id", "decoded")
    )


def test_token_counts_match_reference_tokenizer(spark, tokenizer_file):
    rows = [
        *edge_case_rows(),
        *make_fuzz_rows(),
        (50, "a" * 5001),
        (51, generate_text(6, 3000).replace(" ", "")),
    ]
    expected = Counter(
        (doc_id, len((text or "").encode()), len(token_ids(tokenizer_file, text)))
        for doc_id, text in rows
    )
    assert (
        to_multiset(count_tokens(create_documents_df(spark, rows), tokenizer_file))
        == expected
    )


def test_token_counts_are_exact_for_mixed_long_and_short_words(tokenizer_file):
    rng = random.Random(0)
    alphabets = [
        string.ascii_lowercase,
        "acgt",
        "a",
        "the ing inter nation al ly un able s".split(),
    ]
    words = [
        "".join(rng.choices(alphabet, k=size))
        for size in (1, 40, 60_000, 3, 300)
        for alphabet in alphabets
    ]
    merge_table = MergeTable(json.loads(Path(tokenizer_file).read_text())["model"])
    assert merge_table.count(words).tolist() == [
        len(token_ids(tokenizer_file, word)) for word in words
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, " ")]])
def test_empty_null_and_blank_input(spark, tokenizer_file, rows):
    expected = [len(token_ids(tokenizer_file, text)) for _, text in rows]
    for operator in (count_tokens, encode_texts):
        assert [
            row.n_tokens
            for row in operator(
                create_documents_df(spark, rows), tokenizer_file
            ).collect()
        ] == expected


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    config = json.loads(Path(tokenizer_path(BYTE_TOKENIZER)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="independently"):
        Vocabulary(str(tmp_path / "other.json"))


@pytest.mark.parametrize(("end_id", "dtype"), [(0, "<u2"), (70_000, "<u4")])
def test_token_files_store_corpus_in_doc_id_order(spark, tmp_path, end_id, dtype):
    output_dir = tmp_path / "token files"
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    rows = [*edge_case_rows(), *make_fuzz_rows()]
    write_token_files(
        create_documents_df(spark, rows),
        str(output_dir),
        tokenizer_file,
        end_id,
        part_bytes=60_000,
    )
    (output_dir / "part-000000-lost.tokens").write_bytes(b"left by a failed task")

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == Counter(
        (doc_id, *token_ids(tokenizer_file, text), end_id) for doc_id, text in rows
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual), initial=0)
    )[:-1]

    parts = pq.read_table(output_dir / "manifest").to_pylist()
    assert len(parts) > 3 and sum(part["n_docs"] for part in parts) == len(rows)
    for part in parts:
        tokens = np.memmap(output_dir / f"{part['name']}.tokens", dtype, "r")
        offsets = np.memmap(output_dir / f"{part['name']}.offsets", "<u8", "r")
        first_doc = actual[part["doc_base"]]
        assert (part["token_base"], tokens[: offsets[1]].tolist()) == (
            first_doc.start,
            first_doc.token_ids,
        )
        assert offsets[-1] == len(tokens) == part["n_tokens"]


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        str(tmp_path),
        tokenizer_path(BYTE_TOKENIZER),
        0,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
