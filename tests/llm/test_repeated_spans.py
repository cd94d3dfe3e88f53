from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import remove_repeated_spans


def make_repeated_passage_rows() -> list[tuple[int, str]]:
    """Build rows with repeats at and just below the minimum length, within one document, and split across two."""
    digits = "".join(random.Random(0).choices("0123456789", k=1000))
    at_min = digits[:200]
    below_min = digits[200:399]
    split_passage = digits[400:700]
    shared_passage = digits[700:850]
    texts = [
        *[
            f"a{at_min}b",
            f"c{at_min}d",
            f"a{below_min}b",
            f"c{below_min}d",
            below_min,
            below_min,
        ],
        *[
            split_passage,
            split_passage[:150],
            split_passage[150:],
            "x" * 200,
            "y" * 201,
            "spam " * 9000,
            f"{generate_text(20, 50)}|" * 2,
        ],
        *[mutate_text(generate_text(21, 400), seed, 3) for seed in range(4)],
        *[
            f"{generate_text(seed % 23, 8)}{shared_passage}{generate_text(100 + seed % 29, 3)} {seed}"
            for seed in range(40)
        ],
    ]
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("shard_bytes", [300, 2**19])
def test_repeated_spans_match_brute_force(spark, shard_bytes):
    rows = [*make_repeated_passage_rows(), *edge_case_rows()]
    result_df = remove_repeated_spans(
        create_documents_df(spark, rows), shard_bytes=shard_bytes
    )
    assert to_multiset(result_df) == brute_force.repeated_spans(rows, 200)


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_short_windows_with_small_alphabet(spark, many_partitions, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (doc_id, "".join(rng.choices("a\x00", k=rng.randrange(120))))
        for doc_id in range(100)
    ]
    result_df = remove_repeated_spans(
        create_documents_df(spark, rows), min_bytes, shard_bytes=400
    )
    assert to_multiset(result_df) == brute_force.repeated_spans(rows, min_bytes)


def test_whole_characters_respects_utf8_boundaries(spark):
    # Each pair of accented letters shares one of its two UTF-8 bytes.
    docs_df = create_documents_df(spark, [(1, "<é0123456789à>"), (2, "(ũ0123456789á)")])
    result_df = remove_repeated_spans(
        docs_df, min_bytes=10, whole_characters=True, keep=["doc_id", "remaining"]
    )
    assert to_multiset(result_df.select("doc_id", "remaining")) == {
        (1, b"<>"): 1,
        (2, b"()"): 1,
    }


def test_empty_table(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []


def test_handles_heavily_duplicated_document(spark):
    duplicate_row = (None, generate_text(1, 300))
    num_copies = 20_000
    other_rows = [
        (1, f"<{duplicate_row[1][500:900]}>"),
        (2, generate_text(2, 60)),
        (2, generate_text(2, 60)),
        (3, generate_text(2, 60)),
    ]
    duplicates_df = (
        create_documents_df(spark, [duplicate_row])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(num_copies))))
        .drop("copy")
    )
    expected = brute_force.repeated_spans(
        [duplicate_row, duplicate_row, *other_rows], 200
    )
    result_df = remove_repeated_spans(
        duplicates_df.union(create_documents_df(spark, other_rows))
    )
    assert to_multiset(result_df) == {
        row: num_copies if row[0] is None else count for row, count in expected.items()
    }
