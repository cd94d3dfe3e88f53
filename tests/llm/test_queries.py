"""Test the queries on the generated corpus against brute-force results or held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force
from tests.llm.corpora import to_multiset
from tidymill.llm import queries, tokenizer_path
from tidymill.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER


def read_key_value_pairs(
    folder: str, table_name: str, key_col: str, value_col: str
) -> list[tuple]:
    return [
        (row[key_col], row[value_col])
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def ids_to_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def folder(data_dirs) -> str:
    return data_dirs["small"]


@pytest.fixture(scope="module")
def rows(folder):
    return read_key_value_pairs(folder, "documents", "doc_id", "text")


def test_document_languages(spark, folder):
    labels = dict(read_key_value_pairs(folder, "documents", "doc_id", "lang"))
    held_out = queries.document_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98


def test_quality_sample(spark, folder):
    is_sampled = dict(
        queries.quality_sample(spark, folder).select("doc_id", "kept").collect()
    )
    confusion = Counter(
        (label, is_sampled[doc_id])
        for doc_id, label in read_key_value_pairs(folder, "labels", "doc_id", "quality")
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_toxicity_scores(spark, folder):
    labels = dict(read_key_value_pairs(folder, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, folder).filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    confusion = Counter((labels.get(row.doc_id), row.predicted) for row in held_out)
    assert (
        confusion[1, 1] >= confusion[1, 0] and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_near_duplicates(spark, folder, rows):
    assert to_multiset(
        queries.near_duplicates(spark, folder)
    ) == brute_force.near_duplicate_classes(rows, size=4)


def test_repeated_passages(spark, folder, rows):
    assert to_multiset(queries.repeated_passages(spark, folder)) == Counter(
        (*counts, len(spans), sha256(remaining).hexdigest())
        for *counts, spans, remaining in brute_force.repeated_spans(rows, 200)
    )


def test_benchmark_overlap(spark, folder, rows):
    expected = brute_force.contamination(
        rows, read_key_value_pairs(folder, "benchmark", "item_id", "text")
    )
    assert to_multiset(queries.benchmark_overlap(spark, folder)) == Counter(
        (
            *counts,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, _, item_ids, is_contaminated in expected
    )


def test_token_file_index(spark, folder, rows):
    expected, offset = Counter(), 0
    for doc_id, text in sorted(rows):
        ids = (*brute_force.token_ids(tokenizer_path(BYTE_TOKENIZER), text), 0)
        expected[doc_id, offset, len(ids), zlib.crc32(ids_to_bytes(ids))] += 1
        offset += len(ids)
    assert to_multiset(queries.token_file_index(spark, folder)) == expected


def test_token_round_trip_and_counts(spark, folder, rows):
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    expected_round_trips = Counter()
    expected_counts = Counter()
    for doc_id, text in rows:
        ids = brute_force.token_ids(tokenizer_file, text)
        decoded = brute_force.load_tokenizer(tokenizer_file).decode(
            ids, skip_special_tokens=False
        )
        expected_round_trips[
            doc_id,
            len(ids),
            sha256(ids_to_bytes(ids)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        ] += 1
        expected_counts[doc_id, len(text.encode()), len(ids), len(ids) > 2048] += 1
    assert to_multiset(queries.token_round_trip(spark, folder)) == expected_round_trips
    assert to_multiset(queries.token_counts(spark, folder)) == expected_counts
