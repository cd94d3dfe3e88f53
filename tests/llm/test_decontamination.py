from __future__ import annotations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import find_contamination

QUESTION = [f"q{index}" for index in range(30)]
ITEMS = [
    (2, " ".join(QUESTION[:20])),
    (10, " ".join(QUESTION[5:])),
    (10, "Short item"),
    (3, "short item"),
    (3, "short item"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
    (6, "ha " * 20),
    (7, " ".join(generate_text(5, 30_000).split()[-15:])),
]
TEXTS = [
    ", ".join(QUESTION).upper(),
    " ".join(QUESTION[:12]),
    " ".join(QUESTION[12:24]),
    " ".join(QUESTION[:13] + ["filler"] * 247),
    " ".join(QUESTION[:13] + ["filler"] * 248),
    "é SHORT-item short item, but no id; short items",
    "ha " * 500,
]


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 70}])
def test_contamination_matches_brute_force(spark, sizes):
    rows = [*enumerate(TEXTS, start=100), *edge_case_rows()]
    result = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, ITEMS),
        keep=["doc_id", "spans"],
        **sizes,
    )
    assert to_multiset(result) == brute_force.contamination(rows, ITEMS)


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS), (edge_case_rows(), []), ([(1, None)], [(1, "")])]
)
def test_handles_inputs_without_words(spark, rows, items):
    result = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert to_multiset(result) == brute_force.contamination(rows, items)
