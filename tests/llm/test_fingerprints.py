from __future__ import annotations

import re

import pytest

from tests.llm.brute_force import shingles
from tests.llm.corpora import (
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import compare_texts, fingerprint_documents
from tidymill.llm.fingerprints import bottom_k_sketch, merge_by_group


def test_estimates_are_within_tolerance_and_exact_for_small_sets(spark):
    long = generate_text(1, 4000)
    short = generate_text(2, 60)
    pairs = [
        (long, mutate_text(long, 1, 150)),
        (long[:9000], long),
        (long, generate_text(3, 4000)),
        (short, mutate_text(short, 1, 3)),
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    for row in compare_texts(
        pairs_df, "text", ["other"], keep=["text", "other"], k=512
    ).collect():
        left = shingles(row.text, 5)
        right = shingles(row.other, 5)
        tolerance = 0.1 if len(left) > 512 else 1e-12
        assert row.n_shingles == pytest.approx(len(left), rel=tolerance)
        assert row.near_other == pytest.approx(
            len(left & right) / len(left | right), abs=tolerance / 2
        )
        assert row.within_other == pytest.approx(
            len(left & right) / len(left), abs=tolerance / 2
        )


def test_chunked_sketch_matches_single_pass_sketch(spark):
    chunked, single_pass = (
        bottom_k_sketch("text", part_shingles=size) for size in (7, 10**6)
    )
    assert (
        create_documents_df(spark, edge_case_rows())
        .filter(~chunked.eqNullSafe(single_pass))
        .collect()
        == []
    )


def test_merge_by_group_keeps_bottom_k_hashes_for_any_group_size(spark):
    docs = create_documents_df(
        spark,
        [
            (None if index % 10 else 1, generate_text(index % 690, 8))
            for index in range(700)
        ],
    )
    sketches_df = fingerprint_documents(docs, k=32)
    hashes = {None: set(), 1: set()}
    for row in sketches_df.collect():
        hashes[row.doc_id].update(row.sketch)
    merged = dict(merge_by_group(sketches_df, ["doc_id"], k=32).collect())
    assert merged == {key: sorted(values)[:32] for key, values in hashes.items()}


def test_handles_edge_case_rows(spark):
    rows = fingerprint_documents(
        create_documents_df(spark, edge_case_rows()),
        keep=["text", "sketch", "fingerprint"],
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert len(row.fingerprint) == 16 * min(len(shingles(row.text, 5)), 128)
    assert len({row.fingerprint for row in rows}) == len(
        {frozenset(shingles(row.text, 5)) for row in rows}
    )
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_blank_texts_are_similar_only_to_each_other(spark):
    pairs_df = spark.createDataFrame(
        [(1, None, " "), (2, "", "word"), (3, "word", None)],
        "doc_id int, a string, b string",
    )
    result = compare_texts(pairs_df, "a", ["b"]).select("doc_id", "near_b", "within_b")
    assert sorted(result.collect()) == [(1, 1.0, 1.0), (2, 0.0, 1.0), (3, 0.0, 0.0)]


def test_plan_splits_text_once_without_python_udf_or_shuffle(spark, capsys):
    fingerprint_documents(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("split(") == 1 and not re.search("Python|Arrow|Exchange", plan)
