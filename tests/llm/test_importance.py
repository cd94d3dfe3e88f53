from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import fit_importance_model, resample
from tidymill.llm.importance import ImportanceModel

CLEAN = [(doc_id, generate_text(doc_id, 150, "ka lo mi ren")) for doc_id in range(200)]
# Synthetic low-quality documents: symbol noise, all-caps text and repeated words.
LOW_QUALITY = [
    *[
        (200 + index, generate_text(index, 150).replace(" ", " ### "))
        for index in range(15)
    ],
    *[
        (220 + index, generate_text(index, 150).upper().replace(" ", "!! "))
        for index in range(15)
    ],
    *[(240 + index, f"word{index} " * 150) for index in range(15)],
]


def kept_ids(sample) -> set:
    return {row.doc_id for row in sample.filter("kept").collect()}


@pytest.fixture(scope="module")
def model(spark):
    return fit_importance_model(
        create_documents_df(spark, CLEAN + LOW_QUALITY),
        create_documents_df(spark, CLEAN[:120] * 2),
        max_targets=100,
    )


def test_drops_low_quality_and_keeps_clean_documents(spark, model):
    assert kept_ids(
        resample(create_documents_df(spark, CLEAN + LOW_QUALITY), model)
    ) == set(range(200))


def test_selects_top_k_sampling_keys_regardless_of_partitioning(
    spark, model, many_partitions
):
    docs = create_documents_df(spark, CLEAN + LOW_QUALITY)
    sample = resample(docs, model, size=37)
    ranked_rows = sorted(sample.collect(), key=lambda row: -row.sampling_key)
    assert [row.kept for row in ranked_rows] == [True] * 37 + [False] * (
        len(ranked_rows) - 37
    )
    assert to_multiset(resample(docs.coalesce(1), model, size=37)) == to_multiset(
        sample
    )


def test_samples_documents_in_proportion_to_weight(spark):
    triple_per_token_model = ImportanceModel(np.full(16, math.log(3) / 2))
    docs = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.expr("if(id % 2 = 1, 'a b', 'a')").alias("text")
    )
    sampled_ids = kept_ids(resample(docs, triple_per_token_model, size=1000))
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(750, abs=50)
    assert (
        len(
            sampled_ids
            & kept_ids(resample(docs, triple_per_token_model, size=1000, seed=1))
        )
        < 100
    )


def test_keeps_all_non_blank_rows_when_there_are_no_targets(spark):
    docs = create_documents_df(spark, edge_case_rows())
    model = fit_importance_model(docs, create_documents_df(spark, [(None, None)]))
    rows = resample(docs, model, keep=["text", "kept", "n_tokens"]).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        assert (row.log_weight, row.kept) == (0, bool((row.text or "").strip()))


def test_duplicate_rows_tie_and_out_of_range_sizes_are_clamped(spark, model):
    docs = create_documents_df(spark, [CLEAN[0]] * 3)
    assert [
        resample(docs, model, size=size).filter("kept").count() for size in (0, 1, 9)
    ] == [0, 3, 3]


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert resample(empty_df, fit_importance_model(empty_df, empty_df)).collect() == []
