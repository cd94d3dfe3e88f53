from __future__ import annotations

import string

import pytest

from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import fit_language_filters, identify_language

# Ten synthetic languages, so that the language bitmasks need more than one byte.
SYLLABLES = {
    f"l{n}": " ".join(c + v for c in string.ascii_lowercase[2 * n :][:4] for v in "aeo")
    for n in range(10)
}


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (language, generate_text(seed, 80, syllables))
        for language, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return spark.createDataFrame(
        [*rows, (None, "unlabelled"), ("l0", None), ("l0", "")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def filters(training):
    return fit_language_filters(training)


def test_identifies_language_of_unseen_texts(spark, filters):
    rows = [
        (index, generate_text(100, 12, syllables).upper())
        for index, syllables in enumerate(SYLLABLES.values())
    ]
    for doc_id, language, score in identify_language(
        create_documents_df(spark, rows), filters
    ).collect():
        assert (language, 0.5 < score <= 1) == (f"l{doc_id}", True)


def test_prediction_uses_full_text(spark, filters):
    text = (
        generate_text(1, 20_000, SYLLABLES["l1"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["l9"])
    )
    assert (
        identify_language(create_documents_df(spark, [(1, text)]), filters)
        .first()
        .lang_pred
        == "l9"
    )


def test_score_corrects_for_false_positives(spark, training):
    saturated_filters = fit_language_filters(training, slot_bits=10, probes=1)
    assert saturated_filters.false_positive_rates().min() > 0.4
    unknown_language_text = generate_text(
        1, 3000, " ".join("αβγδεζηθικλμνξοπρστυφχψω語言文字")
    )
    assert (
        identify_language(
            create_documents_df(spark, [(1, unknown_language_text)]), saturated_filters
        )
        .first()
        .score
        < 0.25
    )


def test_handles_edge_case_rows(spark, filters):
    result = identify_language(
        create_documents_df(spark, edge_case_rows()),
        filters,
        keep=["doc_id", "text", "score"],
    )
    assert result.columns == ["doc_id", "text", "lang_pred", "score"]
    rows = result.collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
        assert 0 <= row.score <= 1


def test_tie_break_prefers_language_with_more_training_data(spark):
    training = spark.createDataFrame(
        [("a", "same"), ("b", "same"), ("b", "same")], "lang string, text string"
    )
    assert to_multiset(
        identify_language(
            create_documents_df(spark, [(1, "same")]), fit_language_filters(training)
        )
    ) == {(1, "b", 1.0): 1}


def test_handles_empty_inputs(spark, training, filters):
    assert identify_language(create_documents_df(spark, []), filters).collect() == []
    untrained_filters = fit_language_filters(training.limit(0))
    assert to_multiset(
        identify_language(create_documents_df(spark, [(1, "word")]), untrained_filters)
    ) == {(1, "und", 0.0): 1}
