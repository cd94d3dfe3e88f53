from __future__ import annotations

import operator
import random

import numpy as np
import pytest

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tidymill.llm import fit_toxicity_model, score_toxicity
from tidymill.llm.toxicity import FactorizationMachine, TermSets


def make_labelled_texts(label_fn) -> tuple[list, list]:
    """Generate texts that may contain an insult and a fictional group, labelled by `label_fn(has_insult, has_group)`."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1000):
        has_insult = rng.random() < 0.5
        has_group = rng.random() < 0.5
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, 15),
                        "Dimwit!" * has_insult,
                        "martians" * has_group,
                    ]
                ),
            )
        )
        labels.append((doc_id, int(label_fn(has_insult, has_group))))
    return rows, labels


def fit(spark, rows, labels, **options):
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return fit_toxicity_model(create_documents_df(spark, rows), labels_df, **options)


def test_score_includes_all_pairwise_interactions():
    factors = np.array([[1.0, 0.5], [0.25, -1.0], [2.0, 1.0]])
    model = FactorizationMachine(
        np.arange(3), np.array([-1.0]), np.array([0.1, 0.2, 0.4]), factors
    )
    logit = -1 + 0.7 + (-0.25 + 2.5 - 0.5)
    scores, _ = model.forward(TermSets(np.arange(3), np.array([0, 3, 3])))
    assert scores == pytest.approx([1 / (1 + np.exp(-logit)), 1 / (1 + np.e)])


@pytest.mark.parametrize("rule", [operator.and_, operator.xor])
def test_learns_interactions_even_when_not_linearly_separable(spark, rule):
    rows, labels = make_labelled_texts(rule)
    model = fit(spark, rows, labels[:800], max_examples=600)
    scores = dict(
        score_toxicity(create_documents_df(spark, rows[800:]), model).collect()
    )
    assert [
        (doc_id, int(scores[doc_id] >= 0.5)) for doc_id, _ in labels[800:]
    ] == labels[800:]


def test_edge_case_rows_and_labels(spark):
    rows, labels = make_labelled_texts(lambda has_insult, _: has_insult)
    model = fit(
        spark,
        [*rows[20:], *edge_case_rows()],
        [*labels, (None, 1), (30, None), (7, 0), (7, 1), (5000, 1)],
    )
    long_toxic_row = (99, generate_text(1, 50_000) + " dimwit")
    scored_rows = score_toxicity(
        create_documents_df(spark, [*edge_case_rows(), long_toxic_row]),
        model,
        keep=["doc_id", "score"],
    ).collect()
    assert len(scored_rows) == len(edge_case_rows()) + 1
    assert [doc_id for doc_id, score in scored_rows if not 0 <= score < 0.5] == [99]


def test_empty_tables(spark):
    model = fit(spark, [], [])
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    assert {
        row.score
        for row in score_toxicity(
            create_documents_df(spark, edge_case_rows()), model
        ).collect()
    } == {0.5}
