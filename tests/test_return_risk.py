from __future__ import annotations

import math
from datetime import date

import pytest

from tests.compare import assert_rows, sql_rows
from tidymill.plans.return_risk import predict_returns
from tidymill.queries import prices
from tidymill.queries.sales import CLEAN_SALES_SQL, load_cleaned
from tidymill.tables import load_table

SCORED_FROM = date(2025, 7, 1)
SCORED_ORDERS_SQL = f"""
WITH orders AS (
    SELECT order_id, min(order_date) AS day, min(category) AS category, day < DATE '{SCORED_FROM}' AS training,
           order_id IN (SELECT order_id FROM order_returns) AS returned
    FROM ({CLEAN_SALES_SQL}) GROUP BY order_id
)
SELECT order_id, day, returned,
       (sum((training AND returned)::INT) OVER peers + 1) / (sum(training::INT) OVER peers + 2) AS baseline
FROM orders WINDOW peers AS (PARTITION BY category) QUALIFY NOT training
"""


def log_loss(labels, probabilities) -> float:
    return -sum(
        math.log(p if returned else 1 - p) for returned, p in zip(labels, probabilities)
    ) / len(labels)


def test_model_outperforms_baseline_on_held_out_orders(spark, data_dirs):
    data_dir = data_dirs["small"]
    risk = predict_returns(
        load_cleaned(spark, data_dir),
        load_table(spark, data_dir, "order_returns"),
        SCORED_FROM,
    )
    scores = dict(risk.scores.drop("order_date").collect())
    order_ids, _, labels, baseline = zip(*sql_rows(SCORED_ORDERS_SQL, data_dir))
    losses = log_loss(labels, [scores[order_id] for order_id in order_ids]), log_loss(
        labels, baseline
    )
    assert losses[0] < losses[1]
    assert_rows(risk.evaluation, [(len(order_ids), *losses)])


def test_held_out_labels_do_not_leak_into_scores(spark, data_dirs):
    cleaned = load_cleaned(spark, data_dirs["small"])
    returns = load_table(spark, data_dirs["small"], "order_returns")
    scores = predict_returns(cleaned, returns, SCORED_FROM).scores
    assert_rows(
        predict_returns(
            cleaned, returns.join(scores, "order_id", "anti"), SCORED_FROM
        ).scores,
        scores,
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_all_recent_orders_are_scored_with_little_or_no_training_data(
    spark, data_dirs, tables
):
    scores = prices.predict_order_returns(spark, data_dirs[tables]).collect()
    assert_rows(
        [row[:2] for row in scores],
        [row[:2] for row in sql_rows(SCORED_ORDERS_SQL, data_dirs[tables])],
    )
    assert all(0 < row.return_probability < 1 for row in scores)


def test_model_fits_on_tiny_dataset_and_exports_evaluation(spark, data_dirs, tmp_path):
    scores = prices.predict_order_returns(
        spark, data_dirs["tiny"], str(tmp_path), scored_from=date(2024, 3, 1)
    )
    (evaluation,) = spark.read.csv(
        str(tmp_path / "return_risk_evaluation"), header=True, inferSchema=True
    ).collect()
    assert evaluation.scored_orders == scores.count()
    assert evaluation.model_log_loss != pytest.approx(evaluation.baseline_log_loss)
