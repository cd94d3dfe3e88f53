"""A model of order return probability, trained on historical orders.

The baseline is the smoothed return rate of the order's category. A logistic regression uses its log odds as an offset
and fits only the effects of price, discount and order size, so with no further signal it falls back to the baseline.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions import clip
from tidymill.operators import aggregate, fill_nulls, merge
from tidymill.storage import checkpointed

_FEATURES = ("log_lines", "log_units", "log_price", "discount", "mixed_categories")

# Cap the features' effect on the log odds so that a mistyped price cannot produce an extreme probability.
_MAX_LOG_ODDS_SHIFT = 1.5


@dataclass(frozen=True)
class ReturnRisk:
    """`scores` holds each scored order's `return_probability`; `evaluation` holds the model and baseline log loss."""

    scores: DataFrame
    evaluation: DataFrame


def predict_returns(
    cleaned: DataFrame, returns: DataFrame, cutoff_date: date
) -> ReturnRisk:
    """Train on the orders before `cutoff_date` and score the rest, whose labels are used only for evaluation."""
    is_train = F.col("order_date").cast("date") < F.lit(cutoff_date)
    orders = checkpointed(_build_labelled_orders(cleaned, returns))
    orders = checkpointed(_with_baseline(orders, orders.filter(is_train)))

    log_odds = F.col("baseline_log_odds") + clip(
        _fit_log_odds_shift(orders.filter(is_train)),
        -_MAX_LOG_ODDS_SHIFT,
        _MAX_LOG_ODDS_SHIFT,
    )
    scored = orders.filter(~is_train).withColumn(
        "return_probability", _sigmoid(log_odds)
    )
    evaluation = aggregate(
        scored,
        [],
        scored_orders=F.count("*"),
        model_log_loss=_log_loss(F.col("return_probability")),
        baseline_log_loss=_log_loss(_sigmoid(F.col("baseline_log_odds"))),
    )
    return ReturnRisk(
        scored.select("order_id", "order_date", "return_probability"), evaluation
    )


def _build_labelled_orders(cleaned: DataFrame, returns: DataFrame) -> DataFrame:
    orders = aggregate(
        cleaned,
        ["order_id"],
        order_date=F.min("order_date"),
        category=F.min("category"),
        log_lines=F.log(F.count("*")),
        log_units=F.avg(F.log1p(F.abs(F.col("quantity").cast("double")))),
        log_price=F.avg(F.log1p(F.abs("unit_price"))),
        discount=F.avg("discount"),
        mixed_categories=(~F.min("category").eqNullSafe(F.max("category"))).cast(
            "double"
        ),
    )
    returned = returns.select("order_id").distinct().withColumn("returned", F.lit(1.0))
    return fill_nulls(orders.join(returned, "order_id", "left"), {"returned": 0.0})


def _with_baseline(orders: DataFrame, train_df: DataFrame) -> DataFrame:
    """Add the log odds of (returned + 1) / (orders + 2) in the order's category. Null counts as its own category."""
    was_returned = F.col("returned") == 1
    odds = (F.count_if(was_returned) + 1) / (F.count_if(~was_returned) + 1)
    baselines = train_df.groupBy("category").agg(F.log(odds).alias("baseline_log_odds"))
    return fill_nulls(
        merge(orders, baselines, ["category"], "left"), {"baseline_log_odds": 0.0}
    )


def _fit_log_odds_shift(train_df: DataFrame) -> Column:
    """Fit the adjustment to the baseline log odds and return it as an expression over the features."""
    n_pos, n_neg, *has_variance = train_df.agg(
        F.count_if(F.col("returned") == 1),
        F.count_if(F.col("returned") == 0),
        *[F.stddev_pop(feature) > 1e-6 for feature in _FEATURES],
    ).first()
    features = [feature for feature, varies in zip(_FEATURES, has_variance) if varies]
    if not (n_pos and n_neg and features):
        return F.lit(0.0)
    # L2 regularization acts as a fixed prior on the coefficients, so its weight decreases as the training set grows.
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="returned",
        offsetCol="baseline_log_odds",
        regParam=25 / (n_pos + n_neg),
        tol=1e-3,
    )
    model = regression.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(train_df)
    )
    terms = [
        float(weight) * F.col(feature)
        for weight, feature in zip(model.coefficients, features)
    ]
    return sum(terms, F.lit(model.intercept))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _log_loss(probability: Column) -> Column:
    return F.avg(
        -F.log(F.when(F.col("returned") == 1, probability).otherwise(1 - probability))
    )
