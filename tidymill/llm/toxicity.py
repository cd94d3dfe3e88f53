"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and every pair of terms in a text contributes the dot product of
their vectors. This lets the model learn interactions, such as an insult being toxic alongside a mention of a group
even though neither is toxic on its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column
from tidymill.llm.batches import MIB, map_rows
from tidymill.llm.ragged import offsets_of, concat_ranges, row_indices, row_sums
from tidymill.llm.samples import sample_labels
from tidymill.llm.words import ALPHANUMERIC, distinct_per_row, split_words, word_hashes
from tidymill.storage import materialize_as_parquet

_BATCH_ROWS = 1024


class TermSets(NamedTuple):
    """One set of integers per text, stored as a ragged array."""

    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: `weights[i]` and `factors[i]` correspond to the hashed term `terms[i]`. `terms` is sorted."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, features: TermSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probability and the sum of latent vectors for each set of indices into `terms`."""
        vectors = self.factors[features.values]
        factor_sums = row_sums(vectors, features.offsets)
        # The pairwise dot products sum to (|sum|^2 - sum of |vector|^2) / 2.
        unary_scores = row_sums(
            self.weights[features.values] - (vectors**2).sum(axis=1) / 2,
            features.offsets,
        )
        logits = self.bias + unary_scores + (factor_sums**2).sum(axis=1) / 2
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    text: str = "text",
    doc_id: str = "doc_id",
    max_examples: int = 50_000,
    max_terms: int = 2048,
    max_interaction_terms: int = 512,
    rank: int = 8,
    steps: int = 600,
    dropout: float = 0.3,
) -> FactorizationMachine:
    """Fit a factorization machine with `rank` latent factors on a sample of at most `max_examples` labelled ids.

    Spark hashes the sample's terms and tests their association with the label. Feature selection keeps up to
    `max_terms` individually significant terms, plus any of the `max_interaction_terms` most frequent terms that have a
    significant pairwise interaction; other terms would only cause overfitting. Only candidate terms are collected to
    the driver, which runs `steps` steps of gradient descent. Each step drops terms with probability `dropout`, because
    training examples tend to have several predictive terms while a new text may have only one that the model knows.
    Interaction terms are exempt from dropout, since their meaning changes without the other term of the pair.

    Labels are 0 or 1. Null ids and labels are skipped, an id with conflicting labels is treated as toxic, and examples
    are deduplicated by id and by text. With no training examples, every score is 0.5.
    """
    if not 0 <= dropout < 1:
        raise ValueError("dropout must be at least 0 and less than 1")
    sample = F.broadcast(
        sample_labels(labels, doc_id, as_column(label).cast("int"), max_examples)
    )
    labelled = docs.select(
        as_column(doc_id).alias("doc_id"), _to_valid_utf8(text).alias("text")
    ).join(sample, "doc_id")
    hashed = map_rows(
        labelled,
        ["text"],
        lambda texts: [_to_arrow(_hashed_terms(texts))],
        "terms array<int>",
        ["doc_id", "label"],
    )
    deduplicated = hashed.groupBy("doc_id", "label").agg(F.min("terms").alias("terms"))
    examples = materialize_as_parquet(deduplicated.select("terms", "label").distinct())

    significant, frequent = _screen_terms(examples, max_terms, max_interaction_terms)
    candidates = np.union1d(significant, frequent)
    encoded = map_rows(
        examples.withColumn("order", F.xxhash64("terms", "label")),
        ["terms"],
        lambda terms: [_to_arrow(_places(_from_arrow(terms), candidates))],
        "features array<int>",
        ["order", "label"],
    )
    table = encoded.toArrow().sort_by("order")
    features = _from_arrow(table["features"].combine_chunks())
    targets = table["label"].to_numpy().astype(float)

    interacting = frequent[
        _find_interacting_features(
            _places(features, np.searchsorted(candidates, frequent)),
            targets,
            len(frequent),
        )
    ]
    terms = np.union1d(significant, interacting)
    drop_probs = np.where(np.isin(terms, interacting), 0, dropout)
    return _fit_with_adam(
        terms,
        _places(features, np.searchsorted(candidates, terms)),
        targets,
        rank,
        steps,
        drop_probs,
    )


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the `keep` columns of each row with its `score`, the predicted probability of label 1.

    Each text is treated as a set of words, so an insult is not diluted in a long text. Null and empty texts score
    the same as a text with no known terms. Duplicate rows are preserved, and no shuffle is needed.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray]:
        return model.forward(_places(_hashed_terms(texts), model.terms))[:1]

    return map_rows(
        docs,
        [_to_valid_utf8(text)],
        score_batch,
        "score double",
        keep,
        chunk_size=MIB // 4,
    )


def _to_valid_utf8(text: str) -> Column:
    return F.make_valid_utf8(as_column(text).cast("string"))


def _hashed_terms(texts: pa.Array) -> TermSets:
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    return TermSets(
        *distinct_per_row(word_hashes(words).astype(np.int32), words.offsets)
    )


def _to_arrow(sets: TermSets) -> pa.ListArray:
    return pa.ListArray.from_arrays(sets.offsets, sets.values)


def _from_arrow(lists: pa.ListArray) -> TermSets:
    return TermSets(
        lists.flatten().to_numpy(), offsets_of(lists.value_lengths().to_numpy())
    )


def _places(sets: TermSets, vocabulary: np.ndarray) -> TermSets:
    """Map values to their indices in the sorted `vocabulary`, dropping out-of-vocabulary values."""
    indices = np.searchsorted(vocabulary, sets.values)
    is_found = (indices < len(vocabulary)) & (
        np.append(vocabulary, 0)[indices] == sets.values
    )
    return _filter_terms(TermSets(indices, sets.offsets), is_found)


def _filter_terms(sets: TermSets, mask: np.ndarray) -> TermSets:
    indices = np.flatnonzero(mask)
    return TermSets(sets.values[indices], np.searchsorted(indices, sets.offsets))


def _take_rows(sets: TermSets, rows: np.ndarray) -> TermSets:
    sizes = sets.offsets[rows + 1] - sets.offsets[rows]
    return TermSets(
        sets.values[concat_ranges(sets.offsets[rows], sizes)], offsets_of(sizes)
    )


def _screen_terms(
    examples: DataFrame, max_terms: int, max_interaction_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most significant terms and the most frequent terms.

    A term is significant if its likelihood ratio for association with the label exceeds the number of terms tested.
    """
    total, total_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    occurrences = examples.select(F.explode("terms").alias("term"), "label")
    per_term = occurrences.groupBy("term").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    counts = materialize_as_parquet(per_term.filter(F.col("texts") > 1))

    def log_likelihood(toxic: Column, texts: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / texts)).otherwise(0.0)
            for count in (toxic, texts - toxic)
        )

    def collect_top_terms(df: DataFrame, metric: Column, limit: int) -> np.ndarray:
        return np.sort(
            df.orderBy(metric.desc(), "term").limit(limit).toArrow()["term"].to_numpy()
        )

    toxic_count = F.col("toxic")
    doc_count = F.col("texts")
    log_ratio = (
        log_likelihood(toxic_count, doc_count)
        + log_likelihood(total_toxic - toxic_count, total - doc_count)
        - log_likelihood(F.lit(total_toxic), F.lit(total))
    )
    significant = counts.filter(log_ratio > math.log(counts.count() + 1))
    return collect_top_terms(significant, log_ratio, max_terms), collect_top_terms(
        counts, doc_count, max_interaction_terms
    )


def _find_interacting_features(
    features: TermSets, targets: np.ndarray, num_features: int
) -> np.ndarray:
    """Return a mask of features whose centred product with another feature correlates significantly with the label."""
    count = max(len(targets), 1)
    means = np.bincount(features.values, minlength=num_features) / count
    residuals = targets - targets.sum() / count
    sums, sum_squares = np.zeros((2, num_features, num_features))
    for start in range(0, len(targets), _BATCH_ROWS):
        rows = np.arange(start, min(start + _BATCH_ROWS, len(targets)))
        batch = _take_rows(features, rows)
        centred = np.tile(-means, (len(rows), 1)).astype(np.float32)
        centred[row_indices(batch.offsets), batch.values] += 1
        weighted = centred * residuals[rows, None].astype(np.float32)
        sums += weighted.T @ centred
        sum_squares += (weighted**2).T @ centred**2
    np.fill_diagonal(sums, 0)
    return (sums**2 > 4 * math.log(num_features + 1) * sum_squares).any(axis=1)


def _fit_with_adam(
    terms: np.ndarray,
    features: TermSets,
    targets: np.ndarray,
    rank: int,
    steps: int,
    drop_probs: np.ndarray,
) -> FactorizationMachine:
    """Minimise the log loss with Adam, using a wide Gaussian prior on the weights and a narrower one on the factors.

    `drop_probs` holds each term's dropout probability, applied per example and step.
    """
    rng = np.random.default_rng(0)
    prior_odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    parameters = (
        np.log([prior_odds]),
        np.zeros(len(terms)),
        rng.normal(0, 0.01, (len(terms), rank)),
    )
    precisions = 0.0, 0.02, 1.0
    model = FactorizationMachine(terms, *parameters)
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1 if len(targets) else 0):
        rows = rng.choice(len(targets), min(_BATCH_ROWS, len(targets)), replace=False)
        batch = _take_rows(features, rows)
        masked_batch = _filter_terms(
            batch, rng.random(len(batch.values)) >= drop_probs[batch.values]
        )
        gradients = _gradients(model, masked_batch, targets[rows])
        learning_rate = 0.1 * (1 - (step - 1) / steps)
        for parameter, gradient, precision, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, precisions, moments, strict=True
        ):
            gradient = gradient + precision / len(targets) * parameter
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            parameter -= (
                learning_rate
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _gradients(
    model: FactorizationMachine, batch: TermSets, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
    probabilities, factor_sums = model.forward(batch)
    errors = (probabilities - targets) / len(targets)
    rows = row_indices(batch.offsets)

    def sum_by_term(row_values: np.ndarray) -> np.ndarray:
        return np.bincount(batch.values, row_values[rows], len(model.terms))

    weight_grad = sum_by_term(errors)
    factor_grad = -model.factors * weight_grad[:, None]
    for dim in range(model.factors.shape[1]):
        factor_grad[:, dim] += sum_by_term(errors * factor_sums[:, dim])
    return errors.sum(keepdims=True), weight_grad, factor_grad
