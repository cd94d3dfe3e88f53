"""Quality filtering by importance resampling (Xie et al., "Data Selection for Language Models", 2023).

Target text and raw text each get a generative model: a distribution over hashed unigrams and bigrams. A document's
importance weight is the ratio of its two likelihoods. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column, descending
from tidymill.llm.batches import MIB, chunk_bounds, lengths, map_batches, map_rows, utf8
from tidymill.llm.ragged import row_sums
from tidymill.llm.samples import sample_labels, deterministic_uniform
from tidymill.llm.words import (
    GOLDEN_RATIO_64,
    WORDS_AND_PUNCTUATION,
    deterministic_random,
    mix64,
    split_words,
    word_hashes,
)
from tidymill.operators.ordering import lookup_position
from tidymill.storage import materialize_as_parquet

_START_OF_TEXT, _SAME_AGAIN = deterministic_random(2, seed=1)
_CHUNK_BYTES = MIB // 4


@dataclass(frozen=True)
class ImportanceModel:
    """The log ratio of target to raw probability for each hash bucket.

    Likelihood ratios are only comparable between texts of similar length, so the log weight of a text with more than
    `passage_tokens` tokens is normalized to that length.
    """

    log_ratios: np.ndarray
    passage_tokens: int = 128

    def log_weights(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and log importance weight of each text."""
        bucket_ids, offsets = _ngram_buckets(texts, len(self.log_ratios))
        n_passages = np.maximum(np.diff(offsets) / self.passage_tokens, 1)
        return (
            np.diff(offsets),
            row_sums(self.log_ratios[bucket_ids].sum(axis=0), offsets) / n_passages,
        )


def fit_importance_model(
    docs: DataFrame,
    targets: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    n_buckets: int = 2**14,
    max_targets: int = 200_000,
    smoothing: float = 32.0,
) -> ImportanceModel:
    """Fit the raw model on all of `docs`, and the target model on those whose id is in `targets`, in one pass.

    At most `max_targets` ids are sampled and broadcast. Null ids never match, and null texts are ignored. Raw counts
    are scaled to the target total, and `smoothing` is added to every bucket of both models to limit the influence of
    rare n-grams. If `targets` or `docs` is empty, every weight is 1.
    """
    target_ids = F.broadcast(sample_labels(targets, doc_id, F.lit(1), max_targets))
    labeled = docs.select(
        as_column(doc_id).alias("doc_id"), utf8(text).alias("text")
    ).join(target_ids, "doc_id", "left")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in batches:
            for start, end in chunk_bounds(lengths(batch["text"]), _CHUNK_BYTES):
                bucket_ids, offsets = _ngram_buckets(
                    batch["text"][start:end], n_buckets
                )
                is_target = np.repeat(
                    batch["label"][start:end].fill_null(0).to_numpy(), np.diff(offsets)
                )
                counts += np.bincount(
                    (bucket_ids + n_buckets * is_target).ravel(),
                    minlength=2 * n_buckets,
                )
        non_target, target = counts.reshape(2, n_buckets)
        used_buckets = np.flatnonzero(non_target + target)
        yield used_buckets, (non_target + target)[used_buckets], target[used_buckets]

    partial_counts = map_batches(
        labeled.select("text", "label"),
        count_ngrams,
        "bucket long, raw long, target long",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    used_buckets, raw, target = (column.to_numpy() for column in totals.columns)
    log_ratios = np.zeros(n_buckets)
    log_ratios[used_buckets] = np.log(
        (target + smoothing) / (raw / raw.sum() * target.sum() + smoothing)
    )
    return ImportanceModel(log_ratios)


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    size: int | None = None,
    min_log_weight: float = -16.0,
    seed: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, `n_tokens`, `log_weight`, `sampling_key` and a `kept` flag for sampled rows.

    The sample contains the rows with the `size` largest keys. `size` defaults to the number of documents with a log
    weight of at least `min_log_weight`, so only as many rows are filtered out as are clearly unlike the target.

    The noise is deterministic given `seed`, id and text, so duplicate rows share a key. All rows tied at the cutoff
    are kept. Null and blank texts have a null key and are never kept; a null id is treated like any other id.
    """

    def score_texts(texts: pa.Array, uniform_draws: pa.Array) -> tuple:
        n_tokens, log_weights = model.log_weights(texts)
        sampling_keys = log_weights - np.log(-np.log(uniform_draws.to_numpy()))
        return n_tokens, log_weights, pa.array(sampling_keys, mask=n_tokens == 0)

    input_cols = [utf8(text), deterministic_uniform(F.lit(seed), doc_id, text)]
    output_schema = "n_tokens long, log_weight double, sampling_key double"
    weighted = materialize_as_parquet(
        map_rows(docs, input_cols, score_texts, output_schema, keep, _CHUNK_BYTES)
    )
    candidates = weighted.filter(F.col("sampling_key").isNotNull())
    n_candidates, n_passing = candidates.agg(
        F.count("*"), F.count_if(F.col("log_weight") >= min_log_weight)
    ).first()
    size = n_passing if size is None else min(size, n_candidates)
    if size <= 0:
        return weighted.withColumn("kept", F.lit(False))
    cutoff_row = lookup_position(
        candidates.select("sampling_key"), [descending("sampling_key")], [size - 1]
    ).first()
    return weighted.withColumn(
        "kept",
        F.coalesce(F.col("sampling_key") >= cutoff_row["sampling_key"], F.lit(False)),
    )


def _ngram_buckets(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the unigram (row 0) and bigram (row 1) ending at each token, and per-text offsets.

    A token equal to the previous one is replaced by a sentinel, so all consecutive repeats share the same statistics.
    """
    words = split_words(texts, WORDS_AND_PUNCTUATION, fold_case=False)

    def lag_tokens(tokens: np.ndarray) -> np.ndarray:
        shifted = np.append(_START_OF_TEXT, tokens)
        shifted[words.offsets] = _START_OF_TEXT
        return shifted[:-1]

    tokens = word_hashes(words)
    tokens[tokens == lag_tokens(tokens)] = _SAME_AGAIN
    ngram_hashes = np.stack(
        [tokens, mix64(lag_tokens(tokens) * GOLDEN_RATIO_64 + tokens)]
    )
    return (((ngram_hashes >> 32) * np.uint64(n_buckets)) >> 32).view(
        np.int64
    ), words.offsets
