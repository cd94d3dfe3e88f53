"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and are stored slot by
slot with one bit per language, so ANDing an n-gram's slots gives a bitmask of all languages that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidymill.functions.columns import as_column
from tidymill.llm.batches import MIB, chunk_bounds, lengths, map_batches, map_rows
from tidymill.llm.ragged import flat_bytes, row_indices
from tidymill.llm.samples import deterministic_uniform
from tidymill.llm.words import mix64, sliding_uint64
from tidymill.storage import materialize_as_parquet

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 5)

_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit `l % 8` of `planes[l // 8, slot]` belongs to the filter for `languages[l]`."""

    languages: tuple[str, ...]
    planes: np.ndarray
    slot_bits: int
    probes: int

    def false_positive_rates(self) -> np.ndarray:
        """Return the estimated false positive rate of each language's Bloom filter."""
        set_bits = np.array(
            [np.bincount(plane, minlength=256) @ _BITS_OF_BYTE for plane in self.planes]
        )
        return (
            set_bits.ravel()[: len(self.languages)] / 2**self.slot_bits
        ) ** self.probes

    def count_hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's Bloom filter hit count per language, and its total n-gram count."""
        hits = np.zeros((len(texts), len(self.planes), 8), np.int64)
        totals = np.zeros(len(texts), np.int64)
        for rows, hashes in _iter_ngram_hashes(texts):
            totals += np.bincount(rows, minlength=len(texts))
            slots = [
                (hashes >> probe * self.slot_bits) & (2**self.slot_bits - 1)
                for probe in range(self.probes)
            ]
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce([plane[slot] for slot in slots])
                # A histogram of the masks gives the hit counts for eight languages in one pass.
                histogram = np.bincount(rows * 256 + masks, minlength=len(texts) * 256)
                hits[:, plane_idx] += histogram.reshape(-1, 256) @ _BITS_OF_BYTE
        return hits.reshape(len(texts), -1)[:, : len(self.languages)], totals


def fit_language_filters(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    docs_per_language: int = 5000,
    min_rate: float = 2e-6,
    min_relative_rate: float = 0.25,
    slot_bits: int = 20,
    probes: int = 2,
) -> LanguageFilters:
    """Build the Bloom filters from a hash-based sample of about `docs_per_language` texts per language.

    An n-gram is added to a language's filter if its rate in that language is at least `min_rate`, and at least
    `min_relative_rate` times its highest rate in any language. This prevents quotations and boilerplate from being
    added to every filter. Rows with a null text or language are skipped, and texts are deduplicated per language. The
    model uses `2 ** slot_bits` bits per language.
    """
    if not 0 < slot_bits * probes <= 64:
        raise ValueError(
            "all probes come from one 64-bit hash, so slot_bits * probes must be from 1 to 64"
        )
    labeled = docs.select(
        as_column(language).cast("string").alias("language"),
        _to_valid_utf8(text).alias("text"),
    ).dropna()
    doc_counts = (
        labeled.groupBy("language")
        .count()
        .orderBy(F.desc("count"), "language")
        .collect()
    )
    languages = tuple(name for name, _ in doc_counts)
    planes = np.zeros(((len(languages) + 7) // 8, 2**slot_bits), np.uint8)
    if languages:
        language_idx = F.array_position(F.lit(list(languages)), F.col("language")) - 1
        fractions = F.lit([docs_per_language / n_docs for _, n_docs in doc_counts])
        sample = labeled.select(language_idx.alias("language"), "text").filter(
            deterministic_uniform("text") < fractions[F.col("language")]
        )
        slots = [
            F.shiftright("gram", probe * slot_bits).bitwiseAND(2**slot_bits - 1)
            for probe in range(probes)
        ]
        slot_masks = (
            _select_distinctive_ngrams(sample.distinct(), min_rate, min_relative_rate)
            .select("language", F.explode(F.array(*slots)).alias("slot"))
            .groupBy(F.shiftright("language", 3).cast("short").alias("plane"), "slot")
            .agg(
                F.bit_or(F.expr("shiftleft(1, int(language % 8))"))
                .cast("short")
                .alias("mask")
            )
            .toArrow()
        )
        planes[slot_masks["plane"].to_numpy(), slot_masks["slot"].to_numpy()] = (
            slot_masks["mask"].to_numpy()
        )
    return LanguageFilters(languages, planes, slot_bits, probes)


def identify_language(
    docs: DataFrame,
    filters: LanguageFilters,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns, its predicted language `lang_pred`, and a `score`.

    The score is the fraction of the text's n-grams found in that language's filter, corrected for false positives.
    Null texts and texts without letters get `und` with score 0, as does every text if the model has no languages. Ties
    go to the language with the most training rows. Texts are never truncated, duplicate rows are preserved, and no
    shuffle is required.
    """
    labels = np.array([*filters.languages, UNDETERMINED], object)
    fp_rates = filters.false_positive_rates()

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hits, totals = filters.count_hits(texts)
        scores = (hits / np.maximum(totals, 1)[:, None] - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        scores = np.column_stack([scores.clip(0, 1), np.zeros(len(texts))])
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best_idx = np.where(has_letter, scores.argmax(axis=1), -1)
        return labels[best_idx], scores[np.arange(len(texts)), best_idx]

    return map_rows(
        docs,
        [_to_valid_utf8(text)],
        predict,
        "lang_pred string, score double",
        keep,
        chunk_size=MIB // 16,
    )


def _to_valid_utf8(text: str) -> Column:
    return F.make_valid_utf8(as_column(text).cast("string"))


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (row indices, n-gram hashes), after lowercasing and collapsing ASCII non-letters to one space."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    data, offsets = flat_bytes(padded)
    letters = np.frombuffer(data.translate(_LETTERS_ONLY), np.uint8)
    keep_mask = np.ones(len(letters) + 1, bool)
    keep_mask[1:-1] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    keep_mask[offsets] = True
    keep_idx = np.flatnonzero(keep_mask[:-1])
    windows = sliding_uint64(letters[keep_idx].tobytes())
    rows = row_indices(np.searchsorted(keep_idx, offsets))
    for size in NGRAM_SIZES:
        for start in range(0, len(rows) - size + 1, MIB):
            end = min(start + MIB, len(rows) - size + 1)
            in_same_text = rows[start:end] == rows[start + size - 1 : end + size - 1]
            hashes = mix64(windows[start:end] & (2 ** (8 * size) - 1)).view(np.int64)
            yield rows[start:end][in_same_text], hashes[in_same_text]


def _select_distinctive_ngrams(
    sample: DataFrame, min_rate: float, min_relative_rate: float
) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                for start, end in chunk_bounds(lengths(texts), MIB // 4):
                    for _, hashes in _iter_ngram_hashes(texts[start:end]):
                        unique_hashes, hash_counts = np.unique(
                            hashes, return_counts=True
                        )
                        yield np.full(
                            len(unique_hashes), language
                        ), unique_hashes, hash_counts

    partial_counts = map_batches(
        sample, count_ngrams, "language long, gram long, uses long"
    )
    counts = materialize_as_parquet(
        partial_counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rates = counts.join(totals, "language").withColumn(
        "rate", F.col("uses") / F.col("total")
    )
    return (
        rates.filter(F.col("rate") >= min_rate)
        .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
        .filter(F.col("rate") >= min_relative_rate * F.col("top_rate"))
    )
