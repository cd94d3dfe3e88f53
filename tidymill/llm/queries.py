"""Queries that run each corpus operator on a directory of tables and return one row per document.

Text and token outputs are reported as digests, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill.llm.batches import utf8
from tidymill.llm.bpe import encode_texts
from tidymill.llm.corpus import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    load_benchmark,
    load_documents,
    load_labels,
)
from tidymill.llm.decontamination import find_contamination
from tidymill.llm.importance import fit_importance_model, resample
from tidymill.llm.language_id import fit_language_filters, identify_language
from tidymill.llm.minhash import Similarity
from tidymill.llm.near_duplicates import near_duplicate_classes
from tidymill.llm.repeated_spans import remove_repeated_spans
from tidymill.llm.token_counts import count_tokens
from tidymill.llm.token_files import read_token_files, write_token_files
from tidymill.llm.toxicity import fit_toxicity_model, score_toxicity
from tidymill.llm.vocabularies import tokenizer_path
from tidymill.storage import create_scratch_folder

CONTEXT_TOKENS = 2048


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns the row to `fold` out of `n_folds`. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, training on the 75% that are not `held_out`."""
    docs = load_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_language(docs, filters, keep=["doc_id", "held_out"])


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights targeting the documents labeled high quality, and flag sampled rows as `kept`."""
    docs = load_documents(spark, data_dir)
    return resample(
        docs,
        fit_importance_model(
            docs, load_labels(spark, data_dir).filter(F.col("quality") == 1)
        ),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's start offset, token count and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        load_documents(spark, data_dir),
        output_dir,
        tokenizer_path(BYTE_TOKENIZER),
        end_id=0,
    )
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity over 4-word shingles, and flag one per cluster as `kept`."""
    return near_duplicate_classes(
        load_documents(spark, data_dir), Similarity(shingle_words=4, percent=80)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a benchmark 13-gram, and the benchmark items it matches."""
    contamination = find_contamination(
        load_documents(spark, data_dir), load_benchmark(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text."""
    docs = load_documents(spark, data_dir)
    return encode_texts(
        docs, tokenizer_path(WORD_TOKENIZER), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate spans of at least 200 bytes, and hash the remaining text."""
    return remove_repeated_spans(load_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(utf8("remaining"), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, training on the labels of the 80% that are not `held_out`."""
    docs = load_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(docs, load_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in every document, and flag those that exceed the `CONTEXT_TOKENS` context window."""
    counts = count_tokens(
        load_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
