"""Loaders for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidymill.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus documents, which have the columns in `DOCUMENT_COLUMNS`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels for a subset of documents: `doc_id` and the 0/1 flags `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the evaluation items (`item_id`, `text`) that must be excluded from training data."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
