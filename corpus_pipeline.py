"""From raw documents to training tokens: filter by quality, deduplicate, decontaminate and encode.

Each stage consumes the previous stage's output, and all but the last return the columns of the documents table. Other
input columns are dropped, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidymill import llm
from tidymill.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_TOKENIZER,
    load_benchmark,
    load_documents,
    load_labels,
)
from tidymill.storage import materialize_as_parquet, workspace


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample toward documents labelled high quality. Drop null and blank texts; keep or drop duplicates together."""
    model = llm.fit_importance_model(
        docs, load_labels(spark, sf_dir).filter(F.col("quality") == 1)
    )
    return (
        llm.resample(docs, model, keep=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% Jaccard similarity of 5-word shingles).

    Null ids sort last, duplicate rows count as one, and texts without words are not duplicates of each other.
    """
    return llm.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), llm.Similarity(shingle_words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated span of 200 bytes or more, and recompute `n_chars` for the modified documents.

    Documents left empty are dropped, including both copies of a long duplicate row. Null and empty inputs are kept.
    """
    metadata_cols = [name for name in DOCUMENT_COLUMNS if name != "text"]
    deduped_df = llm.remove_repeated_spans(
        docs, min_bytes=200, whole_characters=True, keep=metadata_cols
    )
    text = F.col("remaining").cast("string")
    is_unchanged = F.col("n_removed") == 0
    updates = {
        "text": text,
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(F.length(text)),
    }
    return (
        deduped_df.filter(is_unchanged | (text != ""))
        .withColumns(updates)
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more of their words in benchmark passages. All other rows are unchanged."""
    flagged_df = llm.find_contamination(
        docs, load_benchmark(spark, sf_dir), keep=DOCUMENT_COLUMNS
    )
    return flagged_df.filter(~F.col("contaminated")).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize texts (null as empty), returning `doc_id`, `lang`, `source`, `n_tokens`, `token_ids` and `decoded`."""
    tokenizer = llm.tokenizer_path(WORD_TOKENIZER)
    return llm.encode_texts(
        docs, tokenizer, keep=["doc_id", "lang", "source"], round_trip=True
    )


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`.

    Each result is materialized as Parquet in shared storage, so losing an executor never recomputes a finished stage.
    """
    docs = load_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as work_dir:
        for _, stage in filter_stages:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir), work_dir)
        return materialize_as_parquet(final_stage(spark, docs, sf_dir))
