from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import tokenizer_path
from tidymill.llm.corpus import DOCUMENT_COLUMNS, WORD_TOKENIZER

SYLLABLES = "ka lo mi ré"
CLEAN = {doc_id: generate_text(doc_id, 200, SYLLABLES) for doc_id in range(100)}
PASSAGE = generate_text(500, 60, SYLLABLES)
QUESTION = generate_text(501, 30, SYLLABLES)
PASSAGE_CONTEXTS = {
    200: (generate_text(502, 200, SYLLABLES) + ".", "."),
    201: (generate_text(503, 200, SYLLABLES) + ",", ","),
}
INJECTED_DOCS = {
    100: CLEAN[1],
    101: mutate_text(CLEAN[2], 1, 2),
    102: f"{generate_text(504, 200, SYLLABLES)} {QUESTION}",
    **{doc_id: PASSAGE.join(parts) for doc_id, parts in PASSAGE_CONTEXTS.items()},
    **{
        doc_id: generate_text(doc_id, 200).replace(" ", " $$$ ")
        for doc_id in range(300, 330)
    },
}


def table(spark, rows):
    metadata_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("web"),
        "n_chars": F.length("text").cast("long"),
    }
    return create_documents_df(spark, rows).withColumns(metadata_cols)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    table(spark, (CLEAN | INJECTED_DOCS).items()).write.parquet(
        f"{path}/documents.parquet"
    )
    spark.range(70).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, folder):
    expected = CLEAN | {
        doc_id: "".join(parts) for doc_id, parts in PASSAGE_CONTEXTS.items()
    }
    result = corpus_pipeline.run(spark, folder).collect()
    assert sorted((row.doc_id, tuple(row.token_ids)) for row in result) == [
        (doc_id, token_ids(tokenizer_path(WORD_TOKENIZER), text))
        for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality", 10),
        ("near_duplicates", 13),
        ("repeated_passages", 11),
        ("decontamination", 14),
    ],
)
def test_filter_stages_preserve_schema_for_edge_case_rows(
    spark, folder, name, rows_left
):
    # Negated ids match no labels, so the quality stage drops only the texts without tokens.
    docs = table(
        spark, [(doc_id and -abs(doc_id), text) for doc_id, text in edge_case_rows()]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
    rows = result.collect()
    assert len(rows) == rows_left
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_encode_keeps_all_edge_case_rows(spark, folder):
    assert len(
        corpus_pipeline.encode(spark, table(spark, edge_case_rows()), folder).collect()
    ) == len(edge_case_rows())


def test_all_stages_handle_empty_input(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), folder).collect() == []
