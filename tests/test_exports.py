from __future__ import annotations

import csv
import json
import math
import random
from datetime import datetime

import pytest

from tests.awkward_tables import TEXTS
from tests.compare import assert_rows
from tidymill import sources
from tidymill.session import overridden

ROWS = [(text, index, text) for index, text in enumerate(TEXTS)] + [
    (None, None, None)
] * 2


@pytest.fixture
def table(spark):
    return spark.createDataFrame(ROWS, "first string, number bigint, last string")


def test_csv_files_are_valid_and_have_headers(table, tmp_path):
    for _ in range(2):
        sources.write_csv(table, str(tmp_path))
    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == table.columns
        records += data_rows
    assert_rows(
        records, [["" if cell is None else str(cell) for cell in row] for row in ROWS]
    )


def test_csv_preserves_arbitrary_column_names(spark, tmp_path):
    names = [text for text in TEXTS if text is not None] + ["Pen", "'quoted'", "''"]
    sources.write_csv(
        spark.range(1).selectExpr(*["id"] * len(names)).coalesce(1).toDF(*names),
        str(tmp_path),
    )
    (path,) = tmp_path.glob("*.csv")
    with path.open(encoding="utf-8", newline="") as file:
        assert list(csv.reader(file)) == [names, ["0"] * len(names)]


def test_csv_can_distinguish_empty_string_from_null(spark, table, tmp_path):
    sources.write_csv(table, str(tmp_path), keep_empty_text=True)
    assert_rows(
        sources.read_csv_export(
            spark, str(tmp_path), table.schema, keep_empty_text=True
        ),
        ROWS,
    )


def test_csv_preserves_precision_and_writes_nan_as_null(spark, tmp_path):
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 1)
    df = spark.createDataFrame(
        [(0.1 + 0.2, timestamp), (math.nan, None)], "x double, time timestamp_ntz"
    )
    sources.write_csv(df, str(tmp_path))
    rows = sources.read_csv_export(spark, str(tmp_path), df.schema).collect()
    assert set(rows) == {(0.1 + 0.2, timestamp), (None, None)}


def test_single_column_csv_preserves_null_rows(spark, tmp_path):
    df = spark.createDataFrame([(1,), (None,)], "x bigint")
    sources.write_csv(df, str(tmp_path))
    assert_rows(sources.read_csv_export(spark, str(tmp_path), df.schema), df)


def test_json_arrays_are_valid_complete_and_size_limited(spark, table, tmp_path):
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        for _ in range(2):
            sources.write_json_arrays(table.coalesce(1), str(tmp_path), file_bytes=1)
    texts = [path.read_text(encoding="utf-8") for path in tmp_path.glob("*.json")]
    arrays = [json.loads(text) for text in texts]
    assert max(map(len, arrays)) == 3 and "é" in "".join(texts)
    assert_rows([record.values() for array in arrays for record in array], ROWS)


def test_empty_table_writes_empty_json_array(table, tmp_path):
    sources.write_json_arrays(table.limit(0), str(tmp_path))
    assert [json.loads(path.read_text()) for path in tmp_path.glob("*.json")] == [[]]


def test_json_lines_include_all_fields(table, tmp_path):
    sources.write_json_lines(table, str(tmp_path))
    lines = [
        line
        for path in tmp_path.glob("*.jsonl")
        for line in path.read_bytes().splitlines()
    ]
    assert_rows([json.loads(line).values() for line in lines], ROWS)


@pytest.mark.parametrize(
    "write", [sources.write_csv, sources.write_json_arrays, sources.write_json_lines]
)
def test_export_does_not_overwrite_unrelated_files(table, tmp_path, write):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            write(table, str(path))
    assert notes_path.read_text() == "keep me"
