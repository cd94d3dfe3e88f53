"""Small test corpora. All texts, including the deliberately garbled ones, are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score lang_pred language kept n_tokens n_bytes token_ids sketch fingerprint spans remaining text_key node group "
    "root label count row size copies kept_0 c0 component_id held_out"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha vor é bin dal"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return rows covering null and duplicate ids, duplicate rows, and null, empty, blank, garbled and very long texts."""
    duplicate_row = (7, generate_text(1, 60))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "One"),
        (5, "12 345 … !?"),
        (
            6,
            "It's <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> İΣ é̖  x　語 🙂\x00  we'll\n\n go.",
        ),
        duplicate_row,
        duplicate_row,
        (8, generate_text(2, 50)),
        (8, generate_text(3, 50)),
        (None, generate_text(4, 50)),
        (None, None),
        (-9, generate_text(5, 30_000)),
        (2**62, "ab" * 1500),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a three-partition DataFrame of `doc_id` and `text`, plus extra columns with conflicting names."""
    ids, texts = list(zip(*rows, strict=True)) or ([], [])
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})
    )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.collect()))
