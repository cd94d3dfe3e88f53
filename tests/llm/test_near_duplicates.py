from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    mutate_text,
    edge_case_rows,
    generate_text,
)
from tidymill.llm import Similarity, drop_near_duplicates, near_duplicate_classes
from tidymill.llm.components import connected_components
from tidymill.llm.loners import find_loners


def make_near_duplicate_rows() -> list[tuple[int, str]]:
    """Build variants around the similarity threshold, a chain of cumulative edits, and short texts sharing a passage."""
    original = generate_text(10, 120)
    passage = generate_text(11, 60)
    chain = [generate_text(12, 150)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 3))
    unique_words = [f"w{i}" for i in range(103)]
    texts = [
        *[original] * 30,
        *[mutate_text(original, seed, 1 + seed % 6) for seed in range(120)],
        *[
            mutate_text(mutate_text(original, seed, 6), -seed, 1)
            for seed in range(5, 120, 6)
        ],
        *chain,
        *[
            f"{passage} {generate_text(100 + seed, 4 + seed % 20)}"
            for seed in range(60)
        ],
        *map(" ".join, [unique_words, unique_words[:83], unique_words[21:]]),
        *["Two words", "two\t\nWORDS ", "two words more", "É", "é"],
    ]
    return list(
        zip(random.Random(0).sample(range(100, 10_000), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize("tile_rows", [8, 256])
def test_near_duplicate_classes_match_brute_force(spark, tile_rows):
    rows = [*make_near_duplicate_rows(), *edge_case_rows()]
    classes_df = near_duplicate_classes(
        create_documents_df(spark, rows),
        Similarity(shingle_words=4),
        tile_rows=tile_rows,
    )
    assert to_multiset(classes_df) == brute_force.near_duplicate_classes(rows, size=4)


def test_find_loners_returns_only_template_pages_without_near_duplicates(spark):
    template = generate_text(20, 200)
    texts = [f"{template} {generate_text(seed, 45)}" for seed in range(100, 130)]
    unique_words = [f"w{i}" for i in range(104)]
    texts += [
        mutate_text(texts[0], 1, 1),
        " ".join(unique_words),
        " ".join(unique_words[:84]),
    ]
    rows = [
        (node // 31, node, node, len(brute_force.shingles(text, 5)), text)
        for node, text in enumerate(texts)
    ]
    nodes_df = spark.createDataFrame(
        rows, "group long, node long, text_key long, n_shingles long, payload string"
    )
    isolated_df = find_loners(
        nodes_df.select("group", "node"),
        nodes_df,
        nodes_df.union(nodes_df),
        Similarity(),
    )
    assert sorted(isolated_df.collect()) == [(0, node) for node in range(1, 30)]


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (5, mutate_text(text, 1, 1)),
        (9, text),
        (None, text),
        (None, other_text),
        (1, ""),
        (2, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == {
        (5,): 1,
        (None,): 1,
        (1,): 1,
        (2,): 1,
    }


def test_empty_table(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []


def test_odd_sketches_estimate_high_jaccard_similarity():
    similarity = Similarity()
    original = generate_text(1, 1000)
    texts = [mutate_text(original, seed, seed) for seed in range(12)]
    sketches = [
        np.frombuffer(sketch, np.uint8)
        for sketch in similarity.sign(pa.array(texts))[2].to_pylist()
    ]
    errors = []
    for a, b in combinations(range(len(texts)), 2):
        shingles_a = brute_force.shingles(texts[a], 5)
        shingles_b = brute_force.shingles(texts[b], 5)
        estimate = similarity.estimate(
            np.bitwise_count(sketches[a] ^ sketches[b]).sum()
        )
        errors.append(
            abs(estimate - len(shingles_a & shingles_b) / len(shingles_a | shingles_b))
        )
    assert np.mean(errors) < 0.025 and max(errors) < 0.08


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    nodes = random.Random(0).sample(range(-(10**12), 10**12), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100], strict=True),
        *[(max(nodes[100:]), node) for node in nodes[100:]],
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long"), links_per_task=100
    )
    expected = {
        node: min(members)
        for node, members in brute_force.components(nodes, edges).items()
    }
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
