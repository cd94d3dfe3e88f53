"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from tests.llm.corpora import Row

load_tokenizer = cache(Tokenizer.from_file)


def token_ids(tokenizer_file: str, text: str | None) -> tuple[int, ...]:
    return tuple(
        load_tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids
    )


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    members = {node: {node} for node in nodes}
    for src, dst in edges:
        if members[src] is not members[dst]:
            merged = members[src] | members[dst]
            members.update(dict.fromkeys(merged, merged))
    return members


def near_duplicate_classes(
    rows: list[Row], size: int, threshold_pct: int = 80
) -> Counter:
    shingle_sets = [shingles(text, size) for _, text in rows]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    indices = list(range(len(rows)))
    clusters = components(
        indices,
        [
            (a, b)
            for a, b in combinations(indices, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    result = Counter()
    for index, (doc_id, _) in enumerate(rows):
        canonical_id = min(
            {rows[member][0] for member in clusters[index]} - {None}, default=None
        )
        result[
            doc_id, len(shingle_sets[index]), canonical_id, doc_id == canonical_id
        ] += 1
    return result


def true_runs(mask: list[bool]) -> tuple[tuple[int, int], ...]:
    runs = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return tuple((run[0], run[-1] + 1) for run in runs)


def repeated_spans(rows: list[Row], size: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    result = Counter()
    for (doc_id, original), text in zip(rows, texts, strict=True):
        removed_mask = [False] * len(text)
        for start in range(len(text) - size + 1):
            if window_counts[text[start : start + size]] > 1:
                removed_mask[start : start + size] = [True] * size
        remaining = bytes(
            byte
            for byte, is_removed in zip(text, removed_mask, strict=True)
            if not is_removed
        )
        result[
            doc_id,
            len(text),
            sum(removed_mask),
            true_runs(removed_mask),
            None if original is None else remaining,
        ] += 1
    return result


def contamination(rows: list[Row], items: list[Row], size: int = 13) -> Counter:
    def find_words(text: str | None) -> list[re.Match]:
        return list(re.finditer(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    items_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = tuple(word[0] for word in find_words(text))
        for start in range(max(len(words) - size + 1, 1) if words else 0):
            items_by_ngram.setdefault(words[start : start + size], set()).add(item_id)

    result = Counter()
    for doc_id, text in rows:
        word_matches = find_words(text)
        words, hit_mask, matched_ids = (
            tuple(word[0] for word in word_matches),
            [False] * len(word_matches),
            set(),
        )
        for length in set(map(len, items_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(words[start : start + length]):
                    hit_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids
        spans = tuple(
            (word_matches[begin].start(), word_matches[end - 1].end())
            for begin, end in true_runs(hit_mask)
        )
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        result[
            doc_id,
            len(words),
            sum(hit_mask),
            spans,
            sorted_ids,
            any(hit_mask) and 20 * sum(hit_mask) >= len(words),
        ] += 1
    return result
