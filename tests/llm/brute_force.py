"""Brute-force reference implementations of the corpus preparation operators."""

import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def meets_jaccard_threshold(left: set, right: set) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def label_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_near_duplicate_rows(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    component_ids = label_connected_components(
        shingles,
        lambda left, right: meets_jaccard_threshold(shingles[left], shingles[right]),
    )
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in texts
    ]


def expected_words_after_dedup(
    texts: dict[int, str], min_words: int
) -> dict[int, list[bytes]]:
    """Return each document's words, excluding near-duplicates of earlier paragraphs and n-grams seen in a lower id."""
    lines = {
        (doc_id, line_no): line
        for doc_id, text in texts.items()
        for line_no, line in enumerate(text.split("\n"))
    }
    shingles = {
        line_key: build_shingles(line, 5)
        for line_key, line in lines.items()
        if len(split_words(line)) >= min_words
    }
    canonical_keys = label_connected_components(
        shingles,
        lambda left, right: meets_jaccard_threshold(shingles[left], shingles[right]),
    )
    seen_ngrams, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, text_bytes = split_words(text), text.encode()
        line_keys = [
            (doc_id, text_bytes.count(b"\n", 0, word.start()))
            for word in re.finditer(rb"\S+", text_bytes)
        ]
        removed_indices = {
            index
            for index, line_key in enumerate(line_keys)
            if canonical_keys.get(line_key, line_key) != line_key
        }
        ngrams = [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]
        removed_indices.update(
            *[
                range(start, start + min_words)
                for start, ngram in enumerate(ngrams)
                if ngram in seen_ngrams
            ]
        )
        seen_ngrams.update(ngrams)
        remaining_words[doc_id] = [
            word for index, word in enumerate(words) if index not in removed_indices
        ]
    return remaining_words
