"""Brute-force reference implementations of the deduplication operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby

import numpy as np

Rows = Sequence[tuple[int | None, str | None]]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_set, run in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    )
    return [(run[0], run[-1] + 1) for run in runs]


def without_repeated_bytes(rows: Rows, width: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, result = set(), []
    for doc_id, data in sorted(
        encoded, key=lambda row: (row[0] is not None, row[0] or 0, row[1])
    ):
        mask = [False] * len(data)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = [True] * width
            seen.add(data[start : start + width])
        result.append(
            (
                doc_id,
                len(data),
                mask_to_spans(mask),
                bytes(byte for byte, removed in zip(data, mask) if not removed),
            )
        )
    return result


def without_repeated_words(rows: Rows, window: int) -> list[tuple]:
    def build_ngrams(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in build_ngrams(split_words(text))
    )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        mask = [False] * len(words)
        for start, ngram in enumerate(build_ngrams(words)):
            if counts[ngram] > 1:
                mask[start : start + window] = [True] * window
        deduped_text = " ".join(
            word for word, removed in zip(words, mask) if not removed
        )
        result.append((doc_id, len(words), mask_to_spans(mask), deduped_text))
    return result


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def find_similar_pairs(
    rows: Rows, width: int, threshold_pct: int
) -> list[tuple[int, int]]:
    shingle_sets = [
        (doc_id, doc_shingles)
        for doc_id, text in rows
        if (doc_shingles := shingles(text, width))
    ]
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def near_duplicates(rows: Rows, width: int, threshold_pct: int) -> list[tuple]:
    roots = connected_components(
        dict(rows), find_similar_pairs(rows, width, threshold_pct)
    )
    return [
        (doc_id, len(shingles(text, width)), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, text in rows
    ]


def near_duplicate_vectors(
    ids: Sequence[int], vectors: np.ndarray, cosine: float
) -> list[tuple]:
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= cosine) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = connected_components(
        ids, ((ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency)))
    )
    return [
        (vec_id, int(row.sum()), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, row in zip(ids, adjacency)
    ]
