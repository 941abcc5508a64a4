"""Brute-force reference implementations of deduplication and search in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations

from tests.llm.corpora import split


def remove_duplicate_spans(
    texts: list[str | None], min_bytes: int
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        x[i : i + min_bytes] for x in contents for i in range(len(x) - min_bytes + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for i in range(len(content) - min_bytes + 1):
            if window_counts[content[i : i + min_bytes]] > 1:
                duplicate_mask[i : i + min_bytes] = b"\1" * min_bytes
        remaining = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        results.append(
            ([run.span() for run in re.finditer(b"\1+", duplicate_mask)], remaining)
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split((text or "").encode().lower().decode())
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def near_duplicate_groups(rows: list[tuple], width: int) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id)`` per row, using all-pairs Jaccard similarity."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]

    def min_doc_id(group: int) -> int | None:
        ids = (
            doc_id for (doc_id, _), doc_group in zip(rows, groups) if doc_group == group
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    return [
        (row[0], len(shingle_set), min_doc_id(group))
        for row, shingle_set, group in zip(rows, shingle_sets, groups)
    ]


def exact_top_k(vectors: dict, query_ids, score_fn, k):
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k``, excluding itself."""
    results = []
    for query_id in sorted(set(query_ids) & set(vectors)):
        scores = sorted(
            (-score_fn(vectors[query_id], x), i)
            for i, x in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, -x) for rank, (x, i) in enumerate(scores[:k], 1)
        ]
    return results


def inner_product(a: dict, b: dict) -> int:
    return sum(weight * b.get(term, 0) for term, weight in a.items())


def cosine(a, b) -> float:
    return math.fsum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))
