"""Naive pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER) if lower else text)


def ngrams(tokens: list, n: int) -> list[tuple]:
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def shingles(text: str | None, n: int = 5) -> set[tuple]:
    tokens = words(text)
    return set(ngrams(tokens, min(n, len(tokens)))) if tokens else set()


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def lowest_reachable(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_components(
    texts: dict[int, str | None], n: int = 5, threshold_pct: int = 75
) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    postings, edges = defaultdict(list), []
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            d for shingle in doc_shingles for d in postings[shingle]
        ).items():
            if 100 * overlap >= threshold_pct * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    return lowest_reachable(shingle_sets, edges)


def remove_duplicate_spans(
    texts: list[str | None], min_length: int
) -> list[tuple[list, bytes]]:
    """Return the removed duplicate spans and remaining bytes of each text, in input order."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
                ),
            )
        )
    return results
