"""Brute-force reference implementations of the operators in pure Python."""

import re
from collections.abc import Iterable
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(LOWERCASE_TABLE)
    )


def windows(words: list, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def repeated_positions(docs: list[tuple], n: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by an n-gram seen in an earlier document."""
    seen, positions_by_doc = set(), {}
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        ngrams = windows(split(text), n)
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        positions_by_doc[doc_id] = {
            start + offset for start in starts for offset in range(n)
        }
        seen.update(ngrams)
    return positions_by_doc


def shingles(text: str | None, n: int = 5) -> set[tuple]:
    words = split((text or "").translate(LOWERCASE_TABLE))
    return set(windows(words, min(n, len(words)))) if words else set()


def jaccard_links(
    docs: list[tuple], threshold_pct: int = 80, n: int = 5
) -> set[tuple[int, int]]:
    shingle_sets = {doc_id: shingles(text, n) for doc_id, text in docs}
    edges = set()
    for a, b in combinations(
        sorted(doc_id for doc_id in shingle_sets if shingle_sets[doc_id]), 2
    ):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if 100 * n_shared >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            edges.add((a, b))
    return edges


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
