"""Word segmentation kernels, vectorized over all characters in a batch of texts."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from topicmill.kernels.arrow import build_list_array, lengths_to_offsets

CODE_POINT_BITS = 21
NO_TERM = np.iinfo(np.int64).min


class PrefixTable(NamedTuple):
    """A flattened trie of all lexicon term prefixes, with ``scores`` for complete terms.

    Each key packs the 1-based index of the parent prefix with the last character's code point.
    """

    keys: pd.Index
    scores: np.ndarray


class _Matches(NamedTuple):
    """Spans and scores of matched terms with two or more characters."""

    start: np.ndarray
    end: np.ndarray
    score: np.ndarray


def _to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    return codes, lengths_to_offsets(np.fromiter(map(len, texts), np.int64, len(texts)))


def build_prefix_table(terms: list[str], scores: np.ndarray) -> PrefixTable:
    """Index scored terms by their prefixes."""
    codes, offsets = _to_code_points(terms)
    positions, ends = offsets[:-1], offsets[1:]
    parents = np.zeros(len(terms), np.int64)
    keys, values = [], []
    while len(positions):
        level_keys, inverse = np.unique(
            parents << CODE_POINT_BITS | codes[positions], return_inverse=True
        )
        is_terminal = positions + 1 == ends
        parents = inverse[~is_terminal] + sum(map(len, keys)) + 1
        keys.append(level_keys)
        values.append(np.full(len(level_keys), NO_TERM))
        values[-1][inverse[is_terminal]] = scores[is_terminal]
        positions = positions[~is_terminal] + 1
        ends = ends[~is_terminal]
        scores = scores[~is_terminal]
    # A failed lookup returns index -1, so the last entry is a sentinel for unknown prefixes.
    return PrefixTable(
        pd.Index(np.concatenate([*keys, [-1]])), np.concatenate([*values, [NO_TERM]])
    )


def _match_terms(
    codes: np.ndarray, offsets: np.ndarray, trie: PrefixTable
) -> tuple[np.ndarray, _Matches]:
    """Return the score of each individual character and all multi-character term matches."""
    is_text_start = np.zeros(len(codes) + 1, bool)
    is_text_start[offsets] = True
    start = np.arange(len(codes))
    nodes = trie.keys.get_indexer(codes.astype(np.int64))
    char_scores = trie.scores[nodes]
    matches = [(start[:0], start[:0], char_scores[:0])]
    length = 1
    while len(active := np.flatnonzero((nodes >= 0) & ~is_text_start[start + length])):
        start = start[active]
        child_keys = (nodes[active] + 1) << CODE_POINT_BITS | codes[start + length]
        nodes = trie.keys.get_indexer(child_keys)
        length += 1
        terminal = np.flatnonzero(trie.scores[nodes] != NO_TERM)
        matches.append(
            (start[terminal], start[terminal] + length, trie.scores[nodes[terminal]])
        )
    return char_scores, _Matches(*(np.concatenate(column) for column in zip(*matches)))


def _token_ends(n_chars: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return the end offset of the longest match at each position, defaulting to one character."""
    ends = np.arange(1, n_chars + 1)
    np.maximum.at(ends, start, end)
    return ends


def _on_best_path(
    char_scores: np.ndarray, matches: _Matches, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of matches that start an optimal segmentation up to the next forced boundary.

    Runs backward dynamic programming over all segments at once, one character per step.
    """
    # Best score from each position to the end of its segment; 0 at the boundaries.
    suffix_scores = np.zeros(len(is_boundary), np.int64)
    interior = np.flatnonzero(~is_boundary)
    interior_matches = np.flatnonzero(~is_boundary[matches.start])
    start = np.concatenate([interior, matches.start[interior_matches]])
    end = np.concatenate([interior + 1, matches.end[interior_matches]])
    score = np.concatenate([char_scores[interior], matches.score[interior_matches]])
    remaining = np.flatnonzero(is_boundary)[np.cumsum(is_boundary)[start]] - start
    order = np.argsort(
        remaining.astype(np.min_scalar_type(remaining.max(initial=0))), stable=True
    )
    suffix_scores[interior] = NO_TERM
    for step in np.split(order, np.cumsum(np.bincount(remaining))):
        np.maximum.at(
            suffix_scores, start[step], score[step] + suffix_scores[end[step]]
        )
    path_scores = matches.score + suffix_scores[matches.end]
    best_scores = char_scores + suffix_scores[1:]
    np.maximum.at(best_scores, matches.start, path_scores)
    return path_scores == best_scores[matches.start]


def _is_cased_or_digit(codes: np.ndarray) -> np.ndarray:
    """Return a mask of characters that are digits or uppercase or lowercase letters."""
    lookup = np.bincount(codes) > 0
    categories = [unicodedata.category(chr(code)) for code in np.flatnonzero(lookup)]
    lookup[lookup.copy()] = np.isin(categories, ["Lu", "Ll", "Nd"])
    return lookup[codes]


def cut(
    texts: list[str],
    trie: PrefixTable,
    unknown_score: int,
    best_path: bool,
    keep_alphanumeric: bool,
) -> pa.ListArray:
    """Segment each text by highest-scoring path if ``best_path`` is set, otherwise by longest match."""
    codes, offsets = _to_code_points(texts)
    char_scores, matches = _match_terms(codes, offsets, trie)
    ends = _token_ends(len(codes), matches.start, matches.end)
    # Positions that no match spans are forced boundaries, so the segments between them are independent.
    is_boundary = np.append(
        True, np.maximum.accumulate(ends) == np.arange(1, len(codes) + 1)
    )
    if best_path:
        char_scores[char_scores == NO_TERM] = unknown_score
        is_optimal = _on_best_path(char_scores, matches, is_boundary)
        ends = _token_ends(
            len(codes), matches.start[is_optimal], matches.end[is_optimal]
        )

    positions = ends[is_boundary[:-1]]
    while len(positions := positions[~is_boundary[positions]]):
        is_boundary[positions] = True
        positions = ends[positions]
    if keep_alphanumeric and len(codes):
        is_alphanumeric = _is_cased_or_digit(codes)
        is_boundary[1:-1] &= ~(is_alphanumeric[:-1] & is_alphanumeric[1:])
        is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    utf8_offsets = lengths_to_offsets(
        np.uint8(1) + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
    )
    tokens = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(utf8_offsets[boundaries].astype(np.int32)),
        pa.py_buffer("".join(texts).encode()),
    )
    return build_list_array(np.searchsorted(boundaries, offsets), tokens)
