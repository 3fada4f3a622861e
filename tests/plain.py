"""Brute-force reference implementations that share no code with the library."""

import math
from collections import Counter
from functools import cache

import numpy as np
import regex

from tests.support import Tables


def strip(text: str | None) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or "")


def to_single_line(text: str | None) -> str:
    return regex.sub(r"\r\n|\r|\n", " ", strip(text))


def terms(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{N}_]{2,}", (text or "").lower())


def words(text: str | None) -> list[str]:
    return regex.findall(r"\P{White_Space}+", text or "")


def murmur3(text: str) -> int:
    """Return the signed 32-bit MurmurHash3 with seed 42, using the standard constants."""

    def rotate_left(value: int, bits: int) -> int:
        return (value << bits | value % 2**32 >> 32 - bits) % 2**32

    data, state = text.encode(), 42
    for offset in range(0, len(data), 4):
        block = int.from_bytes(data[offset : offset + 4], "little")
        state ^= rotate_left(block * 0xCC9E2D51, 15) * 0x1B873593 % 2**32
        if offset + 4 <= len(data):
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - (state >> 31 << 32)


class Lexicon:
    """Segmentation dictionary that maps each term to ``(freq, word_tag, dict_name)``."""

    def __init__(self, entries: dict[str, tuple]):
        self.entries = entries
        self.longest = max(map(len, entries), default=1)
        self.total = sum(entry[0] for entry in entries.values()) or 1

    def _ends(self, text: str, start: int) -> list[int]:
        ends = range(start + 2, min(start + self.longest, len(text)) + 1)
        return [start + 1] + [end for end in ends if text[start:end] in self.entries]

    def score(self, token: str) -> int:
        return round(1e6 * math.log(self.entries.get(token, [1])[0] / self.total))

    @staticmethod
    def _walk(text: str, get_token_end) -> list[str]:
        tokens, start = [], 0
        while start < len(text):
            tokens.append(text[start : get_token_end(start)])
            start += len(tokens[-1])
        return tokens

    def best_path(self, text: str) -> list[str]:
        best = {len(text): (0, None)}
        for start in reversed(range(len(text))):
            ends = self._ends(text, start)
            best[start] = max(
                (self.score(text[start:end]) + best[end][0], end) for end in ends
            )
        return self._walk(text, lambda start: best[start][1])

    def longest_match(self, text: str) -> list[str]:
        return self._walk(text, lambda start: self._ends(text, start)[-1])


@cache
def lexicon(tables: Tables, *names: str) -> Lexicon:
    latest = {
        strip(term): (1 if freq is None else freq, tag, name)
        for _, name, term, freq, tag in sorted(tables.rows("dict_entries"))
        if name in names or not names
    }
    return Lexicon(
        {term: entry for term, entry in latest.items() if term and entry[0] > 0}
    )


def stop_words(tables: Tables, list_name: str) -> set[str]:
    return {
        strip(line) for _, name, line in tables.rows("stop_lines") if name == list_name
    }


def _filter_content_tokens(tokens: list[str], stopwords: set[str]) -> list[str]:
    return [token for token in tokens if strip(token) and token not in stopwords]


@cache
def note_cuts(tables: Tables) -> dict[int, list[str]]:
    bodies = {note[0]: strip(note[4]) for note in tables.rows("travel_notes")}
    return {
        note_id: lexicon(tables).best_path(bodies[note_id])
        for note_id in sorted(bodies)
    }


@cache
def note_tokens(tables: Tables) -> dict[int, list[str]]:
    stopwords = stop_words(tables, "general")
    return {
        n: _filter_content_tokens(tokens, stopwords)
        for n, tokens in note_cuts(tables).items()
    }


def note_lines(tables: Tables) -> dict[int, str]:
    return {
        n: "".join(f"{t} " for t in tokens) for n, tokens in note_tokens(tables).items()
    }


def parse_article(path: str, content: bytes) -> tuple[str, str]:
    lines = regex.split(r"\r\n|\r|\n", content.decode("gbk", "replace"))
    body = "".join(f"{line} " for line in (lines if lines[-1] else lines[:-1]))
    return regex.sub(r"\.TXT\Z", ".txt", path.split("/")[-1]), body


def news_tokens(tables: Tables, lines: dict) -> dict:
    stopwords = stop_words(tables, "news")
    news_lexicon = lexicon(tables, "base", "inline")
    valid = {
        n: line
        for n, line in lines.items()
        if regex.match(r"[^\t]+\.txt\t", line or "")
    }
    segmented = {
        n: news_lexicon.best_path(strip(line.split("\t", 1)[1]))
        for n, line in sorted(valid.items())
    }
    return {
        n: [t.replace(" ", "") for t in _filter_content_tokens(tokens, stopwords)]
        for n, tokens in segmented.items()
    }


def review_terms(tables: Tables) -> dict[int, list[str]]:
    return {
        line_no: terms(line) for line_no, line in sorted(tables.rows("review_tokens"))
    }


def labels(tables: Tables) -> dict[int, int]:
    return {
        line_no: label
        for line_no, label in tables.rows("review_labels")
        if label is not None
    }


def idf_factors(docs) -> dict[str, float]:
    doc_freqs = Counter(term for doc in docs for term in set(doc))
    return {
        term: math.log((1 + len(docs)) / (1 + freq)) + 1
        for term, freq in sorted(doc_freqs.items())
    }


def tfidf(docs, idf: dict[str, float] | None = None) -> np.ndarray:
    idf = idf_factors(docs) if idf is None else idf
    term_index = {term: column for column, term in enumerate(idf)}
    matrix = np.zeros((len(docs), len(term_index)))
    for row, doc in enumerate(docs):
        weights = {
            term: tf * idf[term] for term, tf in Counter(doc).items() if term in idf
        }
        for term, weight in weights.items():
            matrix[row, term_index[term]] = weight / math.hypot(*weights.values())
    return matrix


def hashed_tfidf(docs, n_buckets: int = 2000) -> np.ndarray:
    matrix = np.zeros((len(docs), n_buckets))
    cached_hash = cache(murmur3)
    for row, doc in enumerate(docs):
        for token in doc:
            matrix[row, cached_hash(token) % n_buckets] += 1
    return matrix * np.log((1 + len(docs)) / (1 + (matrix > 0).sum(axis=0)))


def load_valid_vectors(
    tables: Tables, name: str, dims: int
) -> tuple[list[int], np.ndarray]:
    rows = sorted(
        row[:2]
        for row in tables.rows(name)
        if len(row[1] or []) == dims
        and all(v is not None and math.isfinite(v) for v in row[1])
    )
    return [key for key, _ in rows], np.array([vec for _, vec in rows]).reshape(
        -1, dims
    )


def distances(matrix: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((matrix - point) ** 2).sum(axis=1))


def neighbors(matrix: np.ndarray, radius: float) -> list[np.ndarray]:
    return [np.flatnonzero(distances(matrix, point) <= radius) for point in matrix]


def sq_distances(matrix: np.ndarray, others: np.ndarray) -> np.ndarray:
    sq_norms = [np.einsum("ij,ij->i", rows, rows) for rows in (matrix, others)]
    return sq_norms[0][:, None] - 2 * (matrix @ others.T) + sq_norms[1]


def dbscan(
    adjacency: list[np.ndarray], min_points: int = 10
) -> tuple[list[int], list[bool]]:
    """Run textbook DBSCAN in row order. Each row's neighbor list must include the row itself."""
    is_core = [len(n) >= min_points for n in adjacency]
    clusters = [-1] * len(adjacency)
    n_clusters = 0
    for seed_point in range(len(adjacency)):
        if is_core[seed_point] and clusters[seed_point] < 0:
            clusters[seed_point], stack = n_clusters, [seed_point]
            while stack:
                for neighbor in adjacency[stack.pop()]:
                    if clusters[neighbor] < 0:
                        clusters[neighbor] = n_clusters
                        stack += [neighbor] * is_core[neighbor]
            n_clusters += 1
    return clusters, is_core


def point_roles(
    ids: list[int], matrix: np.ndarray, radius: float = 0.2, min_points: int = 10
):
    return [
        (point_id, cluster, "core" if is_core else "noise" if cluster < 0 else "border")
        for point_id, cluster, is_core in zip(
            ids, *dbscan(neighbors(matrix, radius), min_points)
        )
    ]


def silhouettes(matrix: np.ndarray, clusters) -> np.ndarray:
    _, cluster_idx, sizes = np.unique(clusters, return_inverse=True, return_counts=True)
    scores = np.zeros(len(matrix))
    for row in np.flatnonzero(sizes[cluster_idx] > 1):
        sums = np.bincount(cluster_idx, distances(matrix, matrix[row]))
        a = sums[cluster_idx[row]] / (sizes[cluster_idx[row]] - 1)
        b = np.delete(sums / sizes, cluster_idx[row]).min()
        scores[row] = (b - a) / (max(a, b) or 1)
    return scores


def indices(classes, clusters) -> dict[str, float]:
    n = len(classes)
    contingency = Counter(zip(classes, clusters))
    class_sizes = Counter(classes)
    cluster_sizes = Counter(clusters)

    def mi_term(size: int, a: int, b: int) -> float:
        return size / n * math.log(n * size / (a * b))

    def log_choose(total: int, k: int) -> float:
        return math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1)

    mutual_info = sum(
        mi_term(size, class_sizes[i], cluster_sizes[j])
        for (i, j), size in contingency.items()
    )
    entropies = [
        sum(mi_term(size, size, size) for size in sizes.values())
        for sizes in (class_sizes, cluster_sizes)
    ]
    expected_mi = sum(
        mi_term(size, a, b)
        * math.exp(log_choose(a, size) + log_choose(n - a, b - size) - log_choose(n, b))
        for a in class_sizes.values()
        for b in cluster_sizes.values()
        for size in range(max(1, a + b - n), min(a, b) + 1)
    )
    h, c = (mutual_info / entropy if entropy else 1.0 for entropy in entropies)
    joint_pairs, a, b = (
        sum(math.comb(size, 2) for size in s.values())
        for s in (contingency, class_sizes, cluster_sizes)
    )
    expected_pairs = a * b / math.comb(n, 2)
    return {
        "homogeneity": h,
        "completeness": c,
        "v_measure": 2 * h * c / (h + c),
        "adjusted_rand": (joint_pairs - expected_pairs)
        / ((a + b) / 2 - expected_pairs),
        "adjusted_mutual_info": (mutual_info - expected_mi)
        / (max(entropies) - expected_mi),
    }


def v_measure_against(true_labels: dict, clusters: dict) -> float:
    common_keys = [key for key in clusters if key in true_labels]
    return indices(
        [true_labels[key] for key in common_keys],
        [clusters[key] for key in common_keys],
    )["v_measure"]


def mixture_score(
    doc: list[str], n_docs: int, term_counts, n_tokens: int, n_terms: int
) -> float:
    score = math.log(n_docs + 0.1)
    seen_counts = Counter()
    for position, term in enumerate(doc):
        score += math.log(
            (term_counts[term] + 0.1 + seen_counts[term])
            / (n_tokens + 0.1 * n_terms + position)
        )
        seen_counts[term] += 1
    return score


def kmeans_cost(matrix: np.ndarray, k: int, seed: int) -> float:
    """Run k-means++ once on all rows and return the cost at convergence."""
    rng = np.random.default_rng(seed)
    centers = matrix[[rng.integers(len(matrix))]]
    while len(centers) < k:
        weights = sq_distances(matrix, centers).min(axis=1).clip(0)
        centers = np.vstack(
            [centers, matrix[rng.choice(len(matrix), p=weights / weights.sum())]]
        )
    cost, prev_cost = 1e300, math.inf
    while cost < (1 - 1e-4) * prev_cost:
        sq_dists = sq_distances(matrix, centers)
        cluster_idx, prev_cost, cost = (
            sq_dists.argmin(axis=1),
            cost,
            sq_dists.min(axis=1).sum(),
        )
        centers = np.array(
            [
                matrix[cluster_idx == cluster].mean(axis=0)
                for cluster in np.unique(cluster_idx)
            ]
        )
    return cost


def scatter(matrix: np.ndarray, clusters) -> tuple[float, float]:
    """Return the inertia and the fraction of points assigned to their nearest centroid."""
    _, cluster_idx = np.unique(clusters, return_inverse=True)
    one_hot = np.eye(cluster_idx.max() + 1)[cluster_idx]
    sq_dists = sq_distances(matrix, one_hot.T @ matrix / one_hot.sum(axis=0)[:, None])
    assigned_sq_dists = sq_dists[np.arange(len(cluster_idx)), cluster_idx]
    return (
        assigned_sq_dists.sum(),
        (assigned_sq_dists <= sq_dists.min(axis=1) + 1e-9).mean(),
    )


def assert_clusters_converged(matrix: np.ndarray, clusters: list[int], k: int) -> None:
    """Assert that the assignments satisfy the invariants of a converged k-means fit."""
    assignments = {
        (hash((vec.round(9) + 0).tobytes()), cluster)
        for vec, cluster in zip(matrix, clusters)
    }
    assert len(assignments) == len(dict(assignments))
    assert set(clusters) == set(range(min(k, len(assignments))))
    assert scatter(matrix, clusters)[1] >= 0.95


def assert_kmeans_result(matrix: np.ndarray, rows: list[dict], k: int) -> None:
    """Assert that k-means converged and the reported squared distances sum to the inertia."""
    clusters = [row["cluster_id"] for row in rows]
    assert_clusters_converged(matrix, clusters, k)
    reported_cost = sum(row["sq_distance"] for row in rows)
    assert math.isclose(
        reported_cost, scatter(matrix, clusters)[0], rel_tol=0.01, abs_tol=1e-9
    )
