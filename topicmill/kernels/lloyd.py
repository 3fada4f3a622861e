"""K-means kernels for a bounded, in-memory set of rows."""

from dataclasses import dataclass

import numpy as np

from topicmill.kernels.rows import DenseRows, SparseRows, row_sq_norms, uniform

Rows = DenseRows | SparseRows

# A squared distance below this fraction of a row's squared norm is floating-point noise.
NOISE = 1e-13
# Relative tolerance within which squared distances are treated as equal.
TIE_TOLERANCE = 1e-11
DISTANCES_PER_STEP = 1 << 21
# Number of sparse centres to densify at a time.
CENTERS_PER_STEP = 64
# The first round samples candidates uniformly; later rounds weight them by squared distance.
SEEDING_ROUNDS = 3
CANDIDATES_PER_CLUSTER = 3
FINGERPRINT_RANGE = 1 << 16


@dataclass(frozen=True)
class StoppingCriteria:
    """Stopping criteria for k-means.

    A run stops after ``max_iter`` iterations, when no document is reassigned, or when an iteration
    both reduces the cost by at most the fraction ``cost_tolerance`` and reassigns at most the
    fraction ``moved_tolerance`` of the documents. Tolerances of 0 require exact convergence.
    """

    max_iter: int = 300
    cost_tolerance: float = 1e-3
    moved_tolerance: float = 0.01

    def __post_init__(self):
        if self.max_iter < 1:
            raise ValueError("max_iter must be at least 1")

    def has_settled(self, sq_checksum_delta, n_docs, cost, prev_cost):
        """Check for convergence, given the sum of squared changes in the cluster checksums."""
        n_moved = sq_checksum_delta / (FINGERPRINT_RANGE**2 / 6)
        has_plateaued = cost >= (1 - self.cost_tolerance) * prev_cost
        return (n_moved == 0) | (
            has_plateaued & (n_moved <= self.moved_tolerance * n_docs)
        )


def compute_fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Return a deterministic pseudorandom fingerprint for each document.

    A cluster's checksum is the sum of its members' fingerprints, so it is stable while membership
    is. The squared change in checksums estimates how many documents moved without storing labels.
    """
    return np.floor((uniform(doc_ids) - 0.5) * FINGERPRINT_RANGE) + 0.5


def select_nearest(
    sq_distances: np.ndarray, rows: Rows
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre (first on ties) and squared distance (0 if within noise)."""
    min_dist = sq_distances.min(axis=1)
    labels = (
        sq_distances
        <= (min_dist * (1 + TIE_TOLERANCE) + NOISE * rows.sq_norms)[:, None]
    ).argmax(axis=1)
    return labels, np.where(min_dist > NOISE * rows.sq_norms, min_dist, 0.0)


def sample_candidates(
    rows: Rows, doc_ids: np.ndarray, sq_distances: np.ndarray, n: int, *salts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample up to ``n`` rows weighted by squared distance; return their indices and sampling keys.

    Each key depends only on its own row, so taking the smallest keys across blocks gives a sample
    of all their rows (Efraimidis and Spirakis, 2006). Texts without terms are excluded: most texts
    are closer to them than to each other, so they would permanently absorb almost every row.
    """
    eligible = np.flatnonzero((sq_distances > 0) & (rows.lengths > 0))
    weights = np.where(np.isinf(sq_distances[eligible]), 1, sq_distances[eligible])
    keys = -np.log1p(-uniform(doc_ids[eligible], *salts)) / weights
    selected = np.argsort(keys)[:n]
    return eligible[selected], keys[selected]


def reduce_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: tuple[int, ...]
) -> np.ndarray:
    """Reduce weighted candidates to at most ``k`` centres with greedy k-means++ and Lloyd steps.

    Candidates and centres are column vectors. The iterations use pairwise distances only, so their
    cost is independent of the dimension.
    """
    candidates = candidates[:, weights > 0]
    weights = weights[weights > 0]
    if not len(weights):
        return candidates
    points = DenseRows(candidates.T)
    rng = np.random.default_rng(seed)
    distances = points.sq_distances(candidates)
    distances[
        distances <= NOISE * (points.sq_norms + NOISE * row_sq_norms(points.matrix))
    ] = 0
    selected = [rng.choice(len(weights), p=weights / weights.sum())]
    while (
        len(selected) < k
        and (potentials := weights * distances[selected].min(axis=0)).any()
    ):
        trials = rng.choice(
            len(weights), 2 + int(np.log(k)), p=potentials / potentials.sum()
        )
        costs = np.minimum(potentials, weights * distances[trials]).sum(axis=1)
        selected.append(trials[(costs <= costs.min() * (1 + TIE_TOLERANCE)).argmax()])

    coeffs = np.eye(len(weights))[:, selected]
    labels = None
    for _ in weights:
        mean_dist = distances @ coeffs
        labels, prev_labels = (
            select_nearest(mean_dist - (coeffs * mean_dist).sum(axis=0) / 2, points)[0],
            labels,
        )
        if np.array_equal(labels, prev_labels):
            break
        member_weights = weights[:, None] * (
            labels[:, None] == np.arange(len(selected))
        )
        nonempty = member_weights.any(axis=0)
        coeffs[:, nonempty] = member_weights[:, nonempty] / member_weights[
            :, nonempty
        ].sum(axis=0)
    return candidates @ coeffs


def _init_centers(
    rows: Rows, doc_ids: np.ndarray, k: int, seed: tuple[int, ...]
) -> np.ndarray:
    selected = []
    distances = []
    min_dist = np.full(len(rows), np.inf)
    for round_idx in range(SEEDING_ROUNDS):
        sampled, _ = sample_candidates(
            rows, doc_ids, min_dist, CANDIDATES_PER_CLUSTER * k, *seed, round_idx
        )
        for start in range(0, len(sampled), CENTERS_PER_STEP):
            distances.append(
                rows.sq_distances(rows.as_centers(sampled[start:][:CENTERS_PER_STEP]))
            )
        selected.extend(sampled)
        if not selected:
            return np.zeros((len(rows.features), 1))
        labels, min_dist = select_nearest(np.hstack(distances), rows)
    candidates = rows.take(np.array(selected))
    weights = np.bincount(labels, minlength=len(selected))
    reduced = reduce_candidates(
        candidates.as_centers(np.arange(len(selected))), weights, k, seed
    )
    centers = np.zeros((len(rows.features), reduced.shape[1]))
    centers[rows.features.searchsorted(candidates.features)] = reduced
    return centers


def cluster_rows(
    rows: Rows,
    doc_ids: np.ndarray,
    k: int,
    seed: tuple[int, ...],
    stopping: StoppingCriteria,
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means in memory; return the same labels and squared distances as a blockwise run."""
    initial = _init_centers(rows, doc_ids, k, seed)
    sums = np.pad(initial, [(0, 0), (0, k - initial.shape[1])])
    sizes = np.arange(k) < initial.shape[1]
    fingerprints = compute_fingerprints(doc_ids)
    checksums = np.inf
    cost = np.inf
    reseed = None
    for _ in range(stopping.max_iter):
        distances = rows.sq_distances(sums / np.maximum(sizes, 1))
        labels, min_dist = select_nearest(np.where(sizes > 0, distances, np.inf), rows)
        assignments, prev_reseed = labels.copy(), reseed
        if prev_reseed and min_dist[prev_reseed[0]]:
            assignments[prev_reseed[0]] = prev_reseed[1]
        sums = rows.sums(assignments, k)
        sizes = np.bincount(assignments, minlength=k)
        prev_checksums = checksums
        checksums = np.bincount(assignments, fingerprints, k)
        prev_cost = cost
        cost = min_dist.sum()
        reseed = None
        if not prev_reseed and not sizes.all() and min_dist.any():
            reseed = (
                np.lexsort([doc_ids, min_dist.astype(np.float32)])[-1],
                sizes.argmin(),
            )
        sq_delta = ((checksums - prev_checksums) ** 2).sum()
        if stopping.has_settled(sq_delta, len(rows), cost, prev_cost) and not (
            reseed or prev_reseed
        ):
            break
    return labels, min_dist


def nearest_center(
    matrix: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre (first on ties) and squared distance from exact differences.

    A matrix product prunes most centres. It cannot break ties, because identical centres may get
    products that differ in the last bit.
    """
    labels = np.zeros(len(matrix), np.int64)
    sq_distances = np.zeros(len(matrix))
    batch_size = max(1, DISTANCES_PER_STEP // (len(centers) * 16))
    for start in range(0, len(matrix), batch_size):
        rows = DenseRows(matrix[start : start + batch_size])
        approx = rows.sq_distances(centers.T)
        min_dist = approx.min(axis=1)
        row, center = np.nonzero(
            ~(approx > (min_dist + 1e-9 * (min_dist + rows.sq_norms))[:, None])
        )
        exact = row_sq_norms(rows.matrix[row] - centers[center])
        best_idx = np.lexsort((center, exact, row))[
            np.searchsorted(row, np.arange(len(rows)))
        ]
        labels[start : start + batch_size] = center[best_idx]
        sq_distances[start : start + batch_size] = exact[best_idx]
    return labels, sq_distances
