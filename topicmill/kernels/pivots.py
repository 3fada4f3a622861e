"""Plan the partitioning of dense vectors into cells, using a bounded sample.

A plan affects where points are compared and at what cost, never which pairs are found.
"""

import math
from itertools import count

import numpy as np

from topicmill.kernels.lloyd import StoppingCriteria, cluster_rows
from topicmill.kernels.rows import DenseRows

PIVOT_COUNTS = (4, 16, 64)
# A split must cost less than this fraction of the unsplit cost, which limits the recursion depth.
MAX_SPLIT_COST_RATIO = 0.8
SEGMENT_WIDTHS = (2.0, 3.0, 4.0, 6.0)


def assign_to_cells(
    rows: DenseRows, is_primary: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, pivot index and primary-copy flag of each cell assignment.

    A row is assigned to its nearest pivot's cell, and replicated to another only if the hyperplane
    bisecting the two pivots is within the radius. Primary rows are replicated only to cells with a
    higher index.
    """
    distances = rows.sq_distances(pivots.T)
    nearest = distances.argmin(axis=1)
    min_dist = distances.min(axis=1)
    margins = 2 * radius * np.linalg.norm(pivots[:, None] - pivots, axis=2)
    in_cell = (
        distances * (1 - 1e-9) - (min_dist + 1e-9 * rows.sq_norms)[:, None]
        <= margins[nearest]
    )
    in_cell &= (np.arange(len(pivots)) >= nearest[:, None]) | ~is_primary[:, None]
    row, pivot = np.nonzero(in_cell)
    return row, pivot, is_primary[row] & (pivot == nearest[row])


def choose_pivots(
    sample: DenseRows,
    is_primary: np.ndarray,
    n_rows: int,
    radius: float,
    copy_cost: float,
) -> np.ndarray | None:
    """Return the lowest-cost pivots for a cell of ``n_rows``, or None if no split is worthwhile.

    Sending a row to a cell costs as much as ``copy_cost`` comparisons. Replication compounds across
    successive splits, so a split must also reduce the cost by more than its replication factor.
    """
    train_rows = sample
    if 1 < len(sample) < n_rows:
        # Evaluate on held-out rows, since pivots overfit their training rows.
        train_rows = DenseRows(sample.matrix[::2])
        sample = DenseRows(sample.matrix[1::2])
        is_primary = is_primary[1::2]
    scale = n_rows / len(sample)

    def estimate_comparisons(cell_ids: np.ndarray, primary_mask: np.ndarray) -> float:
        n_primary = np.bincount(cell_ids, primary_mask)
        n_total = np.bincount(cell_ids)
        return scale**2 * (n_primary * (n_total - n_primary / 2)).sum()

    best_pivots = None
    best_cost = MAX_SPLIT_COST_RATIO * estimate_comparisons(
        np.zeros(len(sample), int), is_primary
    )
    for k in PIVOT_COUNTS:
        labels, _ = cluster_rows(
            train_rows,
            np.arange(len(train_rows)),
            k,
            (k,),
            StoppingCriteria(max_iter=3),
        )
        sizes = np.bincount(labels, minlength=k)
        pivots = (train_rows.sums(labels, k)[:, sizes > 0] / sizes[sizes > 0]).T
        _, cell_ids, primary_mask = assign_to_cells(sample, is_primary, pivots, radius)
        cost = estimate_comparisons(cell_ids, primary_mask) + copy_cost * scale * len(
            cell_ids
        )
        cost *= len(cell_ids) / len(sample)
        if cost < best_cost:
            best_pivots, best_cost = pivots, cost
    return best_pivots


def _collision_probability(width: float) -> float:
    """Return the probability that points 1 apart share a random-projection bucket of this width."""
    return math.erf(width / 2**0.5) + (2 / math.pi) ** 0.5 / width * math.expm1(
        -(width**2) / 2
    )


def choose_lsh_params(
    sample: DenseRows,
    n_rows: int,
    radius: float,
    false_negative_rate: float,
    copy_cost: float,
) -> tuple[float, int, int]:
    """Return the lowest-cost LSH parameters that meet the target false negative rate.

    These are the bucket width in radii, the projections per table and the number of tables.
    """
    distances = (
        sample.sq_distances(sample.matrix.T)[np.triu_indices(len(sample), 1)] ** 0.5
        / radius
    )
    log_bins, counts = np.unique(
        np.rint(16 * np.log2(np.maximum(distances, 0.01))), return_counts=True
    )
    pair_counts = counts / max(len(distances), 1) * n_rows**2 / 2
    best_params, best_cost = None, math.inf
    for width in SEGMENT_WIDTHS:
        collision_probs = np.array(
            [
                _collision_probability(width / 2 ** (log_bin / 16))
                for log_bin in log_bins
            ]
        )
        for n_projections in count(1):
            log_miss_prob = math.log1p(
                -(_collision_probability(width) ** n_projections)
            )
            n_tables = math.ceil(math.log(false_negative_rate) / log_miss_prob)
            if n_tables * n_rows * copy_cost >= best_cost:
                break
            cost = n_tables * (
                n_rows * copy_cost + pair_counts @ collision_probs**n_projections
            )
            if cost < best_cost:
                best_params = (width, n_projections, n_tables)
                best_cost = cost
    return best_params
