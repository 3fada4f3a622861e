"""Graph algorithms for an edge list of bounded size with zero-based node IDs."""

import numpy as np


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return root


def largest_cluster(
    src: np.ndarray, dst: np.ndarray, n_nodes: int, min_points: int
) -> np.ndarray:
    """Return a mask of the core points in the density cluster with the most core points."""
    is_core = (
        np.bincount(np.concatenate([src, dst]), minlength=n_nodes) + 1 >= min_points
    )
    is_core_edge = is_core[src] & is_core[dst]
    root = label_components(n_nodes, src[is_core_edge], dst[is_core_edge])
    return is_core & (root == np.bincount(root, is_core).argmax())


def sparsify_edges(
    src: np.ndarray, dst: np.ndarray, n_nodes: int, min_points: int
) -> tuple[np.ndarray, ...]:
    """Reduce the edge list while preserving density clusters, regardless of edges found elsewhere.

    A node with degree at least ``min_points`` is guaranteed to be a core point. Edges between such
    nodes are replaced by one star per connected component, except for a few per node that are
    retained to preserve its core status.
    """
    endpoints = np.concatenate([src, dst])
    degrees = np.bincount(endpoints, minlength=n_nodes)
    if degrees.max(initial=0) <= 2 * min_points:
        return src, dst
    is_core_edge = (degrees[src] >= min_points) & (degrees[dst] >= min_points)
    rank = np.empty(len(endpoints), np.int64)
    rank[np.argsort(endpoints)] = np.arange(len(endpoints)) - np.repeat(
        np.cumsum(degrees) - degrees, degrees
    )
    keep_mask = ~is_core_edge | (rank.reshape(2, -1).min(axis=0) < min_points)
    root = label_components(n_nodes, src[is_core_edge], dst[is_core_edge])
    leaves = np.flatnonzero(root != np.arange(n_nodes))
    edge_keys = np.concatenate(
        [src[keep_mask] * n_nodes + dst[keep_mask], root[leaves] * n_nodes + leaves]
    )
    return np.divmod(np.unique(edge_keys), n_nodes)
