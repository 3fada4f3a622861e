"""Silhouette scores (Rousseeuw, 1987) using Euclidean distance; MLlib uses squared distances.

A point's score is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of its
cluster and ``b`` is its smallest mean distance to another cluster. The score is 0 for a singleton
cluster or when both are 0. The mean score is undefined unless there are at least two clusters and
fewer clusters than points.

Vectors are rows of ``(doc_id, cluster, vec)``.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from topicmill.kernels.arrow import to_batch, to_numpy
from topicmill.kernels.distances import (
    Members,
    distance_sum_bounds,
    distance_sums,
    moment_sums,
)
from topicmill.kernels.rows import row_sq_norms
from topicmill.operators.neighbors import merge_copies
from topicmill.plans import grid
from topicmill.plans.blocks import arrow_schema
from topicmill.plans.joins import (
    broadcast_limit,
    broadcast_slices,
    fits_broadcast,
    lookup_join,
    prepare_lookup,
    with_totals,
)
from topicmill.plans.tiles import map_tiles
from topicmill.plans.workspace import (
    get_parallelism,
    materialize,
    materialize_with_metrics,
    task_count,
)

POINT_COLUMNS = ["doc_id", "cluster", "weight"]
DISTANCE_SUM_SCHEMA = "doc_id long, cluster long, weight long, other long, total double"
MIN_TILE_SIDE = 256
MAX_TILE_SIDE = 64_000
# Row kinds in a tiled cell. VISITOR rows come from other clusters and are only compared to members.
MEMBER, VISITOR = 0, 1
# Members are bucketed into shells at these multiples of a cluster's mean squared radius. Bounds
# are computed per shell so that a few outliers do not loosen them.
SHELLS = (1, 2, 8)
POINTS_PER_STEP = 1024
# Limits the size of the points-by-clusters matrix of distance sums that a task holds.
SUMS_PER_TASK = 4_000_000
FIRST_SAMPLE = 4000
STANDARD_ERRORS = 4
VECTORS_PER_TASK = 50_000
GRID_RESOLUTIONS = (24, 64)


def _to_members(points: pa.Table) -> Members:
    return Members(*(to_numpy(points[name]) for name in ("vec", "cluster", "weight")))


def _distance_sum_rows(points: pa.Table, others: Members, sums: np.ndarray) -> dict:
    point_columns = {
        name: np.repeat(to_numpy(points[name]), sums.shape[1]) for name in POINT_COLUMNS
    }
    return point_columns | {
        "other": np.tile(others.clusters, len(sums)),
        "total": sums.ravel(),
    }


def _cluster_sizes(df: DataFrame, *extra_aggs: Column) -> tuple[DataFrame, int, int]:
    sizes = df.groupBy("cluster").agg(count("*").alias("n_docs"), *extra_aggs)
    sizes, n_docs, n_clusters = materialize_with_metrics(
        sizes, F.sum("n_docs"), count("*")
    )
    return sizes, n_docs or 0, n_clusters


def _score_points(sums: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute ``(cluster, weight, score)`` for each point from its partial distance sums."""
    is_own_cluster = col("other") == col("cluster")
    totals = sums.groupBy(*POINT_COLUMNS, "other").agg(F.sum("total").alias("total"))
    a = F.max(when(is_own_cluster, try_divide("total", col("n_docs") - 1)))
    b = F.min(when(~is_own_cluster, col("total") / col("n_docs")))
    score = coalesce(try_divide(b - a, greatest(a, b)), lit(0.0))
    totals_with_sizes = lookup_join(
        totals, sizes.withColumnRenamed("cluster", "other"), ["other"]
    )
    return totals_with_sizes.groupBy(POINT_COLUMNS).agg(score.alias("score"))


def _cluster_moments(points: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted cluster IDs, their means, and the ``moment_sums`` of each cluster's shells."""
    mean_sql = "sum(weight * double(x)) / sum(weight)"
    dim_stats = (
        points.select("cluster", "weight", posexplode("vec").alias("dim", "x"))
        .groupBy("cluster", "dim")
        .agg(expr(f"{mean_sql} AS mean"), var_pop("x"))
        .toArrow()
        .sort_by([("cluster", "ascending"), ("dim", "ascending")])
    )
    clusters = np.unique(to_numpy(dim_stats["cluster"]))
    means, variances = (
        to_numpy(c).reshape(len(clusters), -1) for c in dim_stats.columns[2:]
    )
    sq_radii = variances.sum(axis=1)
    n_shells = len(SHELLS) + 1
    width = means.shape[1] + 2
    ddl = "shell long, sums array<double>"
    schema = arrow_schema(ddl)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in filter(len, batches):
            cluster_idx = clusters.searchsorted(to_numpy(batch["cluster"]))
            offsets = to_numpy(batch["vec"]) - means[cluster_idx]
            weights = to_numpy(batch["weight"])
            exceeds_radius = row_sq_norms(offsets)[:, None] > np.outer(
                sq_radii[cluster_idx], SHELLS
            )
            shells = cluster_idx * n_shells + exceeds_radius.sum(axis=1)
            for shell in np.unique(shells):
                in_shell = shells == shell
                sums[shell] = sums.get(shell, 0) + moment_sums(
                    offsets[in_shell], weights[in_shell]
                )
        for shell, matrix in sums.items():
            yield to_batch({"shell": [shell], "sums": matrix.reshape(1, -1)}, schema)

    entries = points.mapInArrow(accumulate_moments, ddl).select(
        "shell", posexplode("sums")
    )
    shell, position, total = map(
        to_numpy, entries.groupBy("shell", "pos").sum("col").toArrow().columns
    )
    moments = np.zeros((len(clusters), n_shells, width, width))
    moments.put(shell * width**2 + position, total)
    return clusters, means, moments


def _assign_candidate_clusters(points: DataFrame) -> DataFrame:
    """Assign each point to the ``cell`` of its own cluster and of each candidate nearest cluster.

    The point is a ``MEMBER`` of its own cell and a ``VISITOR`` in the others. A cluster is pruned
    only if its mean distance is guaranteed to exceed that of another.
    """
    moments_broadcast = points.sparkSession.sparkContext.broadcast(
        _cluster_moments(points)
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, means, moments = moments_broadcast.value
        for chunk in (
            c for batch in batches for c in pa.table(batch).to_batches(POINTS_PER_STEP)
        ):
            matrix = to_numpy(chunk["vec"])
            bounds = np.zeros((2, len(chunk), len(clusters)))
            for cluster_idx, (mean, shell_moments) in enumerate(zip(means, moments)):
                offsets = matrix - mean
                sizes = shell_moments[:, -1, -1]
                for shell in np.flatnonzero(sizes):
                    bounds[..., cluster_idx] += (
                        distance_sum_bounds(offsets, shell_moments[shell]) / sizes.sum()
                    )
            is_own_cluster = to_numpy(chunk["cluster"])[:, None] == clusters
            min_upper_bound = np.where(is_own_cluster, np.inf, bounds[1]).min(
                axis=1, keepdims=True
            )
            row, cell = np.nonzero(is_own_cluster | ~(bounds[0] > min_upper_bound))
            kinds = pa.array(
                np.where(is_own_cluster[row, cell], MEMBER, VISITOR), pa.int32()
            )
            yield chunk.take(row).append_column("cell", pa.array(cell)).append_column(
                "kind", kinds
            )

    return points.mapInArrow(
        assign_cells, points.selectExpr("*", "0L AS cell", "0 AS kind").schema
    )


def _sum_tile_distances(tile: pa.Table, n_first: int) -> Iterator[dict]:
    """Yield ``DISTANCE_SUM_SCHEMA`` rows from each block's points to the other block's members."""
    blocks = [
        block.sort_by("cluster")
        for block in (tile[:n_first], tile[n_first:])
        if len(block)
    ]
    blocks.sort(key=lambda block: block["kind"][0].as_py() == MEMBER)
    members = [_to_members(block) for block in blocks]
    bidirectional = len(blocks) == 2 and blocks[0]["kind"][0].as_py() == MEMBER
    sums = distance_sums(members[0], members[-1], bidirectional)
    yield from map(_distance_sum_rows, blocks, reversed(members), sums)


def compute_exact(vectors: DataFrame) -> DataFrame:
    """Return ``n_docs``, ``mean_silhouette`` and the ``overall_silhouette`` for each ``cluster``.

    Each point is compared with all members of its own cluster and of every candidate nearest
    cluster, so the cost is quadratic; beyond a few million vectors use ``estimate``.
    Tiles emit only sums per point and cluster, never individual pairs.
    """
    spark = vectors.sparkSession
    vectors, n_dims = materialize_with_metrics(vectors, F.max(size("vec")))
    sizes, n_docs, n_clusters = _cluster_sizes(vectors)
    if not 2 <= n_clusters < n_docs:
        null_score = lit(None).cast("double")
        return sizes.withColumns(
            {"mean_silhouette": null_score, "overall_silhouette": null_score}
        )

    points = merge_copies(vectors, "cluster", "vec")
    n_moments = n_clusters * (len(SHELLS) + 1) * (n_dims + 2) ** 2
    # Pruning is only worthwhile when there are fewer moments than the coordinates they summarise.
    if n_clusters > 2 and n_moments < min(
        n_docs * n_dims, broadcast_limit(spark) // 20
    ):
        cell_points = _assign_candidate_clusters(materialize(points))
        max_tile_side = MAX_TILE_SIDE
        tile_side = min(n_docs // (4 * get_parallelism(spark)), max_tile_side // 4)
    else:
        cell_points = points.selectExpr("*", "0 AS cell", f"{MEMBER} AS kind")
        max_tile_side = None
        tile_side = n_docs // math.isqrt(8 * get_parallelism(spark))
        tile_side = min(
            tile_side,
            MAX_TILE_SIDE,
            max(SUMS_PER_TASK // n_clusters, math.isqrt(SUMS_PER_TASK)),
        )
    sums = map_tiles(
        cell_points,
        max(tile_side, MIN_TILE_SIDE),
        _sum_tile_distances,
        DISTANCE_SUM_SCHEMA,
        max_tile_side,
    )
    cluster_scores = (
        _score_points(sums, sizes)
        .groupBy("cluster")
        .agg(F.sum("weight").alias("n_docs"), expr("sum(weight * score) AS total"))
    )
    return with_totals(
        cluster_scores, [], overall_silhouette=F.sum("total") / n_docs
    ).select(
        "cluster",
        "n_docs",
        (col("total") / col("n_docs")).alias("mean_silhouette"),
        "overall_silhouette",
    )


def _sum_sample_distances(
    vectors: DataFrame, sample: pa.Table, n_clusters: int
) -> DataFrame:
    """Sum distances for a sample slice in one full pass, then free its broadcast on the executors."""
    sample_broadcast = vectors.sparkSession.sparkContext.broadcast(
        sample.sort_by("cluster")
    )
    schema = arrow_schema(DISTANCE_SUM_SCHEMA)

    def sum_batch_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = _to_members(pa.table(batch).sort_by("cluster"))
            chunk_size = SUMS_PER_TASK // min(n_clusters, len(batch)) + 1
            for start in range(0, len(sample_broadcast.value), chunk_size):
                chunk = sample_broadcast.value.slice(start, chunk_size)
                (sums,) = distance_sums(_to_members(chunk), others)
                yield to_batch(_distance_sum_rows(chunk, others, sums), schema)

    grouped_sums = vectors.mapInArrow(sum_batch_distances, DISTANCE_SUM_SCHEMA).groupBy(
        *POINT_COLUMNS, "other"
    )
    totals = materialize(grouped_sums.agg(F.sum("total").alias("total")))
    sample_broadcast.destroy()
    return totals


def estimate(
    vectors: DataFrame, tolerance: float, seed: int = 1
) -> tuple[int, int, float | None]:
    """Return the vector count, cluster count and mean silhouette estimated within ``tolerance``.

    A random sample is scored exactly against all vectors, so the estimate is unbiased and the
    cost is linear. The sample grows until four standard errors fit within the tolerance.
    """
    vectors = materialize(
        vectors.select("doc_id", "cluster", "vec", lit(1).alias("weight"))
    )
    sizes, n_docs, n_clusters = _cluster_sizes(vectors)
    if not 2 <= n_clusters < n_docs:
        return n_docs, n_clusters, None
    n_tasks = task_count(vectors.sparkSession, n_docs, VECTORS_PER_TASK)
    repartitioned = vectors.repartition(n_tasks, "doc_id")
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    sampled_fraction = 0.0
    target_fraction = FIRST_SAMPLE / n_docs
    moments = np.zeros(3)
    while sampled_fraction < min(target_fraction, 1):
        sample = vectors.filter(
            (sample_key >= sampled_fraction) & (sample_key < target_fraction)
        )
        sums = [
            _sum_sample_distances(repartitioned, s, n_clusters)
            for s in broadcast_slices(sample, "doc_id")
        ]
        if sums:
            scores = _score_points(reduce(DataFrame.union, sums), sizes)
            moments += scores.agg(
                count("*"), F.sum("score"), F.sum(F.pow("score", 2))
            ).first()
        mean = moments[1] / moments[0]
        sampled_fraction = target_fraction
        required_samples = (moments[2] / moments[0] - mean**2) * (
            STANDARD_ERRORS / tolerance
        ) ** 2
        required_samples /= 1 + required_samples / n_docs
        if required_samples > moments[0]:
            target_fraction *= 1.2 * required_samples / moments[0]
    return n_docs, n_clusters, float(mean)


def _score_bounds(points: pa.Table, cells: pa.Table) -> pa.RecordBatch:
    """Compute guaranteed ``low`` and ``high`` bounds on each point's score from all clusters' cells.

    The mean distance to a cell's points is at least the distance to their centroid and at most the
    root mean square (RMS) distance. The latter equals the distance to the centroid with the cell's
    RMS radius as a third coordinate.
    """

    def compute_score(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.nan_to_num(
            (b - a) / np.maximum(np.maximum(a, b), np.finfo(float).tiny)
        )

    centroids_with_radius = _to_members(cells)
    centroids = _to_members(cells)
    centroids.matrix = centroids.matrix * [1, 1, 0]
    sizes = np.bincount(
        np.searchsorted(centroids.clusters, to_numpy(cells["cluster"])),
        centroids.weights,
    )
    own_cluster_idx = np.arange(len(points)), np.searchsorted(
        centroids.clusters, to_numpy(points["cluster"])
    )
    intra, inter = [], []
    for others in (centroids, centroids_with_radius):
        (sums,) = distance_sums(_to_members(points), others)
        intra.append(
            sums[own_cluster_idx]
            / np.where(sizes > 1, sizes - 1, np.nan)[own_cluster_idx[1]]
        )
        sums[own_cluster_idx] = np.inf
        inter.append((sums / sizes).min(axis=1))
    return pa.record_batch(
        {
            "low": compute_score(intra[1], inter[0]),
            "high": compute_score(intra[0], inter[1]),
        }
    )


def _plane_bounds(
    points: DataFrame, cells: pa.Table, n_clusters: int
) -> tuple[float, float]:
    """Average the lower and upper ``_score_bounds`` over all points."""
    cells_broadcast = points.sparkSession.sparkContext.broadcast(
        cells.sort_by("cluster")
    )
    chunk_size = SUMS_PER_TASK // n_clusters + 1

    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).sort_by("cluster").to_batches(chunk_size):
                yield _score_bounds(chunk, cells_broadcast.value)

    vectors = points.selectExpr("cluster", "array(x, y, 0d) AS vec", "1 AS weight")
    bounds = vectors.mapInArrow(compute_batch_bounds, "low double, high double")
    return tuple(bounds.groupBy().avg().first())


def estimate_2d(points: DataFrame, tolerance: float) -> float | None:
    """Estimate the mean silhouette of materialized ``(point_id, cluster, x, y)`` rows.

    Every point is scored against a grid of cells per cluster, giving lower and upper bounds on the
    result. Falls back to ``estimate`` if no grid gives bounds tight enough to meet ``tolerance``.
    """
    boxes, n_points, n_clusters = _cluster_sizes(points, grid.box().alias("box"))
    if not 2 <= n_clusters < n_points:
        return None
    n_tasks = task_count(points.sparkSession, n_points, 10 * VECTORS_PER_TASK)
    points_with_boxes = lookup_join(points, boxes, ["cluster"])
    width = greatest(expr("box.x1 - box.x0"), expr("box.y1 - box.y0"))
    cell_summary = array(avg("x"), avg("y"), sqrt(var_pop("x") + var_pop("y")))
    for resolution in GRID_RESOLUTIONS:
        cell_keys = [
            floor(try_divide(expr(f"{axis} - box.{axis}0"), width) * resolution)
            for axis in "xy"
        ]
        cells = points_with_boxes.groupBy("cluster", *cell_keys).agg(
            cell_summary.alias("vec"), expr("count(*) weight")
        )
        cells = prepare_lookup(cells.select("cluster", "vec", "weight"))
        if not fits_broadcast(cells):
            break
        repartitioned = points.repartition(n_tasks, "point_id")
        low, high = _plane_bounds(repartitioned, cells.toArrow(), n_clusters)
        if high - low <= 2 * tolerance:
            return (low + high) / 2
    vectors = points.selectExpr("point_id AS doc_id", "cluster", "array(x, y) AS vec")
    return estimate(vectors, tolerance)[2]
