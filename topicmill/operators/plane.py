"""Neighbour searches over 2D points, given as rows of ``(point_id, x, y)``.

All searches are exact equi-joins on grid cells or tree nodes, and all radii are inclusive.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    when,
)

from topicmill.kernels.arrow import to_numpy
from topicmill.kernels.curve import z_order_keys, radius_bounds
from topicmill.plans import grid
from topicmill.plans.grid import CELL_KEYS, RADIUS_PADDING_FACTOR
from topicmill.plans.joins import (
    lookup_join,
    materialize_with_size,
    prepare_lookup,
    salted_join,
    tiled_join,
)
from topicmill.plans.ordering import number_rows, top_per_group
from topicmill.plans.workspace import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

TILE_SIDE = 4000
# Cells with more distinct positions than this are resolved by bounding box or split into quadrants.
CROWDED_CELL = 256
UNBOUNDED_EXTENT = 1e200
TREE_FANOUT = 16


def _prefix_other_columns(df: DataFrame, join_keys: list[str]) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _distance() -> Column:
    return grid.length(col("x") - col("other_x"), col("y") - col("other_y"))


def radius_join(queries: DataFrame, points: DataFrame, radius: float) -> DataFrame:
    """Join queries to points within ``radius``, prefix point columns with ``other_`` and add ``distance``."""
    cell_size = grid.ceil_cell_size(2 * radius)
    candidates = _prefix_other_columns(grid.place(points, cell_size), CELL_KEYS)
    return (
        tiled_join(
            grid.explode_nearby_cells(queries, radius, cell_size),
            candidates,
            CELL_KEYS,
            TILE_SIDE,
        )
        .withColumn("distance", _distance())
        .filter(col("distance") <= radius)
    )


def radius_pairs(points: DataFrame, radius: float) -> DataFrame:
    """Return ``(id_a, id_b, distance)`` for all pairs within ``radius``, with ``id_a < id_b``."""
    points = points.select("point_id", "x", "y")
    pairs = radius_join(points, points, radius).filter("point_id < other_point_id")
    return pairs.selectExpr("point_id AS id_a", "other_point_id AS id_b", "distance")


def _distinct_positions(points: DataFrame) -> DataFrame:
    """Deduplicate points by position, with the point count as ``weight``."""
    return materialize(points.groupBy("x", "y").agg(count("*").alias("weight")))


def neighbor_counts(points: DataFrame, radius: float) -> DataFrame:
    """Add ``n_neighbors``, the number of points within ``radius``, including the point itself.

    A dense cell fully within the radius contributes its total weight as one row. Dense cells that
    only partially overlap the search circle are split into quadrants and searched again.
    """
    positions = _distinct_positions(points)
    cell_size = grid.ceil_cell_size(2 * radius)
    probes, partial_counts = (
        grid.explode_nearby_cells(positions.drop("weight"), radius, cell_size),
        [],
    )
    while True:
        binned = grid.place(positions, cell_size)
        dense_cells, n_bytes = materialize_with_size(
            binned.groupBy(CELL_KEYS)
            .agg(
                count("*").alias("n"),
                F.sum("weight").alias("inside"),
                grid.box().alias("box"),
            )
            .filter(col("n") > CROWDED_CELL)
        )
        is_last_level = n_bytes == 0
        sparse_probes, sparse_positions = (
            (
                df
                if is_last_level
                else lookup_join(df, dense_cells, CELL_KEYS, "left_anti")
            )
            for df in (probes, binned)
        )
        pairs = salted_join(
            sparse_probes,
            _prefix_other_columns(sparse_positions, CELL_KEYS),
            CELL_KEYS,
            TILE_SIDE,
        )
        partial_counts.append(
            pairs.filter(_distance() <= radius).select("x", "y", "other_weight")
        )
        if is_last_level:
            break
        overlaps, n_unresolved = materialize_with_metrics(
            lookup_join(probes, dense_cells, CELL_KEYS)
            .filter(grid.min_box_distance(grid.point_box(), col("box")) <= radius)
            .withColumn(
                "whole", grid.max_box_distance(grid.point_box(), col("box")) <= radius
            )
            .drop("n", "box"),
            count_if(~col("whole")),
        )
        partial_counts.append(overlaps.filter("whole").select("x", "y", "inside"))
        if not n_unresolved:
            break
        unresolved = overlaps.filter("not whole").select("x", "y", *CELL_KEYS)
        positions = materialize(
            lookup_join(
                binned, unresolved.select(CELL_KEYS).distinct(), CELL_KEYS
            ).drop(*CELL_KEYS)
        )
        probes, cell_size = grid.explode_quadrants(unresolved, cell_size), cell_size / 2
    counts = (
        reduce(DataFrame.union, partial_counts).groupBy("x", "y").sum("other_weight")
    )
    return lookup_join(points, counts.toDF("x", "y", "n_neighbors"), ["x", "y"])


def _order_along_curve(positions: DataFrame, k: int) -> DataFrame:
    """Add ``node``, the Z-order rank, and ``radius``, an upper bound on the ``k``-th neighbour distance."""

    @arrow_udf("binary")
    def curve_key(x: pa.Array, y: pa.Array) -> pa.Array:
        return z_order_keys(to_numpy(x), to_numpy(y))

    def add_radius_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.zeros((3, 0))
        for batch in batches:
            buffer = np.hstack(
                [
                    buffer[:, -2 * k :],
                    [to_numpy(column) for column in batch.columns[:3]],
                ]
            )
            radii = radius_bounds(*buffer, k)[-len(batch) :]
            yield batch.append_column(
                "radius",
                pa.array(np.minimum(radii * RADIUS_PADDING_FACTOR, UNBOUNDED_EXTENT)),
            )

    keyed = materialize(positions.withColumn("key", curve_key("x", "y")))
    ordered = number_rows(keyed, ["key", "x", "y"], "node").select(
        "x", "y", "weight", "node"
    )
    return ordered.mapInArrow(
        add_radius_bounds, "x double, y double, weight long, node long, radius double"
    )


def _build_bbox_tree(positions: DataFrame, n_positions: int) -> list[DataFrame]:
    """Build a bounding-box tree as levels of ``(parent, node, weight, box)``, from the top to the leaves.

    Each node has at most ``TREE_FANOUT`` children, consecutive in Z-order, which prevents skew.
    """
    parent = expr(f"node div {TREE_FANOUT} AS parent")
    levels = [
        prepare_lookup(
            positions.select(parent, "node", "weight", grid.point_box().alias("box"))
        )
    ]
    bbox_expr = "struct(min(box.x0) AS x0, max(box.x1) AS x1, min(box.y0) AS y0, max(box.y1) AS y1)"
    while TREE_FANOUT ** len(levels) < n_positions:
        nodes = levels[0].groupBy(col("parent").alias("node"))
        parent_level = nodes.agg(
            F.sum("weight").alias("weight"), expr(bbox_expr).alias("box")
        )
        levels.insert(0, prepare_lookup(parent_level.select(parent, "*")))
    return levels


def nearest_candidates(
    queries: DataFrame, levels: list[DataFrame], k: int
) -> DataFrame:
    """Return ``distance`` and ``other_weight`` for the candidate neighbours of each ``(x, y, radius)`` query.

    The traversal prunes bounding boxes outside the query radius. Any box with at least ``k`` points
    caps the radius at the distance to its farthest corner, so an outlier only searches the near
    edge of a large cluster.
    """
    min_distance = grid.min_box_distance(grid.point_box(), col("box"))
    max_distance = when(
        col("weight") >= k, grid.max_box_distance(grid.point_box(), col("box"))
    )
    radius = least("radius", F.min(max_distance).over(Window.partitionBy("x", "y")))
    candidates = queries.repartition("x", "y").withColumn("node", lit(0).cast("long"))
    for level in levels:
        probes = candidates.selectExpr("x", "y", "radius", "node AS parent")
        candidates = lookup_join(probes, level, ["parent"]).withColumn(
            "distance", min_distance
        )
        candidates = candidates.filter("distance <= radius")
        if level is not levels[-1]:
            candidates = candidates.withColumn("radius", radius).filter(
                "distance <= radius"
            )
    return candidates.selectExpr("x", "y", "distance", "weight AS other_weight")


def core_distances(points: DataFrame, k: int) -> DataFrame:
    """Add ``core_distance``, the distance to the ``k``-th nearest point, counting the point itself.

    The distance is exact, and null if there are fewer than ``k`` points.
    """
    positions, n_positions = materialize_with_count(
        _order_along_curve(_distinct_positions(points), k)
    )
    queries = positions.filter("radius > 0").select("x", "y", "radius")
    candidates = nearest_candidates(
        queries, _build_bbox_tree(positions, n_positions), k
    )
    cumulative_weight = F.sum("other_weight").over(
        Window.partitionBy("x", "y").orderBy("distance")
    )
    kth_distances = (
        top_per_group(candidates, ["x", "y"], ["distance"], k, "rank")
        .withColumn("held", cumulative_weight)
        .filter(col("held") >= k)
        .groupBy("x", "y")
        .agg(F.min("distance").alias("core_distance"))
    )
    zero_distances = positions.filter("radius = 0").select("x", "y", "radius")
    return lookup_join(points, kth_distances.union(zero_distances), ["x", "y"], "left")
