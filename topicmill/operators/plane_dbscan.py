"""Exact 2D DBSCAN that avoids enumerating point pairs within dense regions.

The grid is fine enough that any two points in a cell are neighbours (Gan and Tao, 2015). A cell
with at least ``min_points`` points therefore holds only core points of one cluster, and is
collapsed into a single node. Only points in sparse cells need a neighbour search, and one pair
within the radius is enough to connect two dense cells.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
)

from topicmill.operators import density, plane
from topicmill.operators.components import connected_components
from topicmill.plans import grid
from topicmill.plans.grid import CELL_KEYS
from topicmill.plans.joins import lookup_join, prepare_lookup
from topicmill.plans.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
)

# Two cells with up to this many points each are compared point by point.
SMALL_CELL_POINTS = 128
OTHER_CELL_KEYS = ["other_cx", "other_cy"]
NODE_COLUMNS = ["node", "other_node"]


def _summarize_cells(cell_points: DataFrame) -> DataFrame:
    """Return each cell's ``node``, count ``n``, bounding ``box`` and points nearest its ``corners``."""
    x = col("x") - col("cx")
    y = col("y") - col("cy")
    position = struct("x", "y")
    corners = [
        agg_fn(position, diagonal)
        for agg_fn in (min_by, max_by)
        for diagonal in (x + y, x - y)
    ]
    return materialize(
        cell_points.groupBy(CELL_KEYS).agg(
            F.min("node").alias("node"),
            count("*").alias("n"),
            grid.box().alias("box"),
            array(*corners).alias("corners"),
        )
    )


def _prefix_other_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _is_within_radius(a: Column, b: Column, radius: float) -> Column:
    return grid.length(a["x"] - b["x"], a["y"] - b["y"]) <= radius


def _points_in_cells(cell_pairs: DataFrame, cell_points: DataFrame) -> DataFrame:
    cells = cell_pairs.select(CELL_KEYS).union(cell_pairs.select(OTHER_CELL_KEYS))
    return materialize(lookup_join(cell_points, cells, CELL_KEYS, "left_semi"))


def _compare_points(
    cell_pairs: DataFrame, cell_points: DataFrame, radius: float
) -> DataFrame:
    """Find edges between small cells by comparing their points pairwise."""
    points = _points_in_cells(cell_pairs, cell_points).select(
        *CELL_KEYS, "node", struct("x", "y").alias("at")
    )
    point_pairs = cell_pairs.join(points, CELL_KEYS).join(
        _prefix_other_columns(points), OTHER_CELL_KEYS
    )
    neighbor_pairs = point_pairs.filter(
        _is_within_radius(col("at"), col("other_at"), radius)
    )
    return materialize(neighbor_pairs.select(NODE_COLUMNS).distinct())


def _filter_unconnected_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the pairs whose nodes are not in the same connected component of ``edges``."""
    components = prepare_lookup(connected_components(edges.toDF("src", "dst")))
    joined = lookup_join(pairs, components, ["node"], "left").drop("node")
    joined = joined.withColumnsRenamed({"component": "own_root", "other_node": "node"})
    return lookup_join(joined, components, ["node"], "left").filter(
        "(own_root = component) is not true"
    )


def _link_dense_cells(
    dense_points: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return enough ``(node, other_node)`` edges to connect dense cells with points within ``radius``.

    Bounding boxes prune cell pairs and corner points confirm them. An unresolved pair matters only
    if the edges found so far do not already connect its cells. Small pairs are then compared point
    by point; large pairs are split into quadrants and checked again.
    """
    offsets = [
        step * cell_size
        for step in range(-int(radius / cell_size) - 1, int(radius / cell_size) + 2)
    ]
    cell_points = grid.place(dense_points, cell_size)
    cell_summaries = _summarize_cells(cell_points)
    pairs = cell_summaries.select(CELL_KEYS)
    for key, other_key in zip(CELL_KEYS, OTHER_CELL_KEYS):
        neighbor_coords = array_distinct(
            array(*(col(key) + offset for offset in offsets))
        )
        pairs = pairs.withColumn(other_key, explode(neighbor_coords))
    pairs = pairs.filter("cx < other_cx or (cx = other_cx and cy < other_cy)")

    is_linked = exists(
        "corners",
        lambda a: exists("other_corners", lambda b: _is_within_radius(a, b, radius)),
    )
    is_small = greatest("n", "other_n") <= SMALL_CELL_POINTS
    edge_dfs = []
    while True:
        candidates, all_linked = materialize_with_metrics(
            pairs.join(_prefix_other_columns(cell_summaries), OTHER_CELL_KEYS)
            .join(cell_summaries, CELL_KEYS)
            .filter(grid.min_box_distance(col("box"), col("other_box")) <= radius)
            .select(
                *NODE_COLUMNS,
                *CELL_KEYS,
                *OTHER_CELL_KEYS,
                is_linked.alias("touch"),
                is_small.alias("is_small"),
            ),
            count_if("touch") == count("*"),
        )
        edge_dfs.append(candidates.filter("touch").select(NODE_COLUMNS))
        if all_linked:
            break
        unconnected = _filter_unconnected_pairs(
            candidates.filter("not touch"), reduce(DataFrame.union, edge_dfs)
        )
        unresolved, n_unresolved, n_small = materialize_with_metrics(
            unconnected.select(*CELL_KEYS, *OTHER_CELL_KEYS, "is_small"),
            count("*"),
            count_if("is_small"),
        )
        if n_small:
            edge_dfs.append(
                _compare_points(unresolved.filter("is_small"), cell_points, radius)
            )
        if n_small == n_unresolved:
            break
        large_pairs = unresolved.filter("not is_small").drop("is_small")
        pairs = grid.explode_quadrants(
            large_pairs, cell_size, CELL_KEYS + OTHER_CELL_KEYS
        )
        cell_size /= 2
        cell_points = grid.place(_points_in_cells(large_pairs, cell_points), cell_size)
        cell_summaries = _summarize_cells(cell_points)
    return reduce(DataFrame.union, edge_dfs)


def build_density_graph(
    points: DataFrame, radius: float, min_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points with their ``node``, and the directed edges between nodes for ``density``."""
    cell_size = grid.ceil_cell_size(radius / 3)
    cell_points = grid.place(points, cell_size)
    dense_cells = (
        cell_points.groupBy(CELL_KEYS)
        .agg(count("*").alias("n"), F.min("point_id").alias("cell_node"))
        .filter(col("n") >= min_points)
    )
    members = materialize(
        lookup_join(cell_points, dense_cells, CELL_KEYS, "left").select(
            *points.columns,
            coalesce("cell_node", "point_id").alias("node"),
            col("cell_node").isNotNull().alias("is_dense"),
        )
    )
    point_columns = ["node", "x", "y"]
    sparse, dense = (
        members.filter(predicate).select(point_columns)
        for predicate in ("not is_dense", "is_dense")
    )
    neighbor_pairs, dense_edges = run_concurrently(
        points.sparkSession,
        lambda: plane.radius_join(sparse, members.select(point_columns), radius),
        lambda: _link_dense_cells(dense, cell_size, radius),
    )
    sparse_edges = (
        neighbor_pairs.filter("node != other_node").groupBy(NODE_COLUMNS).count()
    )
    edges = sparse_edges.union(dense_edges.withColumn("count", lit(0))).toDF(
        "src", "dst", "weight"
    )
    return members.drop("is_dense"), edges


def cluster(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Add ``cluster_id`` (-1 for noise) and ``is_core`` to rows of ``(point_id, x, y)``."""
    members, edges = build_density_graph(points, radius, min_points)
    nodes = members.select("node", lit(1).alias("weight"))
    return density.label(members, density.reach(nodes, edges, min_points))
