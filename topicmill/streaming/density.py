"""Incremental DBSCAN over a stream of 2D points.

Adding points never splits a cluster or demotes a core point. Each batch therefore reclusters only
the stored points within twice the radius of its new points, and records which clusters merged:

* ``points`` holds each point's ``is_core`` and ``anchors`` (one core point per adjacent cluster).
  It is partitioned by ``region``, and a batch reads only the regions near its points.
* ``clusters`` maps each anchor to its cluster's current ``root`` and ``cluster_id``, so merging
  or renumbering clusters does not require rewriting points.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    lit,
    pmod,
    when,
)

from topicmill.operators import density, plane_dbscan
from topicmill.operators.components import connected_components, relabel
from topicmill.plans import grid
from topicmill.plans.joins import lookup_join
from topicmill.plans.ordering import number_rows
from topicmill.plans.workspace import materialize, materialize_with_metrics
from topicmill.streaming.batches import BatchTable, for_each_batch, latest_by_key

# Minimum tile width as a multiple of the radius. A region is a hash bucket of square tiles.
TILE_RADII = 1000


class DensityClusters:
    """Incremental DBSCAN state stored in ``out_dir``. Parameters must not change between runs."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        radius: float,
        min_points: int,
        n_regions: int,
    ):
        self.out_dir = out_dir
        self.radius = radius
        self.min_points = min_points
        self.n_regions = n_regions
        self.points = BatchTable(
            spark,
            f"{out_dir}/points",
            "point_id long, x double, y double, is_core boolean, anchors array<long>, region int",
            latest_by_key(["point_id"]),
            partition="region",
        )
        self.clusters = BatchTable(
            spark, f"{out_dir}/clusters", "anchor long, root long, cluster_id long"
        )

    def _region(self, x_col: str, y_col: str) -> Column:
        tile_size = grid.ceil_cell_size(TILE_RADII * self.radius)
        return pmod(
            F.hash(*(grid.snap(col(axis), tile_size) for axis in (x_col, y_col))),
            self.n_regions,
        )

    def stored_near(self, new_points_df: DataFrame, batch_id: int) -> DataFrame:
        """Return points from earlier batches whose core status or links new points may change."""
        search_radius = 2 * self.radius
        cell_size = grid.ceil_cell_size(2 * search_radius)
        affected_cells_df, regions = materialize_with_metrics(
            grid.explode_nearby_cells(new_points_df, search_radius, cell_size)
            .select(grid.CELL_KEYS)
            .distinct(),
            collect_set(self._region(*grid.CELL_KEYS)),
        )
        stored_df = self.points.changes(before=batch_id).filter(
            col("region").isin(regions)
        )
        nearby_df = lookup_join(
            grid.place(stored_df, cell_size),
            affected_cells_df,
            grid.CELL_KEYS,
            "left_semi",
        )
        return self.points.fold(nearby_df.drop(*grid.CELL_KEYS, "region"))

    def _surroundings(self, new_points_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            empty_anchors = array().cast("array<long>")
            return new_points_df.withColumns(
                {"was_core": lit(False), "anchors": empty_anchors}
            )
        nearby_df = self.stored_near(new_points_df, batch_id).withColumnRenamed(
            "is_core", "was_core"
        )
        return materialize(
            nearby_df.unionByName(new_points_df, allowMissingColumns=True)
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the clustering with one batch of ``(point_id, x, y)`` rows."""
        if self.clusters.has(batch_id):
            return
        affected_df = self._surroundings(materialize(batch_df), batch_id)
        members_df, edges_df = plane_dbscan.build_density_graph(
            affected_df, self.radius, self.min_points
        )
        # Core points on the affected area's boundary are missing neighbours here, so weight
        # existing core points by min_points to preserve their status.
        weight = when(col("was_core"), self.min_points).otherwise(1).alias("weight")
        reachable_df = density.reach(
            members_df.select("node", weight), edges_df, self.min_points
        )
        affected_df = lookup_join(members_df, reachable_df, ["node"], "left").fillna(
            False, "is_core"
        )
        affected_df = affected_df.withColumn(
            "roots", coalesce("roots", array().cast("array<long>"))
        )

        roots_df = reachable_df.filter("is_core and node = roots[0]").selectExpr(
            "node", "node AS root"
        )
        anchors_df = affected_df.selectExpr(
            "point_id", "x", "y", "is_core", "roots AS anchors"
        )
        if batch_id:
            roots_df, anchors_df = self._merge(
                affected_df, roots_df, self.clusters.latest(before=batch_id)
            )
        cluster_ids_df = number_rows(
            roots_df.select("root").distinct(), ["root"], "cluster_id"
        )
        self.points.write(
            batch_id, anchors_df.withColumn("region", self._region("x", "y"))
        )
        self.clusters.write(
            batch_id,
            lookup_join(roots_df.toDF("anchor", "root"), cluster_ids_df, ["root"]),
        )

    @staticmethod
    def _merge(
        affected_df: DataFrame, roots_df: DataFrame, stored_clusters_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Merge the affected points' clusters with stored clusters that share a core point."""
        affected_df = materialize(affected_df)
        stored_clusters_df = materialize(
            stored_clusters_df.select("anchor", "root").toDF("node", "component")
        )
        edges_df = affected_df.filter("was_core").selectExpr(
            "roots[0] AS src", "anchors[0] AS dst"
        )
        components_df = connected_components(
            relabel(edges_df.distinct(), "dst", stored_clusters_df)
        )
        roots_df = materialize(
            relabel(
                stored_clusters_df.union(roots_df), "component", components_df
            ).distinct()
        )
        point_anchors_df = affected_df.withColumn(
            "anchor", explode_outer(concat("roots", coalesce("anchors", "roots")))
        )
        anchors_by_point = relabel(point_anchors_df, "anchor", roots_df).groupBy(
            "point_id", "x", "y", "is_core"
        )
        return roots_df.toDF("node", "root"), anchors_by_point.agg(
            collect_set("anchor").alias("anchors")
        )

    def read(self) -> DataFrame:
        """Return ``(point_id, cluster_id, is_core)``, identical to clustering all points at once."""
        point_anchors_df = self.points.read().withColumn(
            "anchor", explode_outer("anchors")
        )
        return (
            lookup_join(point_anchors_df, self.clusters.latest(), ["anchor"], "left")
            .groupBy("point_id", "is_core")
            .agg(coalesce(F.min("cluster_id"), lit(density.NOISE)).alias("cluster_id"))
        )

    def follow(self, points_df: DataFrame) -> DataFrame:
        """Process all available points in the stream and return the cluster assignments."""
        for_each_batch(points_df.select("point_id", "x", "y"), self.out_dir, self.add)
        return self.read()
