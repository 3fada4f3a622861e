"""Hierarchical topics via bisecting k-means, which repeatedly splits the highest-cost cluster.

A cluster is identified by its *path* of branches from the root, where branch 0 contains the lowest
``doc_id``. A split depends only on the cluster's own members, so all candidate clusters are split
together in batches, and the split order is determined afterwards from their costs.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    min_by,
    startswith,
    when,
)

from topicmill.functions import arrays
from topicmill.operators import kmeans
from topicmill.plans.joins import lookup_join
from topicmill.plans.workspace import (
    materialize,
    materialize_without_stats,
    materialize_with_metrics,
    task_count,
)

# Synthetic feature with value 1 in every document, so its sum is the cluster size.
COUNT_FEATURE = -1
ENTRIES_PER_TASK = 4_000_000


def _explode_entries(vectors: DataFrame, *columns: str) -> DataFrame:
    entries_sql = f"arrays_zip(array_append(features, {COUNT_FEATURE}L), array_append(`values`, 1d))"
    return vectors.selectExpr(*columns, f"inline({entries_sql}) AS (feature, value)")


def _compute_costs(vectors: DataFrame) -> dict[str, float]:
    """Compute the within-cluster sum of squared distances to the centroid for each ``path``."""
    sums = (
        _explode_entries(vectors, "path")
        .groupBy("path", "feature")
        .agg(F.sum("value").alias("total"), F.sum(col("value") ** 2).alias("squares"))
    )
    size = F.max(when(col("feature") == COUNT_FEATURE, col("total")))
    cost = F.sum("squares") - F.sum(col("total") ** 2) / size
    return dict(sums.groupBy("path").agg(cost).collect())


def _bisect_groups(
    vectors: DataFrame, paths: list[str], n_starts: int, seed: int
) -> DataFrame:
    """Return ``(doc_id, path)`` after splitting each of ``paths`` with at least two distinct vectors."""
    selected = vectors.filter(col("path").isin(paths))
    labels = kmeans.cluster_groups(
        selected, "path", 2, n_starts, seed=seed, in_place=True
    )
    # Use a sort-merge join to avoid broadcasting a row per document in every batch, even if it fits.
    labels = labels.select("doc_id", "cluster_id").hint("merge")
    assignments = materialize_without_stats(
        vectors.select("doc_id", "path").join(labels, "doc_id", "left")
    )
    first_labels = (
        assignments.groupBy("path")
        .agg(
            min_by("cluster_id", "doc_id").alias("first"),
            F.max("cluster_id").alias("last"),
        )
        .filter("last = 1")
    )
    branch = (col("cluster_id") != col("first")).cast("int").cast("string")
    # Safe to broadcast: there is only one row per cluster.
    joined = assignments.join(broadcast(first_labels), "path", "left")
    return joined.select("doc_id", concat_ws("", "path", branch).alias("path"))


def _ancestor_group(prefixes: list[str]) -> Column:
    """Return the cluster path in ``prefixes`` that the row's ``path`` starts with."""
    return F.filter(
        arrays.array_literal(prefixes, "string"),
        lambda prefix: startswith("path", prefix),
    )[0]


@dataclass(frozen=True)
class TopicTree:
    """A fitted tree: vectors with their ``path``, per-cluster ``costs``, and ordered ``splits``."""

    placed: DataFrame
    costs: dict[str, float]
    splits: list[str]

    def groups(self, n_clusters: int) -> list[str]:
        """Return the leaf paths of the tree cut at ``n_clusters``, or all leaves if it has fewer."""
        applied_splits = self.splits[: n_clusters - 1]
        return sorted(
            {"", *(path + branch for path in applied_splits for branch in "01")}
            - set(applied_splits)
        )

    def _all_paths(self) -> list[str]:
        return [path for path in self.costs if not path or path[:-1] in self.splits]

    def centers(self) -> DataFrame:
        """Return the centroid of every node as ``(path, n_docs, feature, value)`` rows."""
        paths = arrays.array_literal(self._all_paths(), "string")
        ancestor_path = explode(
            F.filter(paths, lambda prefix: startswith("path", prefix))
        )
        sums = materialize(
            _explode_entries(self.placed, "path")
            .groupBy("path", "feature")
            .agg(F.sum("value").alias("value"))
            .withColumn("path", ancestor_path)
            .groupBy("path", "feature")
            .agg(F.sum("value").alias("value"))
        )
        sizes = sums.filter(col("feature") == COUNT_FEATURE).selectExpr(
            "path", "bigint(value) n_docs"
        )
        means = sums.join(broadcast(sizes), "path").withColumn(
            "value", expr("value / n_docs")
        )
        return means.select("path", "n_docs", "feature", "value")

    def nodes(self, centers: DataFrame) -> DataFrame:
        """Return ``(path, n_docs, cost, split_no)`` per node; ``split_no`` is null for leaves."""
        paths = self._all_paths()
        split_numbers = {path: n for n, path in enumerate(self.splits, 1)}
        node_columns = {
            "path": pa.array(paths, pa.string()),
            "cost": pa.array(
                [max(self.costs[path], 0) for path in paths], pa.float64()
            ),
            "split_no": pa.array(
                [split_numbers.get(path) for path in paths], pa.int32()
            ),
        }
        sizes = centers.filter(col("feature") == COUNT_FEATURE).select("path", "n_docs")
        return sizes.join(
            centers.sparkSession.createDataFrame(pa.table(node_columns)), "path"
        )

    def assign(self, centers: DataFrame, n_coarse: int) -> DataFrame:
        """Return ``(doc_id, coarse_path, topic_path, sq_distance)``, measured to the leaf centroid."""
        leaf_vectors = self.placed.withColumn(
            "path", _ancestor_group(self.groups(len(self.splits) + 1))
        )
        means = centers.selectExpr(
            "path", "feature", "value AS mean", "n_docs * value AS mass"
        )
        sq_norms = means.groupBy("path").agg(F.sum(col("mean") ** 2).alias("sq_length"))
        return (
            lookup_join(
                _explode_entries(leaf_vectors, "doc_id", "path"),
                means,
                ["path", "feature"],
                uses="mass",
            )
            .groupBy("doc_id", "path")
            .agg(expr("sum(value * (value - 2 * mean)) AS rest"))
            .join(broadcast(sq_norms), "path")
            .select(
                "doc_id",
                _ancestor_group(self.groups(n_coarse)).alias("coarse_path"),
                col("path").alias("topic_path"),
                expr("greatest(rest + sq_length, 0) AS sq_distance"),
            )
        )


def _build_tree(
    cached: DataFrame,
    partition_by_id: Callable,
    n_clusters: int,
    n_starts: int,
    seed: int,
) -> TopicTree:
    """Build the tree from ``cached`` vectors already partitioned with ``partition_by_id``."""
    assigned = cached.withColumn("path", lit(""))
    costs, attempted, splits = _compute_costs(assigned), set(), []
    pending = list(costs)
    while pending and len(splits) + 1 < n_clusters:
        pending.sort(key=lambda path: (-costs[path], path))
        if pending[0] not in attempted:
            batch = [
                path
                for path in pending[: n_clusters - 1 - len(splits)]
                if path not in attempted
            ]
            paths = partition_by_id(_bisect_groups(assigned, batch, n_starts, seed))
            assigned = cached.join(paths.hint("merge"), "doc_id", "left").fillna(
                "", "path"
            )
            costs |= _compute_costs(assigned.filter(~col("path").isin(list(costs))))
            attempted.update(batch)
        path = pending.pop(0)
        if f"{path}0" in costs:
            splits.append(path)
            pending += [f"{path}0", f"{path}1"]
    return TopicTree(materialize_without_stats(assigned), costs, splits)


def build_tree(
    vectors: DataFrame, n_clusters: int, n_starts: int = 3, seed: int = 1
) -> TopicTree:
    """Bisect sparse vectors until there are ``n_clusters`` or no cluster has two distinct vectors.

    The vectors are repartitioned once. Each batch materializes and shuffles only the new paths.
    """
    materialized, n_entries = materialize_with_metrics(
        vectors.select("doc_id", "features", "values"), F.sum(F.size("features") + 1)
    )
    n_tasks = task_count(vectors.sparkSession, n_entries or 0, ENTRIES_PER_TASK)

    def partition_by_id(df: DataFrame) -> DataFrame:
        return df.repartition(n_tasks, "doc_id").sortWithinPartitions("doc_id")

    cached = partition_by_id(materialized).persist()
    try:
        return _build_tree(cached, partition_by_id, n_clusters, n_starts, seed)
    finally:
        cached.unpersist()
