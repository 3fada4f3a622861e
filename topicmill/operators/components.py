"""Connected components in a logarithmic number of iterations, even for long chains."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from topicmill.kernels.arrow import to_numpy
from topicmill.kernels.graphs import label_components
from topicmill.plans.joins import lookup_join
from topicmill.plans.workspace import materialize_with_count, materialize

EDGES_PER_TASK = 1_000_000


def _local_components(edges: DataFrame, max_edges: int) -> DataFrame:
    """Compute ``(node, component)`` within each partition, in chunks of about ``max_edges`` edges."""

    def label_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            to_numpy(column) for column in pa.Table.from_batches(batches).columns
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        roots = label_components(len(nodes), *node_indices.reshape(2, -1))
        return pa.record_batch({"node": nodes, "component": nodes[roots]})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) > max_edges:
                yield label_chunk(pending)
                pending = []
        if pending:
            yield label_chunk(pending)

    endpoints = edges.select(col("src").cast("long"), col("dst").cast("long"))
    return endpoints.mapInArrow(label_partition, "node long, component long")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node ID in ``column`` with its component ID, leaving unmatched nodes unchanged."""
    mapping = components.select(
        col("node").alias(column), col("component").alias("_new")
    )
    relabeled = lookup_join(df, mapping, [column], "left").withColumn(
        column, coalesce("_new", column)
    )
    return relabeled.select(*df.columns)


def _contract(edges: DataFrame, max_edges: int, depth: int = 0) -> DataFrame:
    """Compute components by recursively contracting the graph until it fits in one task.

    Each node is mapped to the node with the lowest hash among itself and its neighbours. The hashes
    act as random priorities, so each iteration removes a constant fraction of the nodes.
    """
    edges, n_edges = materialize_with_count(
        edges.filter("src != dst")
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )
    if n_edges <= max_edges:
        return _local_components(edges.coalesce(1), max_edges)

    min_hash_endpoint = least(
        *(
            struct(
                xxhash64(endpoint, lit(depth)).alias("luck"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("src", "dst")
        )
    )
    leaders = materialize(
        edges.select(
            explode(array("src", "dst")).alias("node"),
            min_hash_endpoint.alias("leader"),
        )
        .groupBy("node")
        .agg(F.min("leader")["node"].alias("component"))
    )
    contracted_edges = relabel(relabel(edges, "src", leaders), "dst", leaders)
    components = materialize(
        relabel(leaders, "component", _contract(contracted_edges, max_edges, depth + 1))
    )
    min_node_ids = (
        components.groupBy("component").agg(F.min("node")).toDF("node", "component")
    )
    return relabel(components, "component", min_node_ids)


def connected_components(
    edges: DataFrame, max_edges: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node in the ``(src, dst)`` edge list.

    A component's ID is its minimum node ID. Each partition is contracted locally first, so later
    iterations only process edges between local roots.
    """
    star_edges, n_edges = materialize_with_count(_local_components(edges, max_edges))
    if n_edges <= max_edges:
        return _local_components(star_edges.toDF("src", "dst").coalesce(1), max_edges)
    local_labels = materialize(
        star_edges.groupBy("node").agg(
            F.min("component").alias("component"), count("*").alias("n")
        )
    )
    boundary_nodes = local_labels.filter("n > 1").selectExpr("node", "component AS src")
    root_edges = star_edges.toDF("node", "dst").join(boundary_nodes, "node")
    return relabel(
        local_labels.drop("n"), "component", _contract(root_edges, max_edges)
    )
