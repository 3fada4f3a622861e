"""Assign dense ``(doc_id, vec)`` rows to k-means centres ``(center_id, vec)`` and update centres.

Distances are squared Euclidean in double precision, and ties go to the lowest ``center_id``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    var_pop,
    when,
)

from topicmill.kernels.arrow import to_batch, to_numpy
from topicmill.kernels.lloyd import nearest_center
from topicmill.operators.kmeans import N_STATS, aggregate_clusters
from topicmill.plans.blocks import Block, arrow_schema, map_blocks, pack_blocks
from topicmill.plans.joins import (
    broadcast_limit,
    broadcast_slices,
    materialize_with_size,
    prepare_lookup,
)
from topicmill.plans.models import CELL_SCHEMA, CELL_BYTES, sum_cells
from topicmill.plans.workspace import materialize

NEAREST_SCHEMA = "sq_distance double, center_id long"


def _nearest_center_column(centers_bc: Broadcast) -> Column:
    @arrow_udf(NEAREST_SCHEMA)
    def find_nearest(vecs: pa.Array) -> pa.Array:
        ids, matrix = centers_bc.value
        labels, sq_distances = nearest_center(to_numpy(vecs), matrix)
        return pa.StructArray.from_arrays(
            [sq_distances, ids[labels]], ["sq_distance", "center_id"]
        )

    # Mark the UDF nondeterministic to prevent predicate pushdown, which would repeat the search.
    return find_nearest.asNondeterministic()("vec")


def make_assigner(centers: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that adds ``center_id`` and ``sq_distance`` to a vector table.

    Centres too large for one broadcast are searched in one pass per slice. If there are no
    centres, the function returns no rows.
    """
    centers = prepare_lookup(centers.select(col("center_id").cast("long"), "vec"))

    def assign(vectors: DataFrame) -> DataFrame:
        df = vectors.withColumn("_nearest", lit(None).cast(f"struct<{NEAREST_SCHEMA}>"))
        centers_bc = None
        for center_slice in broadcast_slices(centers, "center_id"):
            if centers_bc is not None:
                df = materialize(df)
                centers_bc.destroy()
            sorted_cols = center_slice.sort_by("center_id").columns
            centers_bc = vectors.sparkSession.sparkContext.broadcast(
                [*map(to_numpy, sorted_cols)]
            )
            df = df.withColumn(
                "_nearest", least("_nearest", _nearest_center_column(centers_bc))
            )
        assigned = df.filter(lit(centers_bc is not None))
        return assigned.select(
            *vectors.columns, "_nearest.center_id", "_nearest.sq_distance"
        )

    return assign


def assign(vectors: DataFrame, centers: DataFrame) -> DataFrame:
    """Add each vector's nearest ``center_id`` and its ``sq_distance``."""
    return make_assigner(centers)(vectors)


def coordinate_sums(assigned: DataFrame) -> DataFrame:
    """Aggregate the coordinate ``total``, ``n_docs`` and ``cost`` by ``center_id`` and ``dim``."""
    return (
        assigned.select(
            "center_id", "sq_distance", posexplode("vec").alias("dim", "value")
        )
        .groupBy("center_id", "dim")
        .agg(
            F.sum("value").alias("total"),
            count("*").alias("n_docs"),
            F.sum("sq_distance").alias("cost"),
        )
    )


def scatter(members: DataFrame, group_col: str, cluster_col: str) -> DataFrame:
    """Compute the within-cluster sum of squares (``cost``) for each ``group_col`` value."""
    return (
        members.select(group_col, cluster_col, posexplode("vec").alias("dim", "value"))
        .groupBy(group_col, cluster_col, "dim")
        .agg((var_pop("value") * count("*")).alias("cost"))
        .groupBy(group_col)
        .agg(F.sum("cost").alias("cost"))
    )


def move(centers: DataFrame, vectors: DataFrame, decay: float) -> DataFrame:
    """Apply a mini-batch k-means update to the centres and return ``center_id, vec, weight``.

    A centre's previous position counts as ``weight`` vectors. Each newly assigned vector multiplies
    the accumulated weight by ``decay``, so a decay of 1 gives the running mean. Vectors within one
    call are weighted equally. Centres with no new vectors are unchanged.
    """
    n_new = coalesce("n_docs", lit(0))
    prior_weight = col("weight") * decay**n_new
    batch_weight = n_new if decay == 1 else (1 - decay**n_new) / (1 - decay)
    mean = (prior_weight * col("old") + batch_weight / col("n_docs") * col("total")) / (
        prior_weight + batch_weight
    )
    coordinate = struct(
        "dim", when(n_new > 0, mean).otherwise(col("old")).alias("value")
    )
    return (
        centers.select("center_id", "weight", posexplode("vec").alias("dim", "old"))
        .join(coordinate_sums(assign(vectors, centers)), ["center_id", "dim"], "left")
        .groupBy("center_id")
        .agg(
            sort_array(collect_list(coordinate))["value"].alias("vec"),
            F.max(prior_weight + batch_weight).alias("weight"),
        )
    )


def _lloyd_step(
    blocks: DataFrame, n_blocks: int, matrix: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one Lloyd iteration and return the centres, cluster sizes and membership checksums."""
    centers_bc = blocks.sparkSession.sparkContext.broadcast(matrix)
    k, dims = matrix.shape

    def reassign(block: Block) -> Iterator[dict]:
        yield aggregate_clusters(
            block, *nearest_center(block.rows.matrix, centers_bc.value), k, 0
        )

    stats = np.zeros((k, dims + N_STATS))
    cells = sum_cells(
        map_blocks(blocks, reassign, CELL_SCHEMA), n_blocks * stats.size, stats.size
    ).rows
    centers_bc.unpersist()
    stats[to_numpy(cells["slot"]), to_numpy(cells["feature"])] = to_numpy(
        cells["value"]
    )
    sums = stats[:, :dims]
    checksums = stats[:, -3]
    sizes = stats[:, -1:]
    return (
        np.where(sizes > 0, sums / np.maximum(sizes, 1), matrix),
        sizes[:, 0],
        checksums,
    )


def _refine_distributed(
    vectors: DataFrame, centers: DataFrame, max_iter: int
) -> DataFrame:
    """Run the ``refine_centers`` iterations when the centres are too large to collect."""
    centers = centers.withColumn("weight", lit(0.0))
    for _ in range(max_iter):
        zero_weight_centers = centers.withColumn("weight", lit(0.0))
        prev_centers = centers
        centers = materialize(move(zero_weight_centers, vectors, decay=1.0))
        if centers.exceptAll(prev_centers).isEmpty():
            break
    return centers.select(
        "center_id", "vec", col("weight").cast("long").alias("n_docs")
    )


def refine_centers(
    vectors: DataFrame, centers: DataFrame, max_iter: int = 20
) -> DataFrame:
    """Run up to ``max_iter`` Lloyd iterations from the given centres, until assignments converge.

    Returns ``center_id, vec`` and ``n_docs``, the cluster size in the last iteration.
    """
    centers, n_bytes = materialize_with_size(centers.select("center_id", "vec"))
    if n_bytes // 8 * CELL_BYTES > broadcast_limit(vectors.sparkSession):
        return _refine_distributed(vectors, centers, max_iter)

    local_centers = centers.toArrow().sort_by("center_id")
    matrix = to_numpy(local_centers["vec"])
    sizes = np.zeros(len(local_centers))
    checksums = None
    blocks = pack_blocks(vectors).persist()
    try:
        n_blocks = blocks.count()
        for _ in range(max_iter if len(local_centers) else 0):
            prev_checksums = checksums
            matrix, sizes, checksums = _lloyd_step(blocks, n_blocks, matrix)
            if np.array_equal(checksums, prev_checksums):
                break
    finally:
        blocks.unpersist()
    refined = {
        "center_id": to_numpy(local_centers["center_id"]),
        "vec": matrix,
        "n_docs": sizes,
    }
    schema = arrow_schema("center_id long, vec array<double>, n_docs long")
    return vectors.sparkSession.createDataFrame(
        pa.Table.from_batches([to_batch(refined, schema)])
    )
