"""K-means jobs for stored document vectors: training, prediction, selection of k and evaluation."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, struct

from topicmill.functions import arrays
from topicmill.jobs import inputs
from topicmill.jobs.inputs import VECTOR_DIMS
from topicmill.jobs.steps import cluster_dense
from topicmill.operators import agreement, centers, kmeans, scaling
from topicmill.operators import silhouette as silhouettes
from topicmill.operators.kmeans import StoppingCriteria
from topicmill.plans.joins import lookup_join, with_totals
from topicmill.plans.workspace import materialize, resolve_output_dir
from topicmill.sources import sinks
from topicmill.sources.tables import read_table


def _assign_to_saved_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors = inputs.stored_vectors(spark, data_dir)
    return centers.assign(vectors, inputs.saved_centers(spark, data_dir))


def _load_clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _assign_to_saved_centers(spark, data_dir).selectExpr(
        "doc_id", "center_id AS cluster", "vec"
    )


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each vector dimension to zero mean and unit variance."""
    return scaling.standardize(inputs.stored_vectors(spark, data_dir)).toDF(
        "doc_id", "scaled"
    )


def kmeans_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = 20,
    n_starts: int = 10,
    seed: int = 1,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Fit k-means and keep the lowest-cost run; write ``broken``, ``centers`` and ``summary``."""
    out_dir = resolve_output_dir(spark, out_dir, "kmeans_fit")
    raw_vectors = read_table(spark, data_dir, "stored_vectors")
    sinks.write_table(
        raw_vectors.filter(~arrays.is_valid_vector("vec", VECTOR_DIMS)),
        f"{out_dir}/broken",
    )
    vectors = inputs.stored_vectors(spark, data_dir)
    return cluster_dense(vectors, VECTOR_DIMS, out_dir, k, n_starts, seed, stopping)


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to the nearest center in the saved model."""
    return _assign_to_saved_centers(spark, data_dir).drop("vec")


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's within-cluster sum of squares, per center and in total."""
    zero_costs = inputs.saved_centers(spark, data_dir).select(
        "center_id", lit(0.0), lit(0)
    )
    costs = (
        _assign_to_saved_centers(spark, data_dir)
        .select("center_id", "sq_distance", lit(1).alias("n"))
        .union(zero_costs)
        .groupBy("center_id")
        .agg(F.sum("n").alias("n_docs"), F.sum("sq_distance").alias("cost"))
    )
    return with_totals(costs, [], total_cost=F.sum("cost"))


def kmeans_refine_centers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, max_iter: int = 20
) -> DataFrame:
    """Warm-start k-means from the saved model and write the updated ``centers``."""
    out_dir = resolve_output_dir(spark, out_dir, "kmeans_refine_centers")
    vectors = inputs.stored_vectors(spark, data_dir)
    initial_centers = inputs.saved_centers(spark, data_dir)
    refined = sinks.write_table(
        centers.refine_centers(vectors, initial_centers, max_iter), f"{out_dir}/centers"
    )
    return refined.select(
        "center_id", posexplode("vec").alias("dim", "coordinate"), "n_docs"
    )


def kmeans_elbow_sweep(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ks: Sequence[int] = (1, 5, 10, 15, 20, 25, 30),
    n_starts: int = 2,
    seed: int = 1,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> DataFrame:
    """Compute the cost for each k and flag the elbow of the cost curve.

    The elbow is the k whose cost is furthest below the chord joining the curve's endpoints.
    All fits share the same passes over the data. Writes the ``centers`` for each k.
    """
    out_dir, ks = resolve_output_dir(spark, out_dir, "kmeans_elbow_sweep"), sorted(
        {1, *ks}
    )
    vectors = inputs.stored_vectors(spark, data_dir)
    model = kmeans.fit_settings(vectors, [(k, seed) for k in ks], n_starts, stopping)
    all_centers = materialize(model.dense_centers(VECTOR_DIMS))
    costs = model.costs[0].copy()
    center_dfs = [
        all_centers.filter(col("setting") == i).drop("setting") for i in range(len(ks))
    ]
    for i in range(1, len(ks)):
        if costs[i] > costs[i - 1]:
            # Poor local optimum: extend the previous model, since adding centers cannot increase its cost.
            extra_centers = center_dfs[i].filter(col("center_id") >= ks[i - 1])
            center_dfs[i] = center_dfs[i - 1].union(extra_centers)
            cost = (
                centers.assign(vectors, center_dfs[i])
                .agg(F.sum("sq_distance"))
                .first()[0]
            )
            costs[i] = min(cost, costs[i - 1])
    centers_with_k = (df.withColumn("k", lit(k)) for k, df in zip(ks, center_dfs))
    sinks.write_table(reduce(DataFrame.union, centers_with_k), f"{out_dir}/centers")

    gap_to_chord = np.interp(ks, [ks[0], ks[-1]], costs[[0, -1]]) - costs
    curve = {
        "k": pa.array(ks, pa.int32()),
        "n_docs": [model.n_docs] * len(ks),
        "total_ss": [costs[0]] * len(ks),
        "cost": costs,
        "is_elbow": np.arange(len(ks)) == gap_to_chord.argmax(),
    }
    return spark.createDataFrame(pa.table(curve))


def kmeans_seed_stability(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    seeds: Sequence[int] = (1, 2, 3, 4, 5),
    stopping: StoppingCriteria = StoppingCriteria(max_iter=20),
) -> DataFrame:
    """Fit once per seed and report each run's cost and adjusted Rand index against the lowest-cost run."""
    vectors = inputs.stored_vectors(spark, data_dir)
    model = kmeans.fit_settings(
        vectors, [(k, seed) for seed in seeds], stopping=stopping
    )
    seed = arrays.array_literal(seeds, "int")[col("setting")].alias("seed")
    runs = materialize(model.assign().select(seed, "doc_id", "cluster_id"))
    costs = centers.scatter(runs.join(vectors, "doc_id"), "seed", "cluster_id")
    costs = materialize(costs.withColumnRenamed("cost", "run_cost"))
    best_seed = costs.agg(F.min(struct("run_cost", "seed"))["seed"]).scalar()
    best_run = runs.filter(col("seed") == best_seed).selectExpr(
        "doc_id", "cluster_id AS label"
    )
    labelled = runs.withColumnRenamed("cluster_id", "cluster").join(best_run, "doc_id")
    scores = agreement.indices(agreement.contingency(labelled, ["seed"]), ["seed"])
    seed_metrics = costs.join(
        scores.selectExpr("seed", "adjusted_rand AS rand_to_best"), "seed"
    )
    return lookup_join(runs, seed_metrics, ["seed"])


def silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores to measure the separation of the saved model's clusters."""
    return silhouettes.compute_exact(
        _load_clustered_vectors(spark, data_dir)
    ).withColumnRenamed("cluster", "center_id")


def approx_silhouette(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Estimate the saved model's mean silhouette score in linear time, for large corpora."""
    n_docs, n_clusters, mean_score = silhouettes.estimate(
        _load_clustered_vectors(spark, data_dir), tolerance
    )
    return spark.range(1, numPartitions=1).select(
        lit(n_docs).cast("long").alias("n_docs"),
        lit(n_clusters).cast("long").alias("n_clusters"),
        lit(mean_score).cast("double").alias("approx_silhouette"),
    )
