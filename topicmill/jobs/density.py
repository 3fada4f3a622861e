"""Radius search and DBSCAN jobs for 2D points, dense vectors and texts."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    sqrt,
)

from topicmill.functions import arrays
from topicmill.jobs import inputs
from topicmill.operators import (
    agreement,
    dbscan,
    neighbors,
    plane,
    plane_dbscan,
    scaling,
    silhouette,
    tfidf,
)
from topicmill.operators.density import NOISE, role
from topicmill.operators.profiles import DECIMALS
from topicmill.plans.workspace import materialize, resolve_output_dir, run_concurrently
from topicmill.sources import sinks
from topicmill.sources.tables import read_table

POINT_RADIUS = 0.2
VECTOR_RADIUS = 0.5
MIN_POINTS = 10


def radius_pairs_points(
    spark: SparkSession, data_dir: str, radius: float = POINT_RADIUS
) -> DataFrame:
    """Find all point pairs within the radius, which form the DBSCAN neighbor graph."""
    return plane.radius_pairs(inputs.plane_points(spark, data_dir), radius)


def dbscan_core_points(
    spark: SparkSession,
    data_dir: str,
    radius: float = POINT_RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Count each point's neighbors and flag core points."""
    neighbor_counts = plane.neighbor_counts(
        inputs.plane_points(spark, data_dir), radius
    )
    is_core = (col("n_neighbors") >= min_points).alias("is_core")
    return neighbor_counts.select("point_id", "n_neighbors", is_core)


def dbscan_k_distance(
    spark: SparkSession, data_dir: str, min_points: int = MIN_POINTS
) -> DataFrame:
    """Compute each point's core distance for the k-distance plot used to choose a radius.

    The core distance is the smallest radius at which the point is a core point.
    """
    core_distances = plane.core_distances(
        inputs.plane_points(spark, data_dir), min_points
    )
    return core_distances.select("point_id", "core_distance")


def dbscan_point_roles(
    spark: SparkSession,
    data_dir: str,
    radius: float = POINT_RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Return each point's DBSCAN cluster and role: core, border or noise."""
    clustered = plane_dbscan.cluster(
        inputs.plane_points(spark, data_dir), radius, min_points
    )
    return clustered.select("point_id", "cluster_id", role().alias("point_role"))


def points_dbscan_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    radius: float = POINT_RADIUS,
    min_points: int = MIN_POINTS,
    silhouette_tolerance: float = 0.005,
) -> DataFrame:
    """Standardize labeled points, run DBSCAN and report six clustering quality metrics.

    The metrics treat noise as an additional cluster. Writes invalid rows to ``broken``, and
    scaled coordinates, cluster and role to ``points`` for use in a scatter plot.
    """
    out_dir = resolve_output_dir(spark, out_dir, "points_dbscan_quality")
    raw_points = read_table(spark, data_dir, "plane_points", spread=True)
    is_valid = arrays.is_valid_vector("vec", 2)
    scaled, _ = run_concurrently(
        spark,
        lambda: materialize(scaling.standardize(raw_points.filter(is_valid))),
        lambda: sinks.write_table(raw_points.filter(~is_valid), f"{out_dir}/broken"),
    )
    clustered = plane_dbscan.cluster(inputs.to_points(scaled), radius, min_points)
    points = sinks.write_table(
        clustered.withColumn("point_role", role()), f"{out_dir}/points"
    )
    points = points.withColumnsRenamed({"cluster_id": "cluster", "true_class": "label"})
    counts_df = points.agg(
        count("*").alias("n_points"),
        count_distinct(nullif("cluster", lit(NOISE))).alias("n_clusters"),
        count_if("is_core").alias("n_core"),
        count_if(col("cluster") == NOISE).alias("n_noise"),
    )
    contingency_table = agreement.contingency(points.filter("label is not null"))
    counts, scores, mean_silhouette = run_concurrently(
        spark,
        counts_df.first,
        lambda: materialize(agreement.adjusted_indices(contingency_table)),
        lambda: silhouette.estimate_2d(points, silhouette_tolerance),
    )
    return scores.select(
        *(lit(n).cast("long").alias(name) for name, n in counts.asDict().items()),
        "homogeneity",
        "completeness",
        "v_measure",
        "adjusted_rand",
        "adjusted_mutual_info",
        lit(mean_silhouette).cast("double").alias("silhouette"),
    )


def _load_distinct_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighbors.merge_copies(inputs.stored_vectors(spark, data_dir), "vec")


def radius_pairs_vectors(
    spark: SparkSession, data_dir: str, radius: float = VECTOR_RADIUS
) -> DataFrame:
    """Find all distinct vector pairs within the radius by exact search, with duplicate counts."""
    pairs = neighbors.dense_pairs(
        _load_distinct_vectors(spark, data_dir), neighbors.Search([radius**2])
    )
    distances = pairs.withColumn("sq_distance", sqrt("sq_distance"))
    return distances.toDF("doc_a", "doc_b", "n_a", "n_b", "distance")


def approx_radius_pairs(
    spark: SparkSession, data_dir: str, radius: float = VECTOR_RADIUS
) -> DataFrame:
    """Run an approximate radius search on document vectors when exact search is too expensive.

    May miss a small fraction of the pairs.
    """
    pairs = neighbors.approximate_dense_pairs(
        _load_distinct_vectors(spark, data_dir), radius
    )
    return pairs.select("id_a", "id_b", sqrt("sq_distance")).toDF(
        "doc_a", "doc_b", "distance"
    )


def dbscan_vectors(
    spark: SparkSession,
    data_dir: str,
    radius: float = VECTOR_RADIUS,
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Cluster document vectors with DBSCAN."""
    return dbscan.cluster_vectors(
        inputs.stored_vectors(spark, data_dir), radius, min_points
    )


def radius_pairs_tfidf(
    spark: SparkSession, data_dir: str, radius: float = VECTOR_RADIUS
) -> DataFrame:
    """Find all distinct text pairs within the radius in TF-IDF space, with cosine similarity."""
    docs, idf = tfidf.fit(inputs.review_counts(spark, data_dir))
    points = dbscan.text_points(neighbors.merge_copies(docs, "counts"), idf)
    # Add a tolerance to include pairs whose cosine meets the threshold at DECIMALS precision.
    pairs = neighbors.sparse_pairs(
        points, neighbors.Search([radius**2 + 10**-DECIMALS])
    )
    similarities = pairs.withColumn("sq_distance", 1 - col("sq_distance") / 2)
    return similarities.toDF("line_a", "line_b", "n_a", "n_b", "cosine")


def dbscan_text_eps_sweep(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = (0.005, 0.05, 0.2, 0.5, 0.7),
    min_points: int = MIN_POINTS,
) -> DataFrame:
    """Compare DBSCAN clusterings of the reviews across radii to help choose eps."""
    sweep_results = dbscan.sweep_texts(
        inputs.review_counts(spark, data_dir), radii, min_points
    )
    scale = max(3, *(-Decimal(str(radius)).as_tuple().exponent for radius in radii))
    eps = col("radius").cast(f"decimal({scale + 1},{scale})").alias("eps")
    return sweep_results.select(eps, *sweep_results.columns[1:])
