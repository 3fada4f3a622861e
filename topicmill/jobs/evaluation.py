"""Jobs that evaluate the clustering runs stored in ``run_predictions``.

A file's ground-truth class is the first character of its name. Except in ``cluster_count``, rows
with a null prediction are excluded and noise (-1) is treated as a regular cluster.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from topicmill.jobs import inputs
from topicmill.operators import agreement
from topicmill.operators.density import NOISE
from topicmill.plans.joins import with_totals
from topicmill.sources.tables import read_table

RUN_KEYS = ["run_name"]


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = inputs.to_labelled_predictions(
        read_table(spark, data_dir, "run_predictions")
    )
    return agreement.contingency(predictions, RUN_KEYS)


def _compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = read_table(spark, data_dir, "run_predictions").filter(
        "prediction is not null"
    )
    return agreement.between_runs(predictions.toDF("item", "run", "cluster"))


def contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's class-by-cluster contingency table with marginals and class indices."""
    cells = _cells(spark, data_dir)
    # Class labels are single characters, so each run's window partition is bounded in size.
    class_index = row_number().over(Window.partitionBy(RUN_KEYS).orderBy("label")) - 1
    class_totals = cells.groupBy(*RUN_KEYS, "label").agg(
        F.sum("n").alias("class_total")
    )
    return (
        with_totals(cells, [*RUN_KEYS, "cluster"], cluster_total=F.sum("n"))
        .join(class_totals.withColumn("class_index", class_index), [*RUN_KEYS, "label"])
        .select(
            *RUN_KEYS,
            "label",
            "cluster",
            "class_index",
            "n",
            "class_total",
            "cluster_total",
        )
        .withColumnsRenamed(
            {"label": "class_name", "cluster": "prediction", "n": "n_docs"}
        )
    )


def prediction_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of documents in each class's largest cluster, per class and per run."""
    largest_clusters = agreement.largest_cluster(_cells(spark, data_dir), RUN_KEYS)
    return agreement.with_overall(largest_clusters, RUN_KEYS).selectExpr(
        *RUN_KEYS,
        "label AS class_name",
        "total",
        "top_n AS correct",
        "top_pct AS accuracy_pct",
        "overall_pct AS overall_accuracy_pct",
    )


def cluster_majority_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cluster with its majority class and report purity per cluster and per run."""
    majority_labels = agreement.majority_label(_cells(spark, data_dir), RUN_KEYS)
    return agreement.with_overall(majority_labels, RUN_KEYS).selectExpr(
        *RUN_KEYS,
        "cluster AS prediction",
        "total AS n_docs",
        "n_cells AS n_classes",
        "top AS majority_class",
        "top_pct AS purity_pct",
        "overall_pct AS run_purity_pct",
    )


def cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clusters, noise rows and unassigned rows per run, with min and max cluster sizes."""
    sizes = (
        read_table(spark, data_dir, "run_predictions")
        .groupBy(*RUN_KEYS, "prediction")
        .count()
    )
    prediction = col("prediction")
    row_count = col("count")
    cluster_size = when(prediction != NOISE, row_count)
    return sizes.groupBy(RUN_KEYS).agg(
        F.sum(row_count).alias("n_rows"),
        F.sum(when(prediction.isNull(), row_count).otherwise(0)).alias("n_unassigned"),
        F.sum(when(prediction == NOISE, row_count).otherwise(0)).alias("n_noise"),
        count(cluster_size).alias("n_clusters"),
        F.min(cluster_size).alias("smallest_cluster"),
        F.max(cluster_size).alias("largest_cluster"),
    )


def v_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's homogeneity, completeness and V-measure (their harmonic mean)."""
    scores = agreement.indices(_cells(spark, data_dir), RUN_KEYS)
    return scores.select(
        *RUN_KEYS, "mutual_info", "homogeneity", "completeness", "v_measure"
    )


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's adjusted Rand index against the ground-truth classes."""
    return agreement.indices(_cells(spark, data_dir), RUN_KEYS).select(
        *RUN_KEYS, "n_docs", "adjusted_rand"
    )


def adjusted_mutual_info(
    spark: SparkSession, data_dir: str, normalizer: str = "max"
) -> DataFrame:
    """Compute each run's adjusted mutual information against the ground-truth classes."""
    scores = agreement.adjusted_indices(_cells(spark, data_dir), RUN_KEYS, normalizer)
    return scores.select(
        *RUN_KEYS, "mutual_info", "expected_mutual_info", "adjusted_mutual_info"
    )


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each pair of runs on their shared files, without ground truth."""
    scores = agreement.indices(_compare_runs(spark, data_dir), ["run_a", "run_b"])
    return scores.selectExpr(
        "run_a", "run_b", "n_docs AS n_files", "adjusted_rand", "v_measure"
    )


def cluster_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cluster to the cluster it overlaps most in every other run."""
    bidirectional_counts = _compare_runs(spark, data_dir).selectExpr(
        "stack(2, run_a, run_b, label, cluster, run_b, run_a, cluster, label)"
        " AS (run_name, other_run, label, cluster)",
        "n",
    )
    return agreement.largest_cluster(
        bidirectional_counts, [*RUN_KEYS, "other_run"]
    ).selectExpr(
        *RUN_KEYS,
        "other_run",
        "label AS prediction",
        "total AS n_files",
        "top AS parent_prediction",
        "top_n AS n_shared",
        "top_pct AS shared_pct",
    )
