"""Apply, update and evaluate k-means models on streams of vectors and predictions.

Each function processes all available input, writes to ``out_dir`` and returns the stored result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode, sqrt

from topicmill.functions import arrays
from topicmill.operators import agreement, centers
from topicmill.plans.workspace import materialize
from topicmill.streaming.batches import (
    BatchTable,
    for_each_batch,
    latest_by_key,
    sum_by_key,
)


def assign_vectors(
    vectors_df: DataFrame, centers_df: DataFrame, n_dims: int, out_dir: str
) -> DataFrame:
    """Append each vector's nearest center to ``assignments`` and invalid vector IDs to ``broken``.

    Returns ``n_docs``, ``mean_sq_distance`` and ``drift`` per center, where ``drift`` is the
    distance between the center and the mean of its assigned vectors.
    """
    spark = vectors_df.sparkSession
    assign = centers.make_assigner(centers_df)
    assignments_table = BatchTable(
        spark,
        f"{out_dir}/assignments",
        "doc_id long, center_id long, sq_distance double",
    )
    invalid_table = BatchTable(spark, f"{out_dir}/broken", "doc_id long")
    sums_table = BatchTable(
        spark,
        f"{out_dir}/sums",
        "center_id long, dim int, total double, n_docs long, cost double",
        sum_by_key("center_id", "dim"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = arrays.is_valid_vector("vec", n_dims)
        assigned_df = materialize(assign(batch_df.filter(is_valid)))
        invalid_table.write(batch_id, batch_df.filter(~is_valid).select("doc_id"))
        assignments_table.write(batch_id, assigned_df.drop("vec"))
        sums_table.write(batch_id, centers.coordinate_sums(assigned_df))

    for_each_batch(vectors_df, out_dir, process_batch)
    offset = col("total") / col("n_docs") - col("value")
    return (
        centers_df.select("center_id", posexplode("vec").alias("dim", "value"))
        .join(sums_table.read(), ["center_id", "dim"], "left")
        .groupBy("center_id")
        .agg(
            coalesce(F.max("n_docs"), lit(0)).alias("n_docs"),
            F.max(col("cost") / col("n_docs")).alias("mean_sq_distance"),
            sqrt(F.sum(offset * offset)).alias("drift"),
        )
    )


@dataclass(frozen=True)
class DecayConfig:
    """Exponential decay settings for streaming center updates.

    A saved center starts with the weight of ``prior_weight`` vectors. Each vector assigned to a
    center multiplies the weight of all its earlier vectors by ``decay``, regardless of batch size.
    """

    decay: float = 0.999
    prior_weight: float = 100.0

    def __post_init__(self):
        if not 0 <= self.decay <= 1 or self.prior_weight < 0:
            raise ValueError(
                "decay must lie between 0 and 1, and prior_weight not be negative"
            )


class StreamingCenters:
    """Streaming k-means state: the initial centers and one model version per batch in ``models``."""

    def __init__(self, centers_df: DataFrame, config: DecayConfig, out_dir: str):
        schema = "center_id long, vec array<double>, weight double"
        self.decay = config.decay
        self.models = BatchTable(centers_df.sparkSession, f"{out_dir}/models", schema)
        self.first = centers_df.select(
            "center_id", "vec", lit(1.0 * config.prior_weight).alias("weight")
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the centers with one batch of vectors. Batch IDs start at 0."""
        model_df = self.models.latest(before=batch_id) if batch_id else self.first
        self.models.write(batch_id, centers.move(model_df, batch_df, self.decay))

    def read(self) -> DataFrame:
        """Return the latest model as ``center_id, vec, weight``."""
        return self.models.latest() if self.models.has(0) else self.first


def update_centers(
    vectors_df: DataFrame, centers_df: DataFrame, config: DecayConfig, out_dir: str
) -> DataFrame:
    """Update the saved centers with each batch and write each resulting model to ``models``."""
    streaming_centers = StreamingCenters(centers_df, config, out_dir)
    for_each_batch(vectors_df, out_dir, streaming_centers.add)
    return streaming_centers.read()


def track_accuracy(predictions_df: DataFrame, out_dir: str) -> DataFrame:
    """Refresh ``accuracy`` after each batch of ``(run_name, label, cluster)`` rows.

    Spark's state store holds the contingency table counts and emits only the cells that changed.
    """
    spark = predictions_df.sparkSession
    keys = ["run_name", "label", "cluster"]
    contingency_schema = "run_name string, label string, cluster int, n long"
    contingency_table = BatchTable(
        spark, f"{out_dir}/cells", contingency_schema, latest_by_key(keys)
    )
    accuracy_table = BatchTable(
        spark,
        f"{out_dir}/accuracy",
        "run_name string, class_name string, total long,"
        " top_prediction int, correct long, accuracy_pct double",
    )
    output_cols = [
        "run_name",
        "class_name",
        "total",
        "top_prediction",
        "correct",
        "accuracy_pct",
    ]

    def refresh_accuracy(updates_df: DataFrame, batch_id: int) -> None:
        # The state store commits only once the batch is computed, so materialize it on replay too.
        contingency_table.write(batch_id, materialize(updates_df))
        top_clusters_df = agreement.largest_cluster(
            contingency_table.read(), ["run_name"]
        ).drop("n_cells")
        accuracy_table.write(batch_id, top_clusters_df.toDF(*output_cols))

    for_each_batch(
        agreement.contingency(predictions_df, ["run_name"]),
        out_dir,
        refresh_accuracy,
        "update",
    )
    return accuracy_table.latest()
