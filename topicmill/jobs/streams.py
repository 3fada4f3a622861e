"""Streaming jobs that process a table incrementally.

Each job processes, in micro-batches, the files added since its last run with the same ``out_dir``
and returns the persisted result. Results are independent of batch boundaries and restarts, except
in ``stream_kmeans_update``, which updates its centers between batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt, zip_with

from topicmill.functions import arrays
from topicmill.jobs import inputs
from topicmill.jobs.density import MIN_POINTS, POINT_RADIUS
from topicmill.operators.density import role
from topicmill.plans.ordering import number_rows
from topicmill.plans.workspace import resolve_output_dir
from topicmill.sources.tables import read_table, stream_table
from topicmill.streaming import corpus, models
from topicmill.streaming.density import DensityClusters
from topicmill.streaming.models import DecayConfig, StreamingCenters


def stream_news_consolidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Append each incoming GBK news file to the stored UTF-8 corpus exactly once."""
    files = stream_table(spark, data_dir, "news_files", batch_files)
    return corpus.append_articles(
        files, resolve_output_dir(spark, out_dir, "stream_news_consolidate")
    )


def stream_note_tokens_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Upsert each page's latest tokenized text; a late-arriving older fetch never overwrites it."""
    return corpus.upsert_pages(
        stream_table(spark, data_dir, "travel_notes", batch_files),
        inputs.merged_lexicon(spark, data_dir),
        inputs.stop_list(spark, data_dir, "general"),
        resolve_output_dir(spark, out_dir, "stream_note_tokens_upsert"),
    )


def stream_document_frequency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Incrementally update the vocabulary and IDF weights without rereading earlier lines."""
    return corpus.count_document_frequency(
        stream_table(spark, data_dir, "review_tokens", batch_files),
        "tokens",
        resolve_output_dir(spark, out_dir, "stream_document_frequency"),
    )


def stream_daily_mentions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
    dictionaries: Sequence[str] = ("sights", "food"),
) -> DataFrame:
    """Count sight and food mentions by day and site, including late-arriving notes."""
    return corpus.count_daily_mentions(
        stream_table(spark, data_dir, "travel_notes", batch_files),
        inputs.merged_lexicon(spark, data_dir),
        dictionaries,
        resolve_output_dir(spark, out_dir, "stream_daily_mentions"),
    )


def stream_assign_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Assign incoming vectors to the saved model's centers and report each center's drift."""
    return models.assign_vectors(
        stream_table(spark, data_dir, "stored_vectors", batch_files),
        inputs.saved_centers(spark, data_dir),
        inputs.VECTOR_DIMS,
        resolve_output_dir(spark, out_dir, "stream_assign_vectors"),
    )


def _with_center_shift(
    updated_centers: DataFrame, initial_centers: DataFrame
) -> DataFrame:
    shift = sqrt(arrays.total(zip_with("vec", "start", lambda x, y: (x - y) ** 2)))
    joined = updated_centers.join(
        initial_centers.withColumnRenamed("vec", "start"), "center_id"
    )
    return joined.select(*updated_centers.columns, shift.alias("shift"))


def stream_kmeans_update(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
    forgetting: DecayConfig = DecayConfig(),
) -> DataFrame:
    """Update the saved centers with streaming k-means, saving the model after each batch.

    Returns each center's ``vec``, the decayed ``weight`` of its vectors, and its ``shift``,
    the distance from its initial position.
    """
    vectors = stream_table(spark, data_dir, "stored_vectors", batch_files)
    initial_centers = inputs.saved_centers(spark, data_dir)
    updated_centers = models.update_centers(
        vectors.filter(arrays.is_valid_vector("vec", inputs.VECTOR_DIMS)),
        initial_centers,
        forgetting,
        resolve_output_dir(spark, out_dir, "stream_kmeans_update"),
    )
    return _with_center_shift(updated_centers, initial_centers)


def follow_vector_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forgetting: DecayConfig = DecayConfig(),
) -> DataFrame:
    """Update the saved centers from the feed's numbered batches to track topic drift.

    Each ``batch_no`` is one batch, regardless of file layout. Returns every center after every
    batch, with its ``weight`` and its ``shift`` from its initial position. A rerun with the same
    ``out_dir`` processes only new batches.
    """
    feed = read_table(spark, data_dir, "vector_feed")
    initial_centers = inputs.saved_centers(spark, data_dir)
    model = StreamingCenters(
        initial_centers,
        forgetting,
        resolve_output_dir(spark, out_dir, "follow_vector_feed"),
    )
    batches = number_rows(feed.select("batch_no").distinct(), ["batch_no"], "batch")
    valid_vectors = feed.filter(arrays.is_valid_vector("vec", inputs.VECTOR_DIMS))
    for batch_no, batch_id in batches.toLocalIterator():
        if not model.models.has(batch_id):
            model.add(valid_vectors.filter(col("batch_no") == batch_no), batch_id)
    history = model.models.changes().join(batches, "batch")
    return _with_center_shift(
        history.select("batch_no", "center_id", "vec", "weight"), initial_centers
    )


def stream_class_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Incrementally update each run's accuracy table as predictions arrive."""
    predictions = inputs.to_labelled_predictions(
        stream_table(spark, data_dir, "run_predictions", batch_files)
    )
    return models.track_accuracy(
        predictions, resolve_output_dir(spark, out_dir, "stream_class_accuracy")
    )


def stream_density_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int | None = None,
    radius: float = POINT_RADIUS,
    min_points: int = MIN_POINTS,
    n_regions: int = 32,
) -> DataFrame:
    """Update density clusters as points arrive; clusters may absorb noise points or merge."""
    out_dir = resolve_output_dir(spark, out_dir, "stream_density_clusters")
    points = inputs.to_points(
        stream_table(spark, data_dir, "plane_points", batch_files)
    )
    clustered = DensityClusters(spark, out_dir, radius, min_points, n_regions).follow(
        points
    )
    return clustered.select("point_id", "cluster_id", role().alias("point_role"))
