"""TF-IDF centroids, keywords and exemplars for labelled groups of documents.

The ``weights`` argument is the output of ``tfidf.weights`` with an added ``label`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, rint, sqrt

from topicmill.operators import tfidf
from topicmill.plans.joins import lookup_join
from topicmill.plans.ordering import number_rows, top_per_group
from topicmill.plans.products import label_sums
from topicmill.plans.workspace import materialize_with_count, materialize

# Scores are rounded to this many decimals for ranking, so summation order cannot break a tie.
DECIMALS = 9


def compute_centroids(weights: DataFrame, members: DataFrame) -> DataFrame:
    """Compute ``mean_weight``, ``n_holding`` and the group's ``n_docs`` per ``label`` and ``term``.

    ``members`` has one row per document, so documents missing a term, or all terms, count as 0.
    """
    term_totals = weights.groupBy("label", "term").agg(
        F.sum("weight").alias("weight"), count("*").alias("n_holding")
    )
    group_sizes = members.groupBy("label").agg(count("*").alias("n_docs"))
    mean = (col("weight") / col("n_docs")).alias("mean_weight")
    return term_totals.join(group_sizes, "label").select(
        "label", "term", mean, "n_holding", "n_docs"
    )


def top_keywords(centroids: DataFrame, stop_words: DataFrame, n: int) -> DataFrame:
    """Return each centroid's top ``n`` terms by weight, with ``term_rank``, excluding stop words."""
    content_terms = centroids.join(stop_words.select("term"), "term", "left_anti")
    order_by = [F.round("mean_weight", DECIMALS).desc(), "term"]
    return top_per_group(content_terms, ["label"], order_by, n, "term_rank")


def _sq_lengths(centroids: DataFrame) -> DataFrame:
    return centroids.groupBy("label").agg(
        F.sum(F.pow("mean_weight", 2)).alias("sq_length")
    )


def find_exemplars(weights: DataFrame, centroids: DataFrame, n: int) -> DataFrame:
    """Return each group's ``n`` documents nearest its centroid by ``cosine``, with ``exemplar_rank``."""
    centroids = materialize(centroids.select("label", "term", "mean_weight"))
    unit_centroids = centroids.join(_sq_lengths(centroids), "label").select(
        "label", "term", (col("mean_weight") / sqrt("sq_length")).alias("direction")
    )
    similarities = (
        lookup_join(weights, unit_centroids, ["label", "term"])
        .groupBy("label", "doc_id")
        .agg(F.sum(col("weight") * col("direction")).alias("cosine"))
    )
    order_by = [F.round("cosine", DECIMALS).desc(), "doc_id"]
    return top_per_group(similarities, ["label"], order_by, n, "exemplar_rank")


def nearest_centroid(
    docs: DataFrame, idf_factors: DataFrame, centroids: DataFrame, labels: DataFrame
) -> DataFrame:
    """Weight ``(doc_id, counts)`` rows by fitted IDF factors and assign each its nearest centroid.

    Returns ``doc_id``, ``n_known`` (occurrences of fitted terms), ``label`` and ``sq_distance``.
    ``labels`` lists all centroids, including zero vectors; if it is empty, the last two
    columns are null.
    """
    sq_norms = labels.select("label").join(_sq_lengths(centroids), "label", "left")
    sq_norms, n_labels = materialize_with_count(
        number_rows(sq_norms.fillna(0, "sq_length"), ["label"], "label_no")
    )
    centroid_entries = centroids.withColumnRenamed("mean_weight", "value").join(
        sq_norms, "label"
    )
    term_counts = tfidf.term_counts(docs.repartition("doc_id"), keep_empty=True)
    dot_products = label_sums(
        lookup_join(term_counts, idf_factors.select("term", "idf"), ["term"], "left"),
        centroid_entries,
        n_labels,
        lambda mean_weight: f"tf * idf * {mean_weight}",
        n_known="sum(if(idf is null, 0, tf))",
        length="sqrt(sum(tf * idf * tf * idf))",
    )
    sq_distance = expr("abs(sq_length + coalesce(1 - 2 * total / length, 0))")
    distances = lookup_join(dot_products, sq_norms, ["label_no"], "left").select(
        "doc_id", "n_known", "label", sq_distance.alias("sq_distance")
    )
    order_by = [rint(col("sq_distance") * 10**DECIMALS), "label"]
    return top_per_group(distances, ["doc_id"], order_by, 1, "rank").drop("rank")
