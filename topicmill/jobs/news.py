"""News clustering pipeline: tokenization, hashed TF-IDF, k-means and evaluation against class labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from topicmill.functions import text
from topicmill.functions.numbers import percent
from topicmill.jobs import inputs
from topicmill.jobs.steps import cut_words
from topicmill.operators import hashing, kmeans, segmentation
from topicmill.operators.hashing import N_BUCKETS
from topicmill.plans.joins import lookup_join
from topicmill.plans.stages import StageRunner
from topicmill.plans.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
    run_concurrently,
)
from topicmill.sources import gbk, lines, sinks
from topicmill.sources.tables import read_table, table_path

# The ``inline`` dictionary lists article field names, which contain spaces.
NEWS_DICTIONARIES = ("base", "inline")
STOPPING_CRITERIA = kmeans.StoppingCriteria(max_iter=20)


def _tokenize_articles(
    parsed: DataFrame,
    data_dir: str,
    dictionary_files: Sequence[str] = (),
    whole_words: bool = False,
) -> DataFrame:
    """Return ``(doc_id, file_stem, tokens)`` for valid lines, removing stop words and spaces in tokens."""
    spark = parsed.sparkSession
    articles = parsed.filter("is_valid").selectExpr(
        "line_id AS doc_id", "file_stem", "body"
    )
    lexicon = inputs.merged_lexicon(
        spark, data_dir, NEWS_DICTIONARIES, dictionary_files
    )
    tokenized = segmentation.remove_stop_words(
        cut_words(articles, lexicon, whole_words),
        inputs.stop_list(spark, data_dir, "news"),
    )
    remove_spaces_expr = "transform(tokens, token -> replace(token, ' ', '')) AS tokens"
    return tokenized.selectExpr("doc_id", "file_stem", remove_spaces_expr)


def _count_buckets(docs: DataFrame, n_buckets: int) -> DataFrame:
    with_token_count = docs.withColumn("n_tokens", size("tokens").cast("long"))
    return hashing.bucket_counts(with_token_count, n_buckets)


def _featurize_articles(
    named_lines: DataFrame,
    data_dir: str,
    out_dir: str,
    n_buckets: int,
    class_pattern: str | None,
    dictionary_files: Sequence[str],
    whole_words: bool,
) -> DataFrame:
    """Write invalid lines to ``malformed`` and return the rest with a ``label`` and hashed term counts."""
    parsed = lines.parse_named_lines(named_lines.toDF("line_id", "raw_line"))
    malformed = parsed.filter("not is_valid").select("line_id", "raw_line")
    tokenized, _ = run_concurrently(
        parsed.sparkSession,
        lambda: _tokenize_articles(parsed, data_dir, dictionary_files, whole_words),
        lambda: sinks.write_table(malformed, f"{out_dir}/malformed"),
    )
    labelled = tokenized.withColumn(
        "label", text.extract_class_label("file_stem", class_pattern)
    )
    return _count_buckets(labelled, n_buckets)


def _cluster_articles(
    counts: DataFrame, n_buckets: int, k: int, seed: int, normalize: bool
) -> DataFrame:
    """Run k-means on TF-IDF vectors, replacing the term counts with ``cluster_id`` and ``sq_distance``."""
    counts = materialize(counts)
    vectors = hashing.vectors(
        counts, hashing.fit(counts, n_buckets), n_buckets, normalize
    )
    assignments = kmeans.fit(vectors, k, stopping=STOPPING_CRITERIA, seed=seed).assign()
    return counts.drop("features", "values").join(
        assignments.drop("n_features"), "doc_id"
    )


def _summarize_classes(assignments: DataFrame, k: int) -> DataFrame:
    """Aggregate document and token counts, cluster distribution, accuracy and cost per ``label``."""
    contingency = assignments.groupBy("label", "cluster_id").agg(
        count("*").alias("n"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("sq_distance").alias("cost"),
    )
    class_metrics = contingency.groupBy("label").agg(
        F.sum("n").alias("total"),
        F.sum("n_tokens").alias("n_tokens"),
        map_from_entries(collect_list(struct("cluster_id", "n"))).alias(
            "cluster_counts"
        ),
        F.max("n").alias("correct"),
        percent(F.max("n"), F.sum("n")).alias("accuracy_pct"),
        F.sum("cost").alias("class_cost"),
    )
    dense_counts = transform(
        sequence(lit(0), lit(k - 1)),
        lambda cluster_id: coalesce(
            try_element_at("cluster_counts", cluster_id), lit(0)
        ),
    )
    return class_metrics.withColumn("cluster_counts", dense_counts)


def _report_accuracy(assignments: DataFrame, k: int, out_dir: str) -> DataFrame:
    """Write and return per-class accuracy with the overall metrics, which also go to ``summary``."""
    spark = assignments.sparkSession
    class_metrics, total, correct, overall_pct, cost = materialize_with_metrics(
        _summarize_classes(assignments, k).withColumnRenamed("label", "class_name"),
        F.sum("total"),
        F.sum("correct"),
        percent(F.sum("correct"), F.sum("total")),
        F.sum("class_cost"),
    )
    overall_metrics = {"overall_accuracy_pct": overall_pct, "cost": cost}
    class_metrics = class_metrics.drop("class_cost").withColumns(
        {name: lit(value).cast("double") for name, value in overall_metrics.items()}
    )
    run_concurrently(
        spark,
        lambda: sinks.write_table(class_metrics, f"{out_dir}/accuracy"),
        lambda: sinks.write_summary(
            spark, out_dir, total=total, correct=correct, **overall_metrics
        ),
    )
    return class_metrics


def news_clean_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize valid news lines, keeping field names intact and removing stop words and spaces."""
    parsed = lines.parse_named_lines(
        read_table(spark, data_dir, "news_lines", spread=True)
    )
    return _tokenize_articles(parsed, data_dir).select(
        col("doc_id").alias("line_id"),
        "tokens",
        size("tokens").cast("long").alias("n_tokens"),
    )


def news_hashed_kmeans(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lines_path: str | None = None,
    n_buckets: int = N_BUCKETS,
    k: int = 10,
    seed: int = 1,
    dictionary_files: Sequence[str] = (),
    whole_words: bool = False,
    class_pattern: str | None = None,
    normalize: bool = False,
) -> DataFrame:
    """Cluster merged news with hashed TF-IDF and k-means, and evaluate against file name labels.

    Reads the ``news_lines`` table, or text files of named lines at ``lines_path``. Writes
    ``malformed``, ``assignments``, per-class ``accuracy`` and a ``summary`` with the cost, and
    returns each article with its cluster assignment. Accuracy is the percentage of a class's
    articles assigned to its most common cluster.

    The class label is the first character of the file name, or the part matching ``class_pattern``.
    ``normalize`` scales vectors to unit length so long articles do not form their own clusters.
    ``whole_words`` prevents out-of-vocabulary names, Latin-script words and numbers from being
    split into characters.
    """
    out_dir = resolve_output_dir(spark, out_dir, "news_hashed_kmeans")
    if lines_path:
        named_lines = lines.read_numbered_lines(spark, lines_path)
    else:
        named_lines = read_table(spark, data_dir, "news_lines", spread=True)
    counts = _featurize_articles(
        named_lines,
        data_dir,
        out_dir,
        n_buckets,
        class_pattern,
        dictionary_files,
        whole_words,
    )
    assignments = _cluster_articles(counts, n_buckets, k, seed, normalize)
    assignments = sinks.write_table(assignments, f"{out_dir}/assignments")
    scores = _report_accuracy(assignments, k, out_dir).selectExpr(
        "class_name", "accuracy_pct AS class_accuracy_pct", "overall_accuracy_pct"
    )
    articles = assignments.selectExpr(
        "doc_id AS line_id",
        "label AS class_name",
        "n_tokens",
        "cluster_id",
        "sq_distance",
    )
    return lookup_join(articles, scores, ["class_name"]).select(
        *articles.columns, *scores.columns[1:]
    )


def news_files_to_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_root: str | None = None,
    n_buckets: int = N_BUCKETS,
    k: int = 10,
    seed: int = 1,
    dictionary_files: Sequence[str] = (),
    whole_words: bool = False,
    class_pattern: str | None = None,
    normalize: bool = False,
) -> DataFrame:
    """Run the news pipeline end to end, from raw GBK files to the accuracy table.

    The stages write ``merged``, ``counts`` and ``assignments``. A rerun with the same ``out_dir``
    resumes after the last completed stage.
    """
    out_dir = resolve_output_dir(spark, out_dir, "news_files_to_accuracy")
    word_list_paths = [
        table_path(data_dir, name) for name in ("dict_entries", "stop_lines")
    ]
    word_list_paths += dictionary_files
    stages = StageRunner(
        spark,
        out_dir,
        [tree_root or table_path(data_dir, "news_files"), *word_list_paths],
    )

    def merge_files(path: str) -> None:
        files = inputs.news_files(spark, data_dir, tree_root)
        gbk.compact_files(files, path, f"{out_dir}/unreadable")

    def write_counts(path: str) -> None:
        named_lines = lines.read_numbered_lines(spark, merged_path)
        articles = _featurize_articles(
            named_lines,
            data_dir,
            out_dir,
            n_buckets,
            class_pattern,
            dictionary_files,
            whole_words,
        )
        sinks.write_table(articles, path)

    def write_assignments(path: str) -> None:
        sinks.write_table(
            _cluster_articles(
                spark.read.parquet(counts_path), n_buckets, k, seed, normalize
            ),
            path,
        )

    merged_path = stages.run("merged", merge_files)
    counts_path = stages.run(
        "counts",
        write_counts,
        n_buckets=n_buckets,
        class_pattern=class_pattern,
        whole_words=whole_words,
    )
    assignments_path = stages.run(
        "assignments", write_assignments, k=k, seed=seed, normalize=normalize
    )
    return _report_accuracy(spark.read.parquet(assignments_path), k, out_dir)


def language_cluster_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_buckets: int = N_BUCKETS,
    k: int = 10,
    seed: int = 1,
    normalize: bool = False,
) -> DataFrame:
    """Evaluate how well the same clustering groups long, whitespace-delimited documents by language.

    Writes each document's cluster to ``assignments``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "language_cluster_accuracy")
    docs = read_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", col("lang").alias("label"), text.terms("text").alias("tokens")
    )
    assignments = _cluster_articles(
        _count_buckets(docs, n_buckets), n_buckets, k, seed, normalize
    )
    return (
        _summarize_classes(sinks.write_table(assignments, f"{out_dir}/assignments"), k)
        .withColumnsRenamed({"label": "lang", "n_tokens": "n_occurrences"})
        .drop("class_cost")
    )
