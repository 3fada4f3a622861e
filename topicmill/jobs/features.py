"""Jobs that extract, profile and export corpus features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, col, lit, rint, size, struct, zip_with

from topicmill.functions import arrays, text
from topicmill.jobs import inputs
from topicmill.operators import embeddings, hashing, sketches, tfidf
from topicmill.operators.embeddings import Training
from topicmill.operators.hashing import N_BUCKETS
from topicmill.operators.profiles import DECIMALS
from topicmill.plans.joins import lookup_join
from topicmill.plans.ordering import number_rows
from topicmill.plans.workspace import materialize, resolve_output_dir
from topicmill.sources.tables import read_table


def _rename_to_line_no(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("doc_id", "line_no")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct terms and their frequencies, with IDs assigned in code point order."""
    terms = tfidf.vocabulary(inputs.review_counts(spark, data_dir))
    return number_rows(terms, ["term"], "term_id").select(
        "term", "term_id", "df", "n_occurrences"
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term frequencies of each line as a sparse matrix."""
    return _rename_to_line_no(tfidf.term_counts(inputs.review_counts(spark, data_dir)))


def corpus_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and sparsity of the document-term matrix."""
    return tfidf.shape(inputs.review_counts(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed, L2-normalised TF-IDF weight of each term in each line."""
    docs, idf = tfidf.fit(inputs.review_counts(spark, data_dir))
    return _rename_to_line_no(tfidf.weights(docs, idf)).drop("tf")


def tfidf_sparse_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sparse TF-IDF vector per line over the full vocabulary, for use in clustering."""
    terms, vectors = tfidf.fit_vectors(inputs.review_counts(spark, data_dir))
    with_dims = vectors.select(
        "doc_id", lit(terms.count()).cast("long"), "features", "values"
    )
    return with_dims.toDF("line_no", "n_dims", "term_ids", "weights")


def export_weight_matrix(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dense_text: bool = False,
) -> DataFrame:
    """Export ``vocabulary`` and ``weights`` for other tools, and summarise each exported line.

    ``dense_text`` also writes the dense matrix as text, which has lines x terms entries.
    """
    out_dir = resolve_output_dir(spark, out_dir, "export_weight_matrix")
    terms, vectors = tfidf.export(inputs.review_counts(spark, data_dir), out_dir)
    if dense_text:
        tfidf.export_dense(terms, vectors, out_dir)
    sort_keys = zip_with(
        "values",
        "features",
        lambda weight, term_id: struct(
            -rint(weight * 10**DECIMALS), term_id.alias("id")
        ),
    )
    summary = vectors.select(
        col("doc_id").alias("line_no"),
        size("features").cast("long").alias("n_terms"),
        arrays.total(col("values")).alias("weight_sum"),
        array_min(sort_keys)["id"].alias("top_term_id"),
    )
    term_lookup = terms.select(
        col("term_id").alias("top_term_id"), col("term").alias("top_term")
    )
    return lookup_join(summary, term_lookup, ["top_term_id"], "left").select(
        *summary.columns, "top_term"
    )


def hashed_term_counts(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Count each line's terms per hash bucket; feature hashing needs no vocabulary."""
    counts = hashing.bucket_counts(inputs.review_terms(spark, data_dir), n_buckets)
    return _rename_to_line_no(hashing.entries(counts))


def idf_fit(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Compute the document frequency and IDF of every hash bucket."""
    counts = hashing.bucket_counts(inputs.review_terms(spark, data_dir), n_buckets)
    return hashing.fit(counts, n_buckets).withColumnRenamed("n_docs", "n_lines")


def idf_apply(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Compute hashed TF-IDF weights for all lines, with IDF fitted on the labelled lines only."""
    docs = inputs.review_terms(spark, data_dir)
    labelled_docs = docs.join(
        inputs.review_labels(spark, data_dir), "doc_id", "left_semi"
    )
    idf = hashing.fit(hashing.bucket_counts(labelled_docs, n_buckets), n_buckets)
    return _rename_to_line_no(
        hashing.weights(hashing.bucket_counts(docs, n_buckets), idf)
    )


def sentence_hashed_tfidf(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Tokenize documents on whitespace and compute hashed TF-IDF, keeping the language column."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    tokens = docs.select(
        "doc_id", "lang", text.whitespace_tokens("text").alias("tokens")
    )
    counts = materialize(hashing.bucket_counts(tokens, n_buckets))
    idf = hashing.fit(counts, n_buckets)
    return hashing.weights(counts, idf).select(
        "doc_id", "bucket_id", "lang", "tf", "weight"
    )


def hash_width_profile(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (2000, 20_000, 200_000, 2_000_000),
) -> DataFrame:
    """Report hash collisions at each bucket count, to help choose the number of hashed features."""
    return hashing.compute_collision_stats(
        tfidf.vocabulary(inputs.review_counts(spark, data_dir)), widths
    )


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, share: float = 0.002, stop_list: str = "general"
) -> DataFrame:
    """Estimate the most frequent terms with a sketch and flag those already on the stop list."""
    frequent_terms = sketches.find_frequent_tokens(
        inputs.review_terms(spark, data_dir), share
    )
    stop_terms = inputs.stop_terms(spark, data_dir, stop_list).withColumn(
        "on_stop_list", lit(True)
    )
    return frequent_terms.join(stop_terms, "term", "left").fillna(False, "on_stop_list")


def context_windows(
    spark: SparkSession, data_dir: str, window: int = 2, min_count: int = 3
) -> DataFrame:
    """Return each frequent word's left and right context, as used to train paragraph vectors."""
    docs = inputs.review_words(spark, data_dir)
    return _rename_to_line_no(embeddings.context_windows(docs, window, min_count))


def _save_and_reload(
    embedding: embeddings.Embedding, out_dir: str
) -> embeddings.Embedding:
    embedding.save(f"{out_dir}/model")
    return embeddings.Embedding.load(embedding.words.sparkSession, f"{out_dir}/model")


def paragraph_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train a paragraph vector for each line, and save word and document vectors to ``model``."""
    model = embeddings.paragraph_vectors(inputs.review_words(spark, data_dir), training)
    return _rename_to_line_no(
        _save_and_reload(
            model, resolve_output_dir(spark, out_dir, "paragraph_vectors")
        ).docs
    )


def paragraph_vector_inference(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: Training = Training(),
) -> DataFrame:
    """Train and save a ``model`` on unlabelled lines, then infer vectors for the labelled lines."""
    docs = inputs.review_words(spark, data_dir)
    labelled_ids = inputs.review_labels(spark, data_dir).select("doc_id")
    train_docs, holdout_docs = (
        docs.join(labelled_ids, "doc_id", how) for how in ("left_anti", "left_semi")
    )
    trained_model = embeddings.paragraph_vectors(train_docs, training)
    model = _save_and_reload(
        trained_model, resolve_output_dir(spark, out_dir, "paragraph_vector_inference")
    )
    return _rename_to_line_no(model.infer(holdout_docs))


def word_vector_means(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training: Training = Training(merges=3),
) -> DataFrame:
    """Train and save word vectors, and average them per line as a cheaper baseline embedding."""
    model = embeddings.word_means(inputs.review_words(spark, data_dir), training)
    return _rename_to_line_no(
        _save_and_reload(
            model, resolve_output_dir(spark, out_dir, "word_vector_means")
        ).docs
    )
