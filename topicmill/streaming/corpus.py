"""Incrementally update corpora and their statistics from document streams.

Each function processes all available input, writes to ``out_dir`` and returns the stored result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from topicmill.functions import text
from topicmill.functions.numbers import utc_date
from topicmill.operators import segmentation, tfidf
from topicmill.plans.joins import lookup_join, prepare_lookup
from topicmill.plans.workspace import materialize
from topicmill.sources import gbk
from topicmill.streaming.batches import (
    BatchTable,
    repartition_batch,
    run_available_now,
    for_each_batch,
    latest_by_key,
    deduplicate_stream,
    sum_by_key,
)


def append_articles(files_df: DataFrame, out_dir: str) -> DataFrame:
    """Append each GBK file to ``corpus`` once, with unreadable files in a separate partition."""
    status = when(col("file_bytes").isNull(), "unreadable").otherwise("readable")
    articles_df = gbk.with_article_columns(files_df).select(
        "file_path", "modified_at", "file_name", "body", status.alias("status")
    )
    path = f"{out_dir}/corpus"
    writer = (
        articles_df.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", path)
    )
    run_available_now(files_df.sparkSession, writer, out_dir)
    corpus_df = files_df.sparkSession.read.schema(articles_df.schema).parquet(path)
    return corpus_df.filter(col("status") == "readable").drop("status")


def upsert_pages(
    notes_df: DataFrame, lexicon_df: DataFrame, stop_words_df: DataFrame, out_dir: str
) -> DataFrame:
    """Tokenize the latest note for each page and upsert it into ``pages``."""
    get_latest_per_page = latest_by_key(["page_id"], ["fetched_at", "note_id"])
    schema = "page_id long, note_id long, site string, fetched_at timestamp, token_line string"
    pages_table = BatchTable(
        notes_df.sparkSession, f"{out_dir}/pages", schema, get_latest_per_page
    )
    lexicon_df = prepare_lookup(lexicon_df)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        docs_df = get_latest_per_page(batch_df).withColumnRenamed("note_id", "doc_id")
        tokenized_df = segmentation.extract_content_words(
            repartition_batch(docs_df, "page_id"), lexicon_df, stop_words_df
        )
        token_line = text.token_line("tokens").alias("token_line")
        pages_table.write(
            batch_id,
            tokenized_df.select(
                "page_id",
                col("doc_id").alias("note_id"),
                "site",
                "fetched_at",
                token_line,
            ),
        )

    for_each_batch(notes_df, out_dir, upsert_batch)
    return pages_table.read()


def count_document_frequency(
    lines_df: DataFrame, text_col: str, out_dir: str
) -> DataFrame:
    """Incrementally compute ``term, df, n_lines, idf`` from per-batch deltas in ``counts``.

    The line count is stored under a null term, so it is written atomically with the term counts.
    """
    schema = "term string, df long"
    counts_table = BatchTable(
        lines_df.sparkSession, f"{out_dir}/counts", schema, sum_by_key("term")
    )
    terms = concat(
        array_distinct(text.terms(text_col)), array(lit(None).cast("string"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        terms_df = batch_df.select(explode(terms).alias("term"))
        counts_table.write(
            batch_id, terms_df.groupBy("term").agg(count("*").alias("df"))
        )

    for_each_batch(lines_df, out_dir, process_batch)
    n_lines = counts_table.changes().filter("term is null").agg(F.sum("df")).scalar()
    counts_df = (
        counts_table.read().filter("term is not null").withColumn("n_lines", n_lines)
    )
    return counts_df.withColumn("idf", tfidf.idf(col("n_lines"), col("df")))


def count_daily_mentions(
    notes_df: DataFrame, lexicon_df: DataFrame, dict_names: Sequence[str], out_dir: str
) -> DataFrame:
    """Update ``mentions`` with mention and matching-note counts per UTC day, site and dictionary.

    Late-arriving notes count toward their fetch date, and duplicate notes are ignored.
    """
    keys = ["fetch_date", "site", "dict_name"]
    schema = (
        "fetch_date date, site string, dict_name string, n_mentions long, n_notes long"
    )
    mentions_table = BatchTable(
        notes_df.sparkSession, f"{out_dir}/mentions", schema, sum_by_key(*keys)
    )
    lexicon_df = prepare_lookup(lexicon_df)
    tracked_terms_df = prepare_lookup(
        lexicon_df.filter(col("dict_name").isin(*dict_names)).select(
            "term", "dict_name"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tokenized_df = segmentation.best_path(materialize(batch_df), lexicon_df)
        tokens_df = tokenized_df.select(
            "doc_id", "fetch_date", "site", explode("tokens").alias("term")
        )
        note_mentions_df = (
            lookup_join(tokens_df, tracked_terms_df, ["term"])
            .groupBy("doc_id", *keys)
            .count()
        )
        agg_exprs = F.sum("count").alias("n_mentions"), count("*").alias("n_notes")
        mentions_table.write(batch_id, note_mentions_df.groupBy(*keys).agg(*agg_exprs))

    docs_df = notes_df.filter("fetched_at is not null").select(
        col("note_id").alias("doc_id"),
        utc_date("fetched_at").alias("fetch_date"),
        "site",
        "body",
    )
    for_each_batch(deduplicate_stream(docs_df, "doc_id"), out_dir, process_batch)
    return mentions_table.read()
