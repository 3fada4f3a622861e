"""Evaluate word segmentation and tagging against gold-standard annotations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length, lit, posexplode

from topicmill.plans.joins import lookup_join
from topicmill.plans.workspace import materialize_with_metrics


def _token_offsets(docs: DataFrame) -> DataFrame:
    """Explode tokens into ``(doc_id, term, end)`` rows, where ``end`` is the end character offset."""
    tokens = docs.repartition("doc_id").select(
        "doc_id", posexplode("tokens").alias("at", "term")
    )
    end_offset = F.sum(length("term")).over(Window.partitionBy("doc_id").orderBy("at"))
    return tokens.select("doc_id", "term", end_offset.alias("end"))


def evaluate_segmentations(
    gold: DataFrame, segmentations: Mapping[str, DataFrame], lexicon: DataFrame
) -> DataFrame:
    """Return one row of counts, precision, recall and F1 for each named segmentation.

    ``gold`` and each segmentation contain ``(doc_id, tokens)`` for the same documents. A token is
    correct if its start and end offsets match a gold word. ``n_unlisted`` counts multi-character
    gold words missing from the lexicon. Scores are null for empty input.
    """
    gold_words, n_texts, n_words, n_oov = materialize_with_metrics(
        lookup_join(
            _token_offsets(gold), lexicon.select("term", "freq"), ["term"], "left"
        ),
        count_if(col("end") == length("term")),
        count("*"),
        count_if(col("freq").isNull() & (length("term") > 1)),
    )
    gold_words = gold_words.withColumn("is_word", lit(True))

    def count_matches(method_name: str) -> DataFrame:
        joined = _token_offsets(segmentations[method_name]).join(
            gold_words, ["doc_id", "term", "end"], "left"
        )
        return joined.agg(
            lit(method_name).alias("method_name"),
            lit(n_texts).cast("long").alias("n_texts"),
            lit(n_words).cast("long").alias("n_words"),
            count("*").alias("n_tokens"),
            count("is_word").alias("n_correct"),
            lit(n_oov).cast("long").alias("n_unlisted"),
        )

    return reduce(DataFrame.union, map(count_matches, segmentations)).selectExpr(
        "*",
        "try_divide(n_correct, n_tokens) AS word_precision",
        "try_divide(n_correct, n_words) AS word_recall",
        "try_divide(2 * n_correct, n_tokens + n_words) AS f1",
    )


def evaluate_tags(gold: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return counts, precision and recall, grouped by ``word_tag`` and ``in_lexicon``.

    ``gold`` contains ``(doc_id, tokens, tags)``, and ``predictions`` has one row per gold token.
    """
    gold_tags = gold.select(
        "doc_id", posexplode("tags").alias("token_pos", "hand_tag")
    ).dropna()
    unpivot_expr = "stack(2, hand_tag, true, word_tag, false) AS (word_tag, by_hand)"
    return (
        predictions.join(gold_tags, ["doc_id", "token_pos"])
        .selectExpr("in_lexicon", "hand_tag <=> word_tag AS is_right", unpivot_expr)
        .groupBy("word_tag", "in_lexicon")
        .agg(
            expr("count_if(by_hand) AS n_words"),
            expr("count_if(not by_hand) AS n_tagged"),
            expr("count_if(by_hand and is_right) AS n_correct"),
        )
        .selectExpr(
            "*",
            "try_divide(n_correct, n_tagged) AS tag_precision",
            "try_divide(n_correct, n_words) AS tag_recall",
        )
    )
