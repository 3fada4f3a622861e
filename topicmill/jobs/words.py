"""Tokenization, word segmentation and tagging jobs."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    length,
    pmod,
    sort_array,
)

from topicmill.functions import text
from topicmill.jobs import inputs
from topicmill.operators import cut_scores, new_words, segmentation, stopwords, tagging
from topicmill.plans.joins import lookup_join, prepare_lookup
from topicmill.plans.workspace import materialize, resolve_output_dir, run_concurrently
from topicmill.sources import lines, sinks
from topicmill.sources.tables import read_table

# In a news article, the token after the "author" field name is a person's name.
NEWS_CUES = {"作  者": "nr"}


def _select_tokens_with_count(
    docs: DataFrame, key: str, tokens: str = "tokens", size: str = "n_tokens"
) -> DataFrame:
    return docs.select("doc_id", "tokens", F.size("tokens").cast("long")).toDF(
        key, tokens, size
    )


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each document and split it on every individual whitespace character."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    return _select_tokens_with_count(
        docs.withColumn("tokens", text.whitespace_tokens("text")), "doc_id"
    )


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract TF-IDF terms (lowercase, at least two characters) from each tokenized line."""
    return _select_tokens_with_count(
        inputs.review_terms(spark, data_dir), "line_no", "terms", "n_occurrences"
    )


def remove_stopwords(
    spark: SparkSession, data_dir: str, stop_list: str = "general"
) -> DataFrame:
    """Remove stop words from each tokenized line, preserving order and duplicates."""
    docs = inputs.review_words(spark, data_dir).withColumn(
        "n_words", F.size("words").cast("long")
    )
    filtered = stopwords.remove(
        docs, inputs.stop_list(spark, data_dir, stop_list), "words"
    )
    n_removed = col("n_words") - F.size("words")
    return filtered.select("doc_id", "words", n_removed).toDF(
        "line_no", "kept", "n_removed"
    )


def segment_best_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each note into its most probable sequence of dictionary words."""
    notes = inputs.notes(spark, data_dir)
    lexicon = inputs.merged_lexicon(spark, data_dir)
    return _select_tokens_with_count(segmentation.best_path(notes, lexicon), "note_id")


def segment_longest_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each note by forward maximum matching against the dictionary."""
    notes = inputs.notes(spark, data_dir)
    lexicon = inputs.merged_lexicon(spark, data_dir)
    return _select_tokens_with_count(
        segmentation.longest_match(notes, lexicon), "note_id"
    )


def segment_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each note, keeping out-of-vocabulary names, Latin-script words and numbers intact.

    ``new_words`` lists the note's tokens that were learned from the corpus of notes.
    """
    notes = inputs.notes(spark, data_dir)
    lexicon = inputs.merged_lexicon(spark, data_dir)
    segmented, learned_terms = new_words.segment(notes, lexicon)
    segmented = materialize(_select_tokens_with_count(segmented, "note_id"))
    note_terms = segmented.select(
        "note_id", explode(array_distinct("tokens")).alias("term")
    )
    matches = (
        lookup_join(note_terms, learned_terms, ["term"])
        .groupBy("note_id")
        .agg(expr("collect_list(term) new"))
    )
    sorted_terms = sort_array(coalesce("new", array().cast("array<string>")))
    return segmented.join(matches, "note_id", "left").select(
        *segmented.columns, sorted_terms.alias("new_words")
    )


def suggest_dictionary_words(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_notes: int = 2
) -> DataFrame:
    """Return out-of-vocabulary words from the notes, with their note and occurrence counts.

    Also writes them to ``dictionary`` in user dictionary format, so they can be reviewed and
    then passed to other jobs through ``dictionary_files``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "suggest_dictionary_words")
    notes = inputs.notes(spark, data_dir)
    lexicon = inputs.merged_lexicon(spark, data_dir)
    segmented, learned_terms = new_words.segment(notes, lexicon)
    suggestions = materialize(
        lookup_join(
            segmented.select("doc_id", explode("tokens").alias("term")),
            learned_terms,
            ["term"],
        )
        .groupBy("term", "freq")
        .agg(
            count_distinct("doc_id").alias("n_notes"), count("*").alias("n_occurrences")
        )
        .filter(col("n_notes") >= min_notes)
    )
    entry = concat_ws(" ", "term", "freq")
    sinks.write_lines(
        suggestions.orderBy(desc("n_notes"), "term"), entry, f"{out_dir}/dictionary"
    )
    return suggestions


def index_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index of all dictionary words in the notes, including overlapping matches."""
    notes = inputs.notes(spark, data_dir)
    lexicon = inputs.merged_lexicon(spark, data_dir)
    return segmentation.find_terms(notes, lexicon.select("term")).select(
        col("doc_id").alias("note_id"),
        "start_pos",
        (col("start_pos") + length("term")).alias("end_pos"),
        "term",
    )


def tag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token in the notes with its part of speech or entity type from the dictionary."""
    lexicon = prepare_lookup(inputs.merged_lexicon(spark, data_dir))
    segmented = segmentation.best_path(inputs.notes(spark, data_dir), lexicon)
    tagged = tagging.tag_from_lexicon(segmented, lexicon)
    return tagged.drop("freq").withColumnRenamed("doc_id", "note_id")


def tag_entities_in_context(
    spark: SparkSession, data_dir: str, cues: Mapping[str, str] = NEWS_CUES
) -> DataFrame:
    """Tag news tokens with parts of speech and entity types (person, location, organization).

    Out-of-vocabulary names are first merged into single tokens, then tagged from context.
    """
    parsed = lines.parse_named_lines(
        read_table(spark, data_dir, "news_lines", spread=True)
    )
    articles = parsed.filter("is_valid").select(col("line_id").alias("doc_id"), "body")
    lexicon = prepare_lookup(inputs.merged_lexicon(spark, data_dir))
    segmented, _ = new_words.segment(articles, lexicon)
    return tagging.tag_in_context(segmented, lexicon, cues).withColumnRenamed(
        "doc_id", "line_id"
    )


def segmenter_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both dictionary segmenters on gold-standard news and count out-of-vocabulary words.

    Only items whose gold tokens concatenate to exactly the original text are included.
    """
    gold = materialize(inputs.gold_segmented_texts(spark, data_dir).drop("tags"))
    lexicon = prepare_lookup(inputs.merged_lexicon(spark, data_dir))
    texts = gold.drop("tokens")
    segmentations = {
        "segment_best_path": segmentation.best_path(texts, lexicon),
        "segment_longest_match": segmentation.longest_match(texts, lexicon),
    }
    return cut_scores.evaluate_segmentations(gold, segmentations, lexicon)


def tag_wire_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each token in the newswire texts with its part of speech in context.

    The tagger is trained on gold-standard annotations, so it can also disambiguate words that
    have only one tag in the dictionary.
    """
    lexicon = prepare_lookup(inputs.merged_lexicon(spark, data_dir))
    segmented, _ = new_words.segment(inputs.wire_texts(spark, data_dir), lexicon)
    gold = materialize(inputs.gold_segmented_texts(spark, data_dir))
    return tagging.tag_in_context(segmented, lexicon, {}, gold).withColumnRenamed(
        "doc_id", "text_id"
    )


def tagger_accuracy(spark: SparkSession, data_dir: str, n_folds: int = 2) -> DataFrame:
    """Cross-validate the tagger on gold-standard data and return precision and recall per tag.

    Each item is tagged by a model that has seen gold tags from the other folds only.
    """
    lexicon = prepare_lookup(inputs.merged_lexicon(spark, data_dir))
    gold = materialize(inputs.gold_segmented_texts(spark, data_dir))
    unlabelled = inputs.wire_texts(spark, data_dir).join(gold, "doc_id", "left_anti")
    segmented = segmentation.best_path(unlabelled, lexicon, keep_spelled=True).select(
        "doc_id", "tokens"
    )
    docs = materialize(segmented.union(gold.select("doc_id", "tokens")))

    def tag_fold(fold: int) -> DataFrame:
        is_held_out = pmod(F.hash("doc_id"), n_folds) == fold
        return tagging.tag_in_context(
            docs, lexicon, {}, gold.filter(~is_held_out)
        ).filter(is_held_out)

    fold_predictions = run_concurrently(
        spark, *(partial(tag_fold, fold) for fold in range(n_folds))
    )
    return cut_scores.evaluate_tags(gold, reduce(DataFrame.union, fold_predictions))
