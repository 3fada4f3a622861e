"""Part-of-speech and entity tagging for the ``tokens`` of tokenized documents.

The contextual tagger estimates feature weights and tag transition scores from counts. It then
uses Viterbi decoding to find the highest-scoring tag sequence for each document.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    get,
    inline_outer,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    log1p,
    posexplode,
    posexplode_outer,
    regexp_like,
    size,
    sort_array,
    struct,
    when,
)

from topicmill.functions import arrays, text
from topicmill.kernels.arrow import build_list_array, lengths_to_offsets, to_numpy
from topicmill.kernels.viterbi import decode_labels
from topicmill.plans.joins import lookup_join, prepare_lookup
from topicmill.plans.products import band_sums
from topicmill.plans.workspace import materialize, materialize_with_metrics, task_count

# Tags that Chinese lexicons commonly use for named entities, numerals and punctuation.
ENTITY_TYPES = {"nr": "person", "ns": "place", "nt": "organisation"}
NUMERAL_TAG, SIGN_TAG = "m", "w"
TOKEN_KEYS = ["doc_id", "token_pos"]
# Columns passed through decoding to avoid joining the result back to the tokens.
DETAIL_COLUMNS = ["token", "word_tag", "in_lexicon", "rule", "fixed"]
EXAMPLE_COLUMNS = [
    *TOKEN_KEYS,
    "token",
    "tag",
    "sign",
    "word_tag",
    "in_lexicon",
    "freq",
    "by_hand",
]
# Two adjacent tokens, their tags where known, and the bigram count.
BIGRAM_COLUMNS = ["token", "word_after", "tag", "next_tag", "n"]
TOKENS_PER_TASK = 500_000
# Feature expression -> smoothing strength (the observation count that weighs as much as the prior).
FEATURES = {
    "word_before": 10,
    "word_after": 10,
    "left(token, 1)": 50,
    "right(token, 1)": 50,
    "string(length(token))": 20,
    "string(floor(ln(freq)))": 20,
}
# Only gold labels can show how reliable the lexicon is and which words take multiple tags.
LEXICON_TAG_EXPR = "if(in_lexicon, coalesce(word_tag, ''), '?')"
GOLD_FEATURES = {LEXICON_TAG_EXPR: 5, "token": 3}


def tag_from_lexicon(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per token: ``doc_id, token_pos, token, in_lexicon, word_tag, freq``."""
    tokens = docs.select("doc_id", posexplode("tokens").alias("token_pos", "term"))
    return lookup_join(tokens, lexicon, ["term"], "left").selectExpr(
        "doc_id",
        "token_pos",
        "term AS token",
        "freq is not null in_lexicon",
        "word_tag",
        "freq",
    )


def _map_values(key: Column, mapping: Mapping[str, str]) -> Column:
    result = lit(None).cast("string")
    for source, target in mapping.items():
        result = when(key == source, target).otherwise(result)
    return result


def _is_word(token: Column | str) -> Column:
    return regexp_like(token, lit(r"[\p{L}\p{N}]"))


def _stored(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized documents and a copy partitioned by ID to avoid shuffling tokens."""
    docs, n_tokens = materialize_with_metrics(
        docs.select("doc_id", "tokens"), F.sum(size("tokens"))
    )
    n_tasks = task_count(docs.sparkSession, n_tokens or 0, TOKENS_PER_TASK)
    return docs, docs.repartition(n_tasks, "doc_id")


def _add_context(
    partitioned_docs: DataFrame, lexicon: DataFrame, cues: Mapping[str, str]
) -> DataFrame:
    """Apply ``tag_from_lexicon``, drop whitespace, and add adjacent tokens and rule-based tags."""
    doc_window = Window.partitionBy("doc_id").orderBy("token_pos")
    is_word = _is_word("token")
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_word = last(when(is_word, col("token")), ignorenulls=True).over(
        preceding_window
    )
    is_numeral = col("word_tag").isNull() & col("token").rlike(r"^\p{N}+\z")
    return (
        tag_from_lexicon(partitioned_docs, lexicon)
        .filter(text.strip("token") != "")
        .withColumns(
            {
                "word_before": lag("token").over(doc_window),
                "word_after": lead("token").over(doc_window),
                "sign": when(~is_word, SIGN_TAG),
                "cue": _map_values(prev_word, cues),
                "numeral": when(is_numeral, NUMERAL_TAG),
            }
        )
    )


def _lexicon_examples(
    docs: DataFrame, lexicon: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct tokens and bigrams of the corpus as lexicon-labeled training examples.

    Lexicon tags do not depend on context, so tokens are aggregated before they are tagged.
    """
    words = docs.select(
        F.filter("tokens", lambda token: text.strip(token) != "").alias("words")
    )
    bigrams = materialize(
        words.select("words", posexplode_outer("words").alias("place", "token"))
        .filter("token is not null")
        .groupBy("token", get("words", col("place") + 1).alias("word_after"))
        .agg(count("*").alias("n"))
    )
    corpus_terms = bigrams.groupBy(col("token").alias("term")).agg(
        count("*").alias("n_pairs")
    )
    tagged_terms = prepare_lookup(
        lookup_join(
            corpus_terms, lexicon.select("term", "freq", "word_tag"), ["term"], "left"
        )
        .withColumnRenamed("term", "token")
        .withColumn("sign", when(~_is_word("token"), SIGN_TAG))
        .withColumn("tag", coalesce("sign", "word_tag"))
        .filter("tag is not null")
    )
    for word_col, tag_col in (("token", "tag"), ("word_after", "next_tag")):
        tags = tagged_terms.select("token", "tag", "n_pairs").toDF(
            word_col, tag_col, "n_pairs"
        )
        bigrams = lookup_join(bigrams, tags, [word_col], "left", uses="n_pairs").drop(
            "n_pairs"
        )
    flags = {"in_lexicon": isnotnull("freq"), "by_hand": lit(False)}
    examples = tagged_terms.withColumns(flags | dict.fromkeys(TOKEN_KEYS, lit(None)))
    return examples.select(EXAMPLE_COLUMNS), bigrams.select(BIGRAM_COLUMNS)


def _gold_examples(
    tokens: DataFrame, gold_tags: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return token and bigram examples labeled from ``gold_tags``, one row per occurrence."""
    next_tag = lead("tag").over(Window.partitionBy("doc_id").orderBy("token_pos"))
    labeled = materialize(
        tokens.join(gold_tags, TOKEN_KEYS)
        .withColumn("tag", coalesce("sign", "tag"))
        .withColumns({"next_tag": next_tag, "by_hand": lit(True), "n": lit(1)})
        .select(*dict.fromkeys([*EXAMPLE_COLUMNS, *BIGRAM_COLUMNS]))
    )
    return labeled.filter("tag is not null").select(EXAMPLE_COLUMNS), labeled.select(
        BIGRAM_COLUMNS
    )


def _neighbor_counts(bigrams: DataFrame, may_repeat: bool = True) -> DataFrame:
    """Count distinct words per ``term`` and ``tag`` for the previous- and next-word features."""
    exprs = ["token", "word_after", "posexplode(array(next_tag, tag)) AS (kind, tag)"]
    if may_repeat:
        exploded = (
            bigrams.repartition("token", "word_after")
            .selectExpr(*exprs)
            .dropna()
            .distinct()
        )
    else:
        exploded = bigrams.selectExpr(*exprs).dropna()
    term = expr("concat(kind, ':', if(kind = 0, token, word_after)) AS term")
    words = exploded.filter(_is_word(expr("if(kind = 0, word_after, token)")))
    return words.groupBy("kind", term, "tag").agg(count("*").alias("n"))


def _feature_terms_sql(features: Mapping[str, int]) -> str:
    """Build SQL for a token's array of ``kind:value`` features, with null for missing values."""
    values = ", ".join(
        f"concat('{kind}:', {feature})" for kind, feature in enumerate(features)
    )
    return f"array({values})"


def _extract_features(
    tokens: DataFrame, features: Mapping[str, int], *columns: str
) -> DataFrame:
    """Return one row per token and non-null feature, with ``term`` formatted as ``kind:value``."""
    exploded = tokens.selectExpr(
        *columns, f"posexplode({_feature_terms_sql(features)}) AS (kind, term)"
    )
    return exploded.filter("term is not null")


def _fit_feature_weights(
    examples: DataFrame, neighbors: DataFrame, features: Mapping[str, int]
) -> DataFrame:
    """Estimate each feature's contribution to the log odds of each ``tag``, as ``value``.

    Features are counted once per distinct word, because out-of-vocabulary words resemble rare
    words more than frequent ones. Smoothing towards the tag's prior for that feature kind gives
    unseen feature-tag pairs zero weight, so the model stays sparse. The word identity feature is
    counted once per occurrence and smoothed towards words with the same lexicon tag.
    """
    is_word_identity = col("kind") == len(FEATURES) + 1
    dedup_key = when(is_word_identity, concat_ws(" ", *TOKEN_KEYS)).otherwise(
        col("token")
    )
    prior_group = struct(
        "kind", when(is_word_identity, col("listed_as")).alias("listed_as")
    )
    columns = [
        *TOKEN_KEYS,
        "token",
        "tag",
        "by_hand",
        f"{LEXICON_TAG_EXPR} AS listed_as",
    ]
    without_context = examples.withColumns(
        dict.fromkeys(["word_before", "word_after"], lit(None))
    )
    neighbors = neighbors.withColumn("listed_as", lit(None).cast("string"))
    counts = materialize(
        _extract_features(without_context.filter("sign is null"), features, *columns)
        .filter(col("by_hand") | (col("kind") < len(FEATURES)))
        .groupBy(prior_group.alias("peers"), "term", "tag")
        .agg(count_distinct(dedup_key).alias("n"))
        .union(neighbors.select(prior_group, "term", "tag", "n"))
    )
    priors = counts.groupBy("peers", "tag").agg(
        expr("sum(n) / sum(sum(n)) OVER (PARTITION BY peers) AS share")
    )
    smoothing = arrays.array_literal(list(features.values()), "double")[
        col("peers.kind")
    ]
    weight = log1p(col("n") / (smoothing * col("share"))).alias("value")
    return counts.join(priors, ["peers", "tag"]).select("term", "tag", weight)


def _fit_sequence_model(
    examples: DataFrame, bigrams: DataFrame, rule_tags: set[str]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the tags, their log distinct-word counts, and the transition scores (PMI).

    Only one value per tag or tag pair is collected to the driver, regardless of corpus size.
    """
    word = when(col("sign").isNull(), col("token"))
    word_counts = dict(examples.groupBy("tag").agg(count_distinct(word)).collect())
    tags = sorted({*rule_tags, *word_counts})
    n_words = np.array([word_counts.get(tag, 0) for tag in tags])
    n_pairs = np.ones((len(tags),) * 2)
    for tag, next_tag, n in (
        bigrams.groupBy("tag", "next_tag").sum("n").dropna().collect()
    ):
        n_pairs[tags.index(tag), tags.index(next_tag)] += n
    expected_counts = np.outer(n_pairs.sum(axis=1), n_pairs.sum(axis=0)) / n_pairs.sum()
    return tags, np.log(n_words + 1e-30), np.log(n_pairs / expected_counts)


def _decode(
    tokens: DataFrame,
    weights: DataFrame,
    features: Mapping[str, int],
    sequence_model: tuple,
) -> DataFrame:
    """Predict each token's tag as ``guess`` by Viterbi decoding, constrained by the ``fixed`` tags.

    The prediction is null if the training examples support no tag. Tokens are scored and decoded
    within their document's partition and retain their ``DETAIL_COLUMNS``.
    """
    tags, priors, transitions = sequence_model
    tag_names = array(*map(lit, tags))
    observed_tags = arrays.array_literal(
        [tag if prior >= 0 else None for tag, prior in zip(tags, priors)], "string"
    )

    @arrow_udf("array<long>")
    def viterbi_decode(
        positions: pa.Array,
        first_labels: pa.Array,
        fixed_labels: pa.Array,
        bands: pa.Array,
    ) -> pa.Array:
        n_rows = to_numpy(positions.value_lengths())
        token_pos, first, fixed = (
            to_numpy(c.flatten()) for c in (positions, first_labels, fixed_labels)
        )
        sums = to_numpy(bands.flatten())
        doc_idx = np.repeat(np.arange(len(positions)), n_rows)
        is_token_start = (np.diff(token_pos, prepend=-1) != 0) | (
            np.diff(doc_idx, prepend=-1) != 0
        )
        token_idx = np.cumsum(is_token_start) - 1
        labels = first[:, None] + np.arange(sums.shape[1])
        is_candidate = np.where(
            fixed[:, None] < 0, labels < len(tags), labels == fixed[:, None]
        )
        candidates = token_idx[np.nonzero(is_candidate)[0]], labels[is_candidate]
        scores = np.full((is_token_start.sum(), len(tags)), -np.inf)
        # Round so that floating-point summation order cannot affect tie-breaking.
        scores[candidates] = sums[is_candidate].round(9) + priors[candidates[1]]
        lengths = np.bincount(doc_idx[is_token_start], minlength=len(positions))
        return build_list_array(
            lengths_to_offsets(n_rows),
            decode_labels(scores, lengths, transitions)[token_idx],
        )

    def encode_tag(tag_col: str) -> Column:
        return (array_position(tag_names, col(tag_col)) - 1).alias("label_no")

    model = weights.select("term", encode_tag("tag"), "value")
    keys = [*TOKEN_KEYS, *DETAIL_COLUMNS]
    features_sql = f"if(fixed is null, {_feature_terms_sql(features)}, null)"
    feature_rows = tokens.selectExpr(
        *keys, f"posexplode_outer({features_sql}) AS (kind, term)"
    )
    n_copies_sql = "int(count_if(coalesce(kind, 0) = 0))"
    fields = ["token_pos", "first_label", "fixed_label", "sums"]
    decoded = arrays_zip(
        "words", viterbi_decode(*(col("words")[name] for name in fields))
    )
    return (
        band_sums(
            feature_rows,
            model,
            len(tags),
            lambda value: value,
            keys,
            n_copies=n_copies_sql,
        )
        .withColumn("fixed_label", coalesce(encode_tag("fixed"), lit(-1)))
        .groupBy("doc_id")
        .agg(
            sort_array(
                collect_list(struct(*fields, *DETAIL_COLUMNS, "n_copies"))
            ).alias("words")
        )
        .select("doc_id", inline_outer(decoded).alias("word", "label_no"))
        .filter("word.first_label = 0")
        .select("doc_id", "word.*", observed_tags[expr("int(label_no)")].alias("guess"))
        .withColumn("copy", explode(array_repeat(lit(0), "n_copies")))
        .select(*keys, "guess")
    )


def tag_in_context(
    docs: DataFrame,
    lexicon: DataFrame,
    cues: Mapping[str, str],
    gold_docs: DataFrame | None = None,
) -> DataFrame:
    """Tag every word, including out-of-vocabulary words; drop punctuation, symbols and whitespace.

    The model is trained on the lexicon words found in ``docs`` and on the optional ``gold_docs``,
    hand-labeled rows of ``(doc_id, tokens, tags)``. Context can override the lexicon only when
    gold labels are provided, e.g. for a word used as both a noun and a verb.

    ``tag_source`` records where each tag came from: a ``cue`` (a word that determines the next
    word's tag), the ``numeral`` rule, the ``lexicon``, or the ``context``.
    """
    lexicon = prepare_lookup(lexicon)
    rule_tag = coalesce("sign", "cue", "numeral")
    docs, partitioned_docs = _stored(docs)
    tokens = _add_context(partitioned_docs, lexicon, cues)
    features = FEATURES
    fixed_tag = coalesce(rule_tag, "word_tag")
    examples, bigrams = _lexicon_examples(docs, lexicon)
    if gold_docs is not None:
        gold_tags = gold_docs.select(
            "doc_id", posexplode("tags").alias("token_pos", "tag")
        )
        gold_examples = _gold_examples(
            _add_context(_stored(gold_docs)[1], lexicon, cues), gold_tags
        )
        examples, bigrams = map(DataFrame.union, (examples, bigrams), gold_examples)
        if not gold_tags.dropna().isEmpty():
            features = FEATURES | GOLD_FEATURES
            fixed_tag = rule_tag
    sequence_model = _fit_sequence_model(
        examples, bigrams, {SIGN_TAG, NUMERAL_TAG, *cues.values()}
    )
    weights = _fit_feature_weights(
        examples, _neighbor_counts(bigrams, gold_docs is not None), features
    )
    rule = coalesce(
        *(when(isnotnull(name), name) for name in ("sign", "cue", "numeral"))
    )
    tokens = tokens.filter("doc_id is not null").withColumns(
        {"fixed": fixed_tag, "rule": rule}
    )
    source = (
        when(col("rule").isNotNull(), col("rule"))
        .when(col("guess") == col("word_tag"), "lexicon")
        .when(col("guess").isNotNull(), "context")
    )
    return (
        _decode(tokens, weights, features, sequence_model)
        .filter("rule is distinct from 'sign'")
        .withColumn("guess", coalesce("fixed", "guess"))
        .select(
            *TOKEN_KEYS,
            "token",
            col("guess").alias("word_tag"),
            source.alias("tag_source"),
            _map_values(col("guess"), ENTITY_TYPES).alias("entity_type"),
            "in_lexicon",
        )
    )
