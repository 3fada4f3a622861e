"""Remove passages that match benchmark items from training texts, using a suffix automaton.

The normalised items are compiled into an automaton and broadcast. Matching is map-side, so the
corpus is read once and not shuffled. A benchmark too large for one automaton is split into shards,
each of which requires one pass.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    md5,
    sort_array,
    struct,
)

from topicmill.llm.chunks import (
    Columns,
    annotate,
    flatten_struct_lists,
    map_chunks,
    is_run_start,
    runs,
    unique_column_name,
)
from topicmill.llm.cutting import REMOVAL_SCHEMA, Ranges, cut, merge_ranges
from topicmill.llm.suffix_automaton import SuffixAutomaton
from topicmill.llm.words import PUNCTUATION_TOKENIZER, TokenizedTexts
from topicmill.plans.joins import broadcast_slices
from topicmill.plans.workspace import broadcast_object, materialize

# An automaton uses about 100 times as much memory as the text it indexes.
SHARD_BYTES = 4 << 20
RANGES_TYPE = "array<struct<start: long, end: long>>"


class ItemMatcher:
    """Suffix automaton matcher for one shard of ``(item_id, text)`` benchmark items."""

    def __init__(self, items: pa.Table, max_words: int, max_coverage: Fraction):
        words = PUNCTUATION_TOKENIZER(items["text"])
        token_ids, self.vocabulary = words.numbered()
        coverage_lengths = -(
            -words.counts * max_coverage.numerator // max_coverage.denominator
        )
        window_sizes = np.minimum(coverage_lengths, max_words)
        sequences = [
            sequence.tolist() for sequence in np.split(token_ids, words.offsets[1:-1])
        ]
        self.automaton = SuffixAutomaton(sequences, window_sizes.tolist())
        self.shortest = window_sizes[window_sizes > 0].min(initial=max_words)
        self.item_ids = items["item_id"].to_pylist()

    def scan(self, words: TokenizedTexts) -> tuple[Ranges, pa.Array]:
        """Return the matched word ranges and the matching item ids for each text."""
        token_ids = words.numbers_in(self.vocabulary)
        # Out-of-vocabulary words reset the automaton, so short runs between them cannot match.
        run_starts, lengths = runs(is_run_start(token_ids > 0, words.owners))
        may_match = (token_ids[run_starts] > 0) & (lengths >= self.shortest)
        match_bounds = []
        items_by_text = [set() for _ in words.counts]
        for offset, length in zip(
            run_starts[may_match].tolist(), lengths[may_match].tolist()
        ):
            for start, end, matched_items in self.automaton.find(
                token_ids[offset : offset + length].tolist()
            ):
                match_bounds += offset + start, offset + end
                items_by_text[words.owners[offset]].update(matched_items)
        ranges = merge_ranges(words, *np.array(match_bounds, np.int64).reshape(-1, 2).T)
        item_ids = [
            [self.item_ids[item] for item in matched_items]
            for matched_items in items_by_text
        ]
        return ranges, pa.array(item_ids, pa.list_(pa.string()))


def _text_key() -> Column:
    return struct(col("doc_id"), md5(col("text").cast("string")).alias("digest"))


def _find_shard_matches(docs: DataFrame, matcher: Broadcast) -> DataFrame:
    """Return ``(key, removed, item_ids)`` for the documents that match one benchmark shard."""

    def scan_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        words = PUNCTUATION_TOKENIZER(chunk["text"])
        ranges, item_ids = matcher.value.scan(words)
        yield cut(chunk["text"], words, *ranges) | {
            "key": chunk["key"],
            "item_ids": item_ids,
        }

    keyed_df = docs.select(_text_key().alias("key"), col("text").cast("string"))
    ddl = f"key {keyed_df.dtypes[0][1]}, removed {RANGES_TYPE}, item_ids array<string>"
    matches_df = materialize(
        map_chunks(keyed_df, scan_chunk, ddl).filter("array_size(removed) > 0")
    )
    matcher.destroy()
    return matches_df


def _with_matches(
    docs: DataFrame, match_dfs: list[DataFrame], output_col: str
) -> DataFrame:
    """Add a struct column with the ``removed`` ranges and ``item_ids`` from all previous shards."""
    if not match_dfs:
        null_struct = lit(None).cast(
            f"struct<removed: {RANGES_TYPE}, item_ids: array<string>>"
        )
        return docs.withColumn(output_col, null_struct)
    join_key = unique_column_name(docs, "_key")
    agg_exprs = (
        flatten(collect_set(field)).alias(field) for field in ("removed", "item_ids")
    )
    matches_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy("key")
        .agg(struct(*agg_exprs))
        .toDF(join_key, output_col)
    )
    return docs.join(matches_df, _text_key() == col(join_key), "left").drop(join_key)


def _remove_matches(chunk: pa.RecordBatch, matcher: Broadcast) -> Columns:
    words = PUNCTUATION_TOKENIZER(chunk["text"])
    (starts, ends), item_ids = matcher.value.scan(words)
    row_indices, prev_starts, prev_ends = flatten_struct_lists(chunk["earlier"])
    starts = np.append(starts, words.at(row_indices, prev_starts))
    ends = np.append(ends, words.at(row_indices, prev_ends))
    return cut(chunk["text"], words, starts, ends) | {"item_ids": item_ids}


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    max_words: int = 10,
    max_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove spans that match benchmark items from ``(doc_id, text)`` documents.

    A span is removed if it is at least ``max_words`` long or covers at least the fraction
    ``max_coverage`` of the words in an ``(item_id, text)`` item. Words are runs of ASCII letters,
    digits and non-ASCII characters; matching is case-insensitive for A to Z only.

    Every input row is returned with the cleaned ``text``, ``n_words``, ``n_removed``, the
    ``removed`` word ranges and the distinct ``item_ids``, sorted as strings. These replace columns
    of the same name; others pass through. Each row is processed independently and in full, so null
    or duplicate ids are allowed. Null and empty texts have no words. An item with no words never
    matches; one with a null id matches but is not listed. An empty benchmark removes nothing.
    """
    if max_words < 1 or not 0 < max_coverage <= 1:
        raise ValueError("a span has at least one word and the coverage lies in (0, 1]")
    coverage = Fraction(max_coverage).limit_denominator()
    items_df = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    )

    def broadcast_matcher(shard: pa.Table) -> Broadcast:
        return broadcast_object(
            docs.sparkSession, ItemMatcher(shard, max_words, coverage)
        )

    shards = broadcast_slices(items_df.distinct(), "item_id", "text", limit=shard_bytes)
    shard, match_dfs = next(shards, None) or items_df.limit(0).toArrow(), []
    for next_shard in shards:
        match_dfs.append(_find_shard_matches(docs, broadcast_matcher(shard)))
        shard = next_shard

    prev_matches_col = unique_column_name(docs, "_earlier")
    cleaned_df = annotate(
        _with_matches(docs, match_dfs, prev_matches_col),
        partial(_remove_matches, matcher=broadcast_matcher(shard)),
        f"{REMOVAL_SCHEMA}, item_ids array<string>",
        earlier=col(prev_matches_col)["removed"],
    )
    all_ids = array_union(
        "item_ids", coalesce(col(prev_matches_col)["item_ids"], array())
    )
    return cleaned_df.withColumn("item_ids", sort_array(array_compact(all_ids))).drop(
        prev_matches_col
    )
