"""Exact substring deduplication using a sparse suffix array.

For each window of ``min_words`` words, only the suffix at its minimiser is indexed: the position
whose leading n-gram (``head``) has the smallest hash. Identical windows select the same position,
so no duplicate is missed even though only about one suffix in eighteen is indexed.

Suffixes are bucketed by head and sorted twice within each bucket, by the following words and by
the preceding words. Comparing adjacent rows in the two sort orders gives the length of each match
to the right and to the left.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from topicmill.kernels.arrow import spans, slice_by_load, to_numpy
from topicmill.llm.chunks import (
    Columns,
    select_valid_texts,
    flatten_struct_lists,
    map_chunks,
    is_run_start,
    runs,
)
from topicmill.llm.cutting import SPANS_SCHEMA, Ranges, merge_ranges, remove_spans
from topicmill.llm.exchange import (
    BLOCKS_SCHEMA,
    EarlierDocFinder,
    Records,
    plan_buckets,
    padded,
)
from topicmill.llm.words import WHITESPACE_TOKENIZER, TokenizedTexts, mix
from topicmill.plans.blocks import arrow_schema
from topicmill.plans.joins import join_totals
from topicmill.plans.workspace import materialize, materialize_with_metrics

# A suffix's context is the word range [`start`, `end`) covered by the windows that selected it.
# The first `n_before` words of the context precede the suffix.
POSITION_SCHEMA = "head long, doc_id long, start long, end long, n_before int"
SUFFIX_SCHEMA = (
    "bucket int, is_split boolean, doc_id long, start long, n_before int, text binary"
)

BUCKET_WORDS = 400_000
# Heads with more suffixes than this are salted across several buckets to limit skew.
PART_SUFFIXES = 500


def _find_minimisers(hashes: np.ndarray, firsts: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each range ``[first, first + width)``."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima[firsts] & 0xFFFFFFFF


def _select_positions(chunk: pa.RecordBatch, min_words: int) -> Iterator[Columns]:
    """Yield minimiser positions as ``POSITION_SCHEMA``, deduplicated by context within a text."""
    words = WHITESPACE_TOKENIZER(chunk["text"])
    head_words = max(min_words // 3, 1)
    head_hashes = words.sequence_hashes(
        np.arange(len(words) - head_words + 1), head_words
    )
    windows = words.windows(min_words)
    minimisers = _find_minimisers(head_hashes, windows, min_words - head_words + 1)
    run_starts, n_windows = runs(is_run_start(minimisers))
    positions = minimisers[run_starts]
    firsts = windows[run_starts]
    lengths = n_windows + min_words - 1
    _, unique_idx = np.unique(
        _hashes_per_text(words, firsts, lengths), return_index=True
    )
    unique_idx.sort()
    text_idx, starts = words.locate(firsts[unique_idx])
    yield {
        "head": head_hashes[positions[unique_idx]],
        "doc_id": to_numpy(chunk["doc_id"])[text_idx],
        "start": starts,
        "end": starts + lengths[unique_idx],
        "n_before": (positions - firsts)[unique_idx],
    }


def _hashes_per_text(
    words: TokenizedTexts, firsts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Hash word sequences with their text index, so that they only match within the same text."""
    return words.sequence_hashes(firsts, lengths) ^ mix(words.owners[firsts]).view(
        np.int64
    )


def _find_shared_positions(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the positions whose head occurs in multiple documents, with the head's ``n_parts``."""
    select_positions = partial(_select_positions, min_words=min_words)
    positions = materialize(map_chunks(texts, select_positions, POSITION_SCHEMA))
    shared_heads = (
        positions.groupBy("head")
        .agg(
            ceil(count("*") / PART_SUFFIXES).alias("n_parts"),
            (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    return join_totals(positions, shared_heads.drop("is_shared"), "head")


def _extract_contexts(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = WHITESPACE_TOKENIZER(chunk["text"])
    doc_ids = to_numpy(chunk["doc_id"])
    text_idx, buckets, is_split, starts, ends, n_before = flatten_struct_lists(
        chunk["places"]
    )
    for batch in slice_by_load(ends - starts, BUCKET_WORDS):
        batch_text_idx = text_idx[batch]
        yield {
            "bucket": buckets[batch],
            "is_split": is_split[batch],
            "doc_id": doc_ids[batch_text_idx],
            "start": starts[batch],
            "n_before": n_before[batch],
            "text": words.excerpts(
                words.at(batch_text_idx, starts[batch]),
                words.at(batch_text_idx, ends[batch]),
            ),
        }


def _build_suffixes(
    texts: DataFrame, positions: DataFrame, n_buckets: int
) -> DataFrame:
    """Return each position's context and sort bucket as ``SUFFIX_SCHEMA`` rows."""
    salt = pmod(xxhash64("doc_id", "start"), "n_parts")
    bucket = pmod(xxhash64("head", salt), lit(n_buckets)).cast("int")
    position = struct(bucket, col("n_parts") > 1, "start", "end", "n_before")
    doc_positions = positions.groupBy("doc_id").agg(
        collect_set(position).alias("places")
    )
    return map_chunks(
        texts.join(doc_positions, "doc_id"), _extract_contexts, SUFFIX_SCHEMA
    )


class SortedRows:
    """Lexicographic sort order and longest common prefix (LCP) array for rows of word IDs."""

    def __init__(
        self, word_ids: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ):
        """Build row ``r`` from ``word_ids`` at the first ``lengths[r]`` of ``positions[r]``."""
        valid_mask = np.arange(positions.shape[1]) < lengths[:, None]
        rows = np.zeros(positions.shape, ">u4")
        rows[valid_mask] = word_ids[positions[valid_mask]]
        self.order = np.argsort(rows.view(f"S{4 * rows.shape[1]}")[:, 0])
        matches = rows[self.order[1:]] == rows[self.order[:-1]]
        self.common_prefix = np.append(
            0, np.logical_and.accumulate(matches, axis=1).sum(axis=1)
        )

    def intervals(self, length: int) -> np.ndarray:
        """Return an interval ID per row, shared by rows whose first ``length`` words match."""
        interval_ids = np.empty(len(self.order), np.int64)
        interval_ids[self.order] = np.cumsum(self.common_prefix < length)
        return interval_ids


def _find_repeated_windows(
    words: TokenizedTexts, n_before: np.ndarray, doc_ids: np.ndarray, min_words: int
) -> np.ndarray:
    """Return the start indices of windows that also occur in an earlier document's context."""
    word_ids, _ = words.numbered()
    n_before = np.minimum(n_before, words.counts)
    n_after = words.counts - n_before
    steps = np.arange(min_words)
    positions = (words.offsets[:-1] + n_before)[:, None]
    sorted_right = SortedRows(word_ids, positions + steps, n_after)
    sorted_left = SortedRows(word_ids, positions - 1 - steps, n_before)
    duplicate_starts = []
    for n_left in range(n_before.max() + 1):
        rows = np.flatnonzero((n_before >= n_left) & (n_after >= min_words - n_left))
        left = sorted_left.intervals(n_left)
        right = sorted_right.intervals(min_words - n_left)
        rows = rows[np.lexsort([doc_ids[rows], left[rows], right[rows]])]
        run_starts, run_lengths = runs(is_run_start(left[rows], right[rows]))
        duplicate_rows = rows[
            doc_ids[rows] > np.repeat(doc_ids[rows[run_starts]], run_lengths)
        ]
        duplicate_starts.append(positions[duplicate_rows, 0] - n_left)
    return np.concatenate(duplicate_starts)


def _compare_bucket(
    bucket: pa.Table, min_words: int, finder: EarlierDocFinder
) -> Iterator[Columns]:
    """Find duplicate windows within one bucket.

    Yields their starts as ``SPANS_SCHEMA``, then the unmatched windows of salted heads as
    ``BLOCKS_SCHEMA``, since those may have duplicates in other buckets.
    """
    words = WHITESPACE_TOKENIZER(bucket["text"])
    doc_ids = to_numpy(bucket["doc_id"])
    starts = to_numpy(bucket["start"])
    duplicates = _find_repeated_windows(
        words, to_numpy(bucket["n_before"]), doc_ids, min_words
    )
    firsts, ends = merge_ranges(words, duplicates, duplicates + 1)
    text_idx, positions = words.locate(firsts)
    positions += starts[text_idx]
    yield {
        "doc_id": doc_ids[text_idx],
        "start": positions,
        "end": positions + ends - firsts,
    }

    is_unresolved = to_numpy(bucket["is_split"])[words.owners]
    is_unresolved[duplicates] = False
    windows = words.windows(min_words)
    windows = windows[is_unresolved[windows]]
    if len(windows):
        text_idx, positions = words.locate(windows)
        keys = [words.sequence_hashes(windows, min_words, seed) for seed in (1, 2)]
        yield finder.send(
            np.stack([*keys, doc_ids[text_idx], starts[text_idx] + positions])
        )


def _duplicate_window_spans(records: Records) -> Iterator[Columns]:
    doc_ids, starts = records[-2:, EarlierDocFinder.followers(records)[0]]
    yield {"doc_id": doc_ids, "start": starts, "end": starts + 1}


def _find_repeat_starts(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the starts of windows that also occur in an earlier document, as ``SPANS_SCHEMA``."""
    spark = docs.sparkSession
    texts = select_valid_texts(docs)
    length = col("end") - col("start")
    positions, n_words, n_split_windows = materialize_with_metrics(
        _find_shared_positions(texts, min_words),
        F.sum(length),
        F.sum(when(col("n_parts") > 1, length - min_words + 1)),
    )
    n_buckets, n_tasks = plan_buckets(spark, n_words or 0, BUCKET_WORDS)
    finder = EarlierDocFinder.sized(spark, n_split_windows or 0)
    ddl = f"{SPANS_SCHEMA}, {BLOCKS_SCHEMA}"
    schema = arrow_schema(ddl)

    def compare(bucket: pa.Table) -> pa.Table:
        batches = _compare_bucket(bucket, min_words, finder)
        return pa.Table.from_batches([padded(columns, schema) for columns in batches])

    partitioned = _build_suffixes(texts, positions, n_buckets).repartitionById(
        n_tasks, "bucket"
    )
    results = materialize(partitioned.groupBy("bucket").applyInArrow(compare, ddl))
    local_spans = results.select("doc_id", "start", "end").dropna()
    cross_bucket_spans = finder.gather(
        results.select("bucket", "block").dropna(),
        _duplicate_window_spans,
        SPANS_SCHEMA,
    )
    return local_spans.union(cross_bucket_spans)


def _expand_to_windows(
    words: TokenizedTexts, firsts: np.ndarray, ends: np.ndarray, min_words: int
) -> Ranges:
    """Return the windows starting in these ranges, plus identical windows in the same text."""
    matched_starts = spans(firsts, ends - firsts)
    windows = words.windows(min_words)
    windows = windows[
        np.isin(words.owners[windows], words.owners[matched_starts], kind="table")
    ]
    hashes, hash_idx = np.unique(
        _hashes_per_text(words, windows, min_words), return_inverse=True
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[hash_idx[np.isin(windows, matched_starts, kind="table")]] = True
    duplicate_starts = windows[is_duplicate[hash_idx]]
    return duplicate_starts, duplicate_starts + min_words


def remove_long_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. When a frequent head is salted across
    buckets, windows in different buckets are compared by 128-bit hash. Passages repeated only
    within a single document are kept.

    Returns every row with the duplicates removed from ``text``, and adds ``n_words``, ``n_removed``
    and the ``removed`` word ranges. These overwrite columns of the same name; other columns pass
    through. Null, empty and short texts are unchanged, and long texts are never truncated. Rows
    with a null ``doc_id`` are not deduplicated. Rows with the same ``doc_id`` count as one document
    and have the same spans removed. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    expand_spans = partial(_expand_to_windows, min_words=min_words)
    return remove_spans(docs, _find_repeat_starts(docs, min_words), expand_spans)
