"""Remove passages that already occur in an earlier document, using Aho-Corasick automata.

1. Fingerprint every word window to find candidate duplicates and their earlier source documents.
2. Extract the candidates from the source documents as phrases of bounded length, and partition the
   phrases into shards, each small enough for one automaton.
3. Stream each document, section by section, through the automata that may contain its phrases.
   The automata match words exactly and locate every occurrence. Only these matches are removed.

A section skips the shards with which it shares no fingerprint, so the cost scales with corpus size
rather than with corpus size times shard count.
"""

import math
from collections.abc import Iterator
from itertools import chain, groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    floor,
    lit,
    pmod,
    struct,
    xxhash64,
)

from topicmill.kernels.arrow import slice_by_load, to_batch, to_numpy
from topicmill.llm.chunks import (
    Columns,
    select_valid_texts,
    flatten_struct_lists,
    map_chunks,
    is_run_start,
    runs,
    split_text_batch,
)
from topicmill.llm.cutting import SPANS_SCHEMA, merge_ranges, remove_spans
from topicmill.llm.exchange import (
    BLOCKS_SCHEMA,
    Exchange,
    EarlierDocFinder,
    Records,
    plan_buckets,
    estimate_words,
    find_duplicate_indices,
)
from topicmill.llm.words import WHITESPACE_TOKENIZER
from topicmill.plans.blocks import arrow_schema
from topicmill.plans.workspace import materialize, materialize_with_metrics

# An unverified match between a section of `doc_id` and words [start, end) of document `source_id`.
CANDIDATE_SCHEMA = "doc_id long, section long, source_id long, start long, end long"
EXCERPT_SCHEMA = "shard int, is_phrase boolean, doc_id long, start long, text binary"

SECTION_WINDOWS = 128
PHRASE_WINDOWS = 32
SHARD_WORDS = 250_000
# Phrases in a block of this many words share a shard, so a duplicated passage hits few shards.
NEIGHBOURHOOD_WORDS = 4096
# Encode each word as several symbols to limit fan-out, as trie children are searched linearly.
SYMBOLS_PER_WORD = 3
SCAN_BYTES = 256 << 10


def _fingerprint_windows(chunk: pa.RecordBatch, window: int) -> Records:
    """Return ``(key, doc_id, packed_position)`` for the distinct windows of each section.

    The packed position is ``2 * position``, plus one if the window repeats within its section.
    """
    words = WHITESPACE_TOKENIZER(chunk["text"])
    window_starts = words.windows(window)
    row_indices, positions = words.locate(window_starts)
    keys = words.sequence_hashes(window_starts, window)
    order = find_duplicate_indices(keys)
    order = order[np.argsort(keys[order], kind="stable")]
    is_first = is_run_start(
        keys[order], row_indices[order], positions[order] // SECTION_WINDOWS
    )
    records = np.stack([keys, to_numpy(chunk["doc_id"])[row_indices], 2 * positions])
    records[2, order[~np.roll(is_first, -1)]] += 1
    return np.delete(records, order[~is_first], axis=1)


def _find_earlier_matches(records: Records) -> Records:
    """Return ``(doc_id, packed_position, source_id, source_position)`` per earlier-doc match."""
    duplicates, originals = EarlierDocFinder.followers(records)
    matches = np.stack(
        [*records[1:, duplicates], records[1, originals], records[2, originals] >> 1]
    )
    return matches[:, np.lexsort(matches[1::-1])]


def _merge_consecutive_windows(matches: Records, window: int) -> Columns:
    """Merge windows that are consecutive in both documents into ``CANDIDATE_SCHEMA`` rows.

    A window that repeats within its section is not merged, so that it matches in any context.
    """
    doc_ids, packed_positions, source_ids, starts = matches[
        :, np.lexsort(matches[1::-1])
    ]
    positions = packed_positions >> 1
    repeat_flags = packed_positions & 1
    indices = np.arange(len(packed_positions))
    sections = positions // SECTION_WINDOWS
    is_start = is_run_start(doc_ids, sections, positions - indices, repeat_flags)
    is_start |= is_run_start(source_ids, starts // PHRASE_WINDOWS, starts - indices)
    run_starts, n_windows = runs(is_start | (repeat_flags == 1))
    return {
        "doc_id": doc_ids[run_starts],
        "section": sections[run_starts],
        "source_id": source_ids[run_starts],
        "start": starts[run_starts],
        "end": starts[run_starts] + n_windows + window - 1,
    }


def _find_leads(texts: DataFrame, window: int) -> DataFrame:
    n_words = estimate_words(texts)
    by_key = EarlierDocFinder.sized(texts.sparkSession, n_words)
    by_doc = Exchange.sized(texts.sparkSession, n_words)
    fingerprints = by_key.scatter(
        texts, lambda chunk: _fingerprint_windows(chunk, window)
    )
    matches = by_key.gather(
        fingerprints,
        lambda records: [by_doc.send(_find_earlier_matches(records))],
        BLOCKS_SCHEMA,
    )
    return by_doc.gather(
        matches,
        lambda records: [_merge_consecutive_windows(records, window)],
        CANDIDATE_SCHEMA,
    )


def _extract_excerpts(chunk: pa.RecordBatch) -> Iterator[Columns]:
    words = WHITESPACE_TOKENIZER(chunk["text"])
    doc_ids = to_numpy(chunk["doc_id"])
    row_indices, shards, is_phrase, starts, ends = flatten_struct_lists(chunk["wanted"])
    for batch_slice in slice_by_load(ends - starts, SHARD_WORDS):
        rows = row_indices[batch_slice]
        yield {
            "shard": shards[batch_slice],
            "is_phrase": is_phrase[batch_slice],
            "doc_id": doc_ids[rows],
            "start": starts[batch_slice],
            "text": words.excerpts(
                words.at(rows, starts[batch_slice]), words.at(rows, ends[batch_slice])
            ),
        }


def _build_excerpts(
    texts: DataFrame, candidates: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Return each shard's phrases and the sections to scan for them, as ``EXCERPT_SCHEMA`` rows."""
    shard_key = xxhash64("source_id", floor(col("start") / NEIGHBOURHOOD_WORDS))
    candidates = candidates.withColumn(
        "shard", pmod(shard_key, lit(n_shards)).cast("int")
    )
    section_start = col("section") * SECTION_WINDOWS
    fields = ["shard", "is_phrase", "start", "end"]
    phrases = candidates.select("source_id", "shard", lit(True), "start", "end")
    sections = candidates.select(
        "doc_id",
        "shard",
        lit(False),
        section_start,
        section_start + SECTION_WINDOWS + window - 1,
    )
    ranges_by_doc = (
        phrases.union(sections)
        .toDF("doc_id", *fields)
        .groupBy("doc_id")
        .agg(collect_set(struct(*fields)).alias("wanted"))
    )
    return map_chunks(
        texts.join(ranges_by_doc, "doc_id"), _extract_excerpts, EXCERPT_SCHEMA
    )


class PhraseAutomaton:
    """Aho-Corasick matcher for one shard's phrases, each mapped to its earliest source document."""

    def __init__(self, phrases: pa.Table, window: int):
        words = WHITESPACE_TOKENIZER(phrases["text"])
        word_ids, self.vocabulary = words.numbered()
        self.lengths = words.counts
        self.source_ids = to_numpy(phrases["doc_id"])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        encoded = self._spell(word_ids)
        offsets = (words.offsets * SYMBOLS_PER_WORD).tolist()
        # Duplicate phrases overwrite each other, so insert the earliest source last.
        for phrase_id in np.argsort(self.source_ids)[::-1].tolist():
            if self.lengths[phrase_id] >= window:
                self.automaton.add_word(
                    encoded[offsets[phrase_id] : offsets[phrase_id + 1]], phrase_id
                )
        self.automaton.make_automaton()

    def _spell(self, word_ids: np.ndarray) -> str:
        """Encode word ids as digits, with distinct symbols per position to word-align matches."""
        base = math.ceil((len(self.vocabulary) + 2) ** (1 / SYMBOLS_PER_WORD))
        digit_positions = np.arange(SYMBOLS_PER_WORD)
        symbols = (
            1
            + digit_positions * base
            + word_ids[:, None] // base**digit_positions % base
        )
        return symbols.astype("<u4").tobytes().decode("utf-32-le")

    def locate(self, sections: pa.RecordBatch) -> Columns:
        """Return ``SPANS_SCHEMA`` spans where sections repeat a phrase from an earlier document."""
        words = WHITESPACE_TOKENIZER(sections["text"])
        doc_ids = to_numpy(sections["doc_id"])
        encoded = self._spell(words.numbers_in(self.vocabulary))
        matches = self.automaton.iter(encoded) if len(self.automaton) else ()
        last_symbols, phrase_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = last_symbols // SYMBOLS_PER_WORD + 1
        starts = ends - self.lengths[phrase_ids]
        rows = words.owners[starts]
        is_valid = (rows == words.owners[ends - 1]) & (
            self.source_ids[phrase_ids] < doc_ids[rows]
        )
        starts, ends = merge_ranges(words, starts[is_valid], ends[is_valid])
        rows, positions = words.locate(starts)
        span_starts = to_numpy(sections["start"])[rows] + positions
        return {
            "doc_id": doc_ids[rows],
            "start": span_starts,
            "end": span_starts + ends - starts,
        }


def _run_automata(excerpts: DataFrame, window: int, n_tasks: int) -> DataFrame:
    schema = arrow_schema(SPANS_SCHEMA)

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_start = is_run_start(
                to_numpy(batch["shard"]), to_numpy(batch["is_phrase"])
            )
            yield from (
                batch.slice(start, length) for start, length in zip(*runs(is_start))
            )

    def get_group_key(batch: pa.RecordBatch) -> tuple[int, bool]:
        return batch["shard"][0].as_py(), batch["is_phrase"][0].as_py()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, is_phrase), group in groupby(split_by_group(batches), get_group_key):
            if is_phrase:
                automaton = PhraseAutomaton(pa.Table.from_batches(group), window)
                continue
            for batch in group:
                for sections in split_text_batch(batch, SCAN_BYTES):
                    yield to_batch(automaton.locate(sections), schema)

    partitioned = excerpts.repartitionById(n_tasks, "shard")
    return partitioned.sortWithinPartitions("shard", desc("is_phrase")).mapInArrow(
        scan_partition, SPANS_SCHEMA
    )


def find_repeated_spans(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return possibly overlapping word ranges ``(doc_id, start, end)`` that repeat earlier text."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_valid_texts(docs)
    candidates, n_words = materialize_with_metrics(
        _find_leads(texts, window), expr("sum(`end` - start)")
    )
    n_shards, n_tasks = plan_buckets(docs.sparkSession, n_words or 0, SHARD_WORDS)
    return materialize(
        _run_automata(
            _build_excerpts(texts, candidates, window, n_shards), window, n_tasks
        )
    )


def remove_repeated_phrases(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, and repeats confined to one document are kept. Fingerprint matches are always
    verified, so a 64-bit hash collision can at worst leave that one window in place.

    Returns every row with ``text`` deduplicated, plus ``n_words``, ``n_removed`` and the
    ``removed`` word ranges. Columns of the same name are overwritten; others pass through. Null,
    empty and short texts are unchanged, and long texts are never truncated. Rows with a null
    ``doc_id`` are not deduplicated. Rows sharing a ``doc_id`` count as one document and have the
    same spans removed. Empty input produces empty output.
    """
    return remove_spans(docs, find_repeated_spans(docs, window))
