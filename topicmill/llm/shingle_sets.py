"""Represent documents as word shingle sets: sorted arrays, bitmap signatures and rare prefixes."""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit

from topicmill.kernels.arrow import (
    build_list_array,
    lengths_to_offsets,
    spans,
    slice_by_load,
    to_batch,
    to_numpy,
)
from topicmill.llm.chunks import Columns, map_chunks, is_run_start, runs
from topicmill.llm.exchange import (
    BLOCKS_SCHEMA,
    RECORDS_PER_BUCKET,
    Exchange,
    Records,
    estimate_words,
    compress_records,
    find_duplicate_indices,
    unpack,
)
from topicmill.llm.words import UNCASED_WHITESPACE_TOKENIZER, mix
from topicmill.plans.blocks import arrow_schema
from topicmill.plans.joins import join_totals
from topicmill.plans.workspace import materialize

# `circle` identifies a posting list (the documents containing a shingle) by a hash of its doc ids.
# `rank` is the number of the document's shingles rarer than its first one with that posting list.
PREFIX_SCHEMA = "doc_id long, prefix array<struct<circle: long, rank: long>>"
SET_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shingles binary, bitmap binary"
)
# A partial posting list for a high-frequency shingle.
HOT_SHINGLE_SCHEMA = "key long, n_holders long, circle long, holders binary"

# A shingle with more postings than this in one batch is salted to avoid skewing its home bucket.
CROWD_SIZE = 32
MIN_BITMAP_BITS, MAX_BITMAP_BITS = 256, 8192


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes; a short text is one shingle."""
    words = UNCASED_WHITESPACE_TOKENIZER(texts)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    lengths = np.repeat(np.minimum(words.counts, shingle_words), counts)
    hashes = words.sequence_hashes(spans(words.offsets[:-1], counts), lengths)
    sorted_hashes = map(np.sort, np.split(hashes, lengths_to_offsets(counts)[1:])[:-1])
    return [
        shingles[np.diff(shingles, prepend=shingles[:1] + 1) != 0]
        for shingles in sorted_hashes
    ]


def build_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Build a packed bitmap of power-of-two size in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is at most the size of
    their sets' symmetric difference. The bound still holds after folding to a narrower width.
    """
    n_bits = min(
        max(1 << (2 * len(shingles)).bit_length(), MIN_BITMAP_BITS), MAX_BITMAP_BITS
    )
    return np.packbits(np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1)


class ShinglePostings(Exchange):
    """Exchange that groups ``(key, doc_id, size, salt)`` postings by shingle.

    Salt 0 routes to the shingle's home bucket. Postings of a hot shingle get a non-zero salt, and a
    marker record of size 0 tells the home bucket that its posting list is incomplete.
    """

    def route(self, records: Records) -> np.ndarray:
        return records[0] + records[3]

    def combine(self, records: Records) -> Records:
        order = find_duplicate_indices(records[0])
        order = order[records[3, order] == 0]
        order = order[np.argsort(records[0, order], kind="stable")]
        starts, lengths = runs(is_run_start(records[0, order]))
        starts = starts[lengths > CROWD_SIZE]
        lengths = lengths[lengths > CROWD_SIZE]
        if not len(starts):
            return records
        markers = records[:, order[starts]]
        salts = (mix(markers[1]) >> 40).astype(np.int64) + 1
        markers[2] = 0
        combined = np.hstack([records, markers])
        combined[3, order[spans(starts, lengths)]] = np.repeat(salts, lengths)
        return combined[:, (combined[2] > 0) | (combined[3] == 0)]


def _build_postings(
    chunk: pa.RecordBatch, shingle_words: int, key_bits: int
) -> Records:
    sets = shingle_sets(chunk["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    keys = np.concatenate(sets) & ((1 << key_bits) - 1)
    doc_ids = np.repeat(to_numpy(chunk["doc_id"]), sizes)
    return np.stack([keys, doc_ids, np.repeat(sizes, sizes), np.zeros_like(keys)])


def _count_doc_frequencies(records: Records, by_doc: Exchange) -> Iterator[Columns]:
    """Yield the document frequencies of shared shingles as ``BLOCKS_SCHEMA`` rows, by document.

    The records in the blocks are ``(doc_id, size, n_holders, circle)``. Incomplete posting lists
    are yielded as ``HOT_SHINGLE_SCHEMA`` rows for later aggregation.
    """
    is_partial = (records[2] == 0) | (records[3] != 0)
    order = np.union1d(find_duplicate_indices(records[0]), np.flatnonzero(is_partial))
    order = order[np.argsort(records[0, order], kind="stable")]
    starts, lengths = runs(is_run_start(records[0, order]))
    is_partial = np.repeat(np.logical_or.reduceat(is_partial[order], starts), lengths)
    is_posting = records[2, order] > 0

    keys, doc_ids, sizes, _ = records[:, order[is_posting]]
    is_partial = is_partial[is_posting]
    postings = np.stack([doc_ids, sizes])
    starts, lengths = runs(is_run_start(keys))
    posting_list_ids = np.add.reduceat(mix(doc_ids), starts).view(np.int64)
    shared = np.vstack(
        [postings, np.repeat([lengths, posting_list_ids], lengths, axis=1)]
    )[:, ~is_partial]
    yield by_doc.send(shared[:, np.lexsort(shared[[3, 0]])])

    hot_indices = np.flatnonzero(is_partial[starts])
    packed = [
        compress_records(postings[:, starts[i] :][:, : lengths[i]]) for i in hot_indices
    ]
    yield {
        "key": keys[starts[hot_indices]],
        "n_holders": lengths[hot_indices],
        "circle": posting_list_ids[hot_indices],
        "holders": pa.array(packed, pa.binary()),
    }


def _aggregate_hot_shingles(hot_shingles: DataFrame, by_doc: Exchange) -> DataFrame:
    """Build the blocks of ``_count_doc_frequencies`` for shingles split across buckets."""
    schema = arrow_schema(BLOCKS_SCHEMA)

    def emit_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_load(
                to_numpy(batch["n_holders"]), RECORDS_PER_BUCKET
            ):
                rows = batch[batch_slice]
                postings = np.hstack([*map(unpack, rows["holders"].to_pylist())])
                totals = [to_numpy(rows["total"]), to_numpy(rows["circle"])]
                posting_totals = np.repeat(totals, to_numpy(rows["n_holders"]), axis=1)
                shared = np.vstack([postings, posting_totals])
                yield to_batch(
                    by_doc.send(shared[:, np.lexsort(shared[[3, 0]])]), schema
                )

    totals = hot_shingles.groupBy("key").agg(
        F.sum("n_holders").alias("total"), bit_xor("circle").alias("circle")
    )
    with_totals = join_totals(
        hot_shingles.select("key", "n_holders", "holders"), totals, "key"
    )
    return with_totals.sortWithinPartitions("key", "holders").mapInArrow(
        emit_doc_frequencies, BLOCKS_SCHEMA
    )


def _extract_prefixes(shared: Records, threshold: Fraction) -> Iterator[Columns]:
    doc_ids, sizes, doc_freqs, posting_list_ids = shared[:, np.lexsort(shared[::-1])]
    starts, lengths = runs(is_run_start(doc_ids, sizes))
    # Count from the end: shingles unique to a document are absent here but rank as the rarest.
    n_remaining = np.repeat(starts + lengths, lengths) - np.arange(len(sizes))
    in_prefix = n_remaining * threshold.denominator >= sizes * threshold.numerator
    selected = np.flatnonzero(
        in_prefix & is_run_start(doc_ids, sizes, doc_freqs, posting_list_ids)
    )
    ranks = np.maximum(sizes - n_remaining, 0)
    starts, lengths = runs(is_run_start(doc_ids[selected]))
    entries = pa.StructArray.from_arrays(
        [posting_list_ids[selected], ranks[selected]], ["circle", "rank"]
    )
    yield {
        "doc_id": doc_ids[selected[starts]],
        "prefix": build_list_array(lengths_to_offsets(lengths), entries),
    }


def build_rare_prefixes(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return the posting lists that may contain each document's matches, as ``PREFIX_SCHEMA`` rows.

    Uses prefix filtering: with shingles ordered by document frequency, two similar sets share one
    within the first ``1 - threshold`` of each (Chaudhuri et al. 2006). Most documents have only
    unique shingles in their prefix and produce no row.
    """
    n_words = estimate_words(texts)
    by_key = ShinglePostings.sized(texts.sparkSession, n_words)
    by_doc = Exchange.sized(texts.sparkSession, n_words)
    # Truncated keys collide for one shingle in a thousand, which only enlarges its posting list.
    key_bits = min(n_words.bit_length() + 10, 63)
    postings = by_key.scatter(
        texts, lambda chunk: _build_postings(chunk, shingle_words, key_bits)
    )
    doc_freqs = materialize(
        by_key.gather(
            postings,
            lambda records: _count_doc_frequencies(records, by_doc),
            f"{BLOCKS_SCHEMA}, {HOT_SHINGLE_SCHEMA}",
        )
    )
    hot_blocks = _aggregate_hot_shingles(
        doc_freqs.filter("holders is not null"), by_doc
    )
    shared = doc_freqs.select("bucket", "block").dropna().union(hot_blocks)
    return materialize(
        by_doc.gather(
            shared, lambda records: _extract_prefixes(records, threshold), PREFIX_SCHEMA
        )
    )


def summarize_sets(
    texts: DataFrame, prefixes: DataFrame, shingle_words: int
) -> DataFrame:
    """Return ``SET_SCHEMA`` rows; documents without a prefix get only their id and set size."""

    def summarize_chunk(chunk: pa.RecordBatch) -> Iterator[Columns]:
        sets = shingle_sets(chunk["text"], shingle_words)
        has_prefix = chunk["wanted"].to_pylist()

        def encode_if_has_prefix(encode) -> pa.Array:
            values = (
                encode(shingles) if flag and len(shingles) else None
                for shingles, flag in zip(sets, has_prefix)
            )
            return pa.array(values, pa.binary())

        yield {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.array([len(shingles) for shingles in sets], np.int64),
            "digest": encode_if_has_prefix(
                lambda shingles: blake2b(shingles, digest_size=16).digest()
            ),
            "shingles": encode_if_has_prefix(np.ndarray.tobytes),
            "bitmap": encode_if_has_prefix(
                lambda shingles: build_bitmap(shingles).tobytes()
            ),
        }

    flagged = texts.join(
        prefixes.select("doc_id", lit(True).alias("wanted")), "doc_id", "left"
    )
    return materialize(map_chunks(flagged, summarize_chunk, SET_SCHEMA))
