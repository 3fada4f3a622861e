"""Remove word ranges from texts, preserving the formatting of the remaining text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from topicmill.kernels.arrow import build_list_array, lengths_to_offsets, to_numpy
from topicmill.llm.chunks import (
    Columns,
    annotate,
    flatten_struct_lists,
    unique_column_name,
)
from topicmill.llm.words import WHITESPACE_TOKENIZER, TokenizedTexts

SPANS_SCHEMA = "doc_id long, start long, end long"
REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

# Start (inclusive) and end (exclusive) word indices, relative to the whole chunk.
Ranges = tuple[np.ndarray, np.ndarray]


def merge_ranges(words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray) -> Ranges:
    """Sort the ranges and merge overlapping or adjacent ones within each text."""
    order = np.flatnonzero(starts < ends)
    order = order[np.argsort(starts[order])]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = (starts[1:] > max_ends[:-1]) | (np.diff(words.owners[starts]) > 0)
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def cut(
    texts: pa.Array, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Remove word ranges and their trailing separators; return the ``REMOVAL_SCHEMA`` columns."""
    starts, ends = merge_ranges(words, starts, ends)
    row_indices, positions = words.locate(starts)
    byte_starts = words.starts[starts]
    text_ends = words.borders[1:] - 1
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[row_indices]
    )

    deltas = np.zeros(len(words.data), np.int8)
    deltas[byte_starts], deltas[byte_ends] = 1, -1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    keep_mask[text_ends] = False

    def sum_by_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    buffers = [
        np.packbits(to_numpy(texts.is_valid()), bitorder="little"),
        lengths_to_offsets(
            np.diff(words.borders) - 1 - sum_by_text(byte_ends - byte_starts)
        ),
        np.frombuffer(words.data, np.uint8)[keep_mask],
    ]
    removed = pa.StructArray.from_arrays(
        [positions, positions + ends - starts], ["start", "end"]
    )
    return {
        "text": pa.Array.from_buffers(
            pa.large_string(), len(texts), [*map(pa.py_buffer, buffers)]
        ),
        "n_words": words.counts,
        "n_removed": sum_by_text(ends - starts),
        "removed": build_list_array(lengths_to_offsets(sum_by_text(None)), removed),
    }


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    expand_ranges: (
        Callable[[TokenizedTexts, np.ndarray, np.ndarray], Ranges] | None
    ) = None,
) -> DataFrame:
    """Remove spans from the documents and add the ``REMOVAL_SCHEMA`` columns.

    ``spans`` follows ``SPANS_SCHEMA``, with zero-based, end-exclusive indices of
    whitespace-delimited words. If given, ``expand_ranges`` adjusts the ranges before removal.
    """

    def remove_from_chunk(chunk: pa.RecordBatch) -> Columns:
        words = WHITESPACE_TOKENIZER(chunk["text"])
        row_indices, starts, ends = flatten_struct_lists(chunk["spans"])
        ranges = words.at(row_indices, starts), words.at(row_indices, ends)
        return cut(
            chunk["text"],
            words,
            *(expand_ranges(words, *ranges) if expand_ranges else ranges)
        )

    join_key = unique_column_name(docs, "_doc_id")
    spans_col = unique_column_name(docs, "_spans")
    spans_by_doc = (
        spans.groupBy("doc_id")
        .agg(collect_set(struct("start", "end")))
        .toDF(join_key, spans_col)
    )
    joined_df = docs.join(spans_by_doc, col("doc_id") == col(join_key), "left")
    return annotate(
        joined_df, remove_from_chunk, REMOVAL_SCHEMA, spans=col(spans_col)
    ).drop(join_key, spans_col)
