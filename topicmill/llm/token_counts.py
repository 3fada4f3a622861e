"""Token counts per field or section that add up to the document total.

Tokens can cross section boundaries, so encoding each section separately would not match what a
model sees. Instead, each document is encoded once, every token is mapped to its character span,
and those spans are joined to the section intervals.
"""

import base64
import os
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct

from topicmill.kernels.arrow import (
    to_array,
    build_list_array,
    lengths_to_offsets,
    to_numpy,
)
from topicmill.llm.chunks import Columns, annotate
from topicmill.plans.workspace import broadcast_object

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for GPT-2 style byte-level BPE vocabularies.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
COUNT_SCHEMA = (
    "n_tokens long, n_unattributed long, sections"
    " array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"
)

# Each rule maps a token's first and last character offsets to the offset that decides its section.
ATTRIBUTION_RULES = {
    "first": lambda first, last: first,
    "middle": lambda first, last: (first + last + 1) // 2,
    "last": lambda first, last: last,
}


class Vocabulary:
    """A byte-level BPE vocabulary. The encoder is built lazily in the process that uses it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = DEFAULT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern
        self._encoders = {}
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str | None = None,
        pattern: str = DEFAULT_PATTERN,
    ):
        """Load a ``.tiktoken`` ranks file, by default from the ``TOKENIZER_DIR`` directory."""
        if path is None:
            with open(
                os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE), "rb"
            ) as file:
                content = file.read()
        else:
            content = bytes(spark.read.format("binaryFile").load(path).first().content)
        entries = (line.split() for line in content.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def _encode(self, text: str, pattern: str) -> np.ndarray:
        if pattern not in self._encoders:
            self._encoders[pattern] = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
            )
        return self._encoders[pattern].encode_to_numpy(text)

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token IDs, treating special tokens as ordinary text."""
        try:
            return self._encode(text, self.pattern)
        except ValueError:
            # tiktoken's pre-tokenizer fails on runs of about a million whitespace characters.
            pieces = regex.findall(self.pattern, text)
            return np.concatenate([self._encode(piece, "(?s).+") for piece in pieces])


def _token_spans(texts: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Return token counts per text and each token's first and last character index in the chunk."""
    tokens = [vocabulary.encode(text) for text in texts]
    byte_offsets = lengths_to_offsets(vocabulary.token_bytes[np.concatenate(tokens)])
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    byte_to_char = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32) - 1
    counts = np.array([len(token_ids) for token_ids in tokens], np.int64)
    return counts, byte_to_char[byte_offsets[:-1]], byte_to_char[byte_offsets[1:] - 1]


def _line_sections(texts: list[str]) -> pa.ListArray:
    """Build one section per line, including its newline, named by its 1-based line number."""
    sections = []
    for text in texts:
        lines = text.removesuffix("\n").split("\n") if text else []
        offsets = list(accumulate((len(line) + 1 for line in lines), initial=0))
        sections.append(
            [(str(n), *span) for n, span in enumerate(zip(offsets, offsets[1:]), 1)]
        )
    section_type = pa.struct(
        {"name": pa.string(), "start": pa.int64(), "end": pa.int64()}
    )
    return pa.array(sections, pa.list_(section_type))


def _attribute_chunk(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, rule: str
) -> Columns:
    raw_texts = chunk["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    texts = [text.decode(errors="replace") for text in raw_texts]
    sections = (
        to_array(chunk["given"])
        if "given" in chunk.schema.names
        else _line_sections(texts)
    )
    n_sections = to_numpy(sections.value_lengths().fill_null(0))
    names, starts, ends = sections.flatten().flatten()

    lengths = np.array([len(text) for text in texts], np.int64)
    limits, offsets = np.repeat(
        [lengths, lengths_to_offsets(lengths)[:-1]], n_sections, axis=1
    )
    starts = np.clip(to_numpy(starts.fill_null(0)), 0, limits)
    ends = np.clip(to_numpy(ends.fill_null(np.iinfo(np.int64).max)), starts, limits)
    abs_starts = starts + offsets
    abs_ends = ends + offsets

    # Tokens are sorted by offset, so binary search finds each section's token range.
    n_tokens, firsts, lasts = _token_spans(texts, vocabulary)
    token_lo, token_hi = ATTRIBUTION_RULES[rule](firsts, lasts).searchsorted(
        [abs_starts, abs_ends]
    )
    n_contained = np.maximum(
        lasts.searchsorted(abs_ends) - firsts.searchsorted(abs_starts), 0
    )
    n_starts, n_ends = (
        np.bincount(idx, minlength=len(firsts) + 1) for idx in (token_lo, token_hi)
    )
    unattributed_cumsum = lengths_to_offsets(np.cumsum(n_starts - n_ends)[:-1] == 0)

    fields = [
        names,
        starts,
        ends,
        token_hi - token_lo,
        token_hi - token_lo - n_contained,
    ]
    counts = pa.StructArray.from_arrays(
        fields, ["name", "start", "end", "n_tokens", "n_crossing"]
    )
    return {
        "n_tokens": n_tokens,
        "n_unattributed": np.diff(unattributed_cumsum[lengths_to_offsets(n_tokens)]),
        "sections": build_list_array(lengths_to_offsets(n_sections), counts),
    }


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate fields into ``text``, with their spans in ``sections``. Nulls count as empty."""
    values = [coalesce(col(field).cast("string"), lit("")) for field in fields]
    starts = accumulate(
        (length(value) + len(separator) for value in values), initial=lit(0)
    )
    sections = [
        struct(lit(field), start, start + length(value))
        for field, value, start in zip(fields, values, starts)
    ]
    return df.withColumns(
        {
            "text": concat_ws(separator, *values),
            "sections": array(*sections).cast(SECTIONS_TYPE),
        }
    )


def attribute_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | None = None,
    rule: str = "middle",
) -> DataFrame:
    """Count the tokens in each full ``text`` and attribute them to its sections.

    ``sections`` is an array of ``(name, start, end)`` with 0-based, end-exclusive character
    offsets, and defaults to one section per line. A token is attributed to the section containing
    its ``first``, ``middle`` (rounded up) or ``last`` character, depending on ``rule``.

    Adds ``n_tokens``, ``n_unattributed`` (tokens attributed to no section) and ``sections``. Each
    section has its own ``n_tokens``, of which ``n_crossing`` extend beyond its bounds. These
    overwrite columns of the same name; all rows and other columns pass through.

    A null or empty text has no tokens and no lines. Overlapping or duplicate sections each count
    the tokens they share. Bounds are clipped to the text; null bounds default to its start and end.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule is one of {', '.join(ATTRIBUTION_RULES)}")
    vocab_bc = broadcast_object(docs.sparkSession, vocabulary)
    extra_cols = {} if sections is None else {"given": sections.cast(SECTIONS_TYPE)}
    return annotate(
        docs,
        lambda chunk: _attribute_chunk(chunk, vocab_bc.value, rule),
        COUNT_SCHEMA,
        **extra_cols,
    )
