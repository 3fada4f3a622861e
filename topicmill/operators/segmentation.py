"""Lexicon-based word segmentation for text written without spaces.

Documents are rows of ``(doc_id, body)``; additional columns are passed through.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    least,
    length,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    regexp_extract_all,
    sequence,
    startswith,
    struct,
    substr,
    substring,
)

from topicmill.functions import text
from topicmill.kernels.arrow import slice_by_load
from topicmill.kernels.cuts import PrefixTable, cut, build_prefix_table
from topicmill.operators import stopwords
from topicmill.plans.joins import fits_broadcast, lookup_join, prepare_lookup
from topicmill.plans.workspace import materialize_with_metrics

# Scores are fixed-point integers (millionths), so sums and tie comparisons are exact.
SCORE_SCALE = 1_000_000
# Texts are searched in windows of this many start positions, because taking a substring costs
# time proportional to its offset.
WINDOW = 48
# Segment text in batches of this size so the working arrays stay in the CPU cache.
BYTES_PER_SEGMENT_BATCH = 300_000


def find_terms(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``start_pos`` for every lexicon term match, including overlaps.

    Each position is joined to the terms that begin with its next one or two characters. The
    result includes the lexicon's columns.
    """
    lexicon, max_term_length = materialize_with_metrics(lexicon, F.max(length("term")))
    max_term_length = max_term_length or 1
    window_pattern = f"(?s)(?=(.{{1,{WINDOW + max_term_length - 1}}})).{{1,{WINDOW}}}"
    windows = regexp_extract_all(text.null_to_empty("body"), lit(window_pattern), 1)
    offsets = sequence(lit(0), least(length("window"), lit(WINDOW)) - 1)
    unigram = substring("ahead", 1, 1)
    bigram = substring("ahead", 1, 2)
    probes = (
        docs.select("doc_id", posexplode(windows).alias("window_no", "window"))
        .withColumn("offset", explode(offsets))
        .select(
            "doc_id",
            (col("window_no") * WINDOW + col("offset")).alias("start_pos"),
            substr("window", col("offset") + 1, lit(max_term_length)).alias("ahead"),
        )
        .withColumn("head", explode(array(unigram, nullif(bigram, unigram))))
    )
    return (
        lookup_join(
            probes, lexicon.withColumn("head", substring("term", 1, 2)), ["head"]
        )
        .filter(startswith("ahead", "term"))
        .drop("head", "ahead")
    )


@dataclass(frozen=True)
class _Segmenter:
    """Segments text within a task, using a lexicon whose term frequencies sum to ``total``."""

    total: float
    best_path: bool
    keep_spelled: bool

    def index(self, terms: pa.Array, freqs: pa.Array) -> PrefixTable:
        scores = np.rint(SCORE_SCALE * np.log(freqs.to_numpy() / self.total)).astype(
            np.int64
        )
        return build_prefix_table(terms.to_pylist(), scores)

    def cut(self, bodies: pa.Array, prefix_table: PrefixTable) -> pa.Array:
        unknown_score = round(SCORE_SCALE * math.log(1 / self.total))
        batch_slices = slice_by_load(
            pc.binary_length(bodies).to_numpy(), BYTES_PER_SEGMENT_BATCH
        )
        batches = (bodies[batch_slice].to_pylist() for batch_slice in batch_slices)
        return pa.concat_arrays(
            [
                cut(
                    batch,
                    prefix_table,
                    unknown_score,
                    self.best_path,
                    self.keep_spelled,
                )
                for batch in batches
            ]
        )


def _segment_by_broadcast(
    docs: DataFrame, lexicon: pa.Table, segmenter: _Segmenter
) -> DataFrame:
    # Broadcast a plain tuple: unlike task code, broadcasts are pickled without class definitions.
    prefix_fields = tuple(segmenter.index(lexicon["term"], lexicon["freq"]))
    prefix_broadcast = docs.sparkSession.sparkContext.broadcast(prefix_fields)

    @arrow_udf("array<string>")
    def tokenize(bodies: pa.Array) -> pa.Array:
        return segmenter.cut(bodies, PrefixTable(*prefix_broadcast.value))

    # Mark as nondeterministic to block pushdown of token filters, which would rerun the UDF.
    return docs.withColumn("tokens", tokenize.asNondeterministic()("body"))


def _segment_by_join(
    docs: DataFrame, lexicon: DataFrame, segmenter: _Segmenter
) -> DataFrame:
    """Segment with a lexicon too large to broadcast by joining each document to its matching terms."""

    @arrow_udf("array<string>")
    def tokenize(bodies: pa.Array, matched_terms: pa.Array) -> pa.Array:
        return segmenter.cut(
            bodies, segmenter.index(*matched_terms.flatten().flatten())
        )

    doc_terms = (
        find_terms(docs, lexicon)
        .groupBy("doc_id")
        .agg(collect_set(struct("term", "freq")).alias("_found"))
    )
    return (
        docs.join(doc_terms, "doc_id", "left")
        .withColumn("tokens", tokenize.asNondeterministic()("body", "_found"))
        .drop("_found")
    )


def _segment(
    docs: DataFrame, lexicon: DataFrame, *, best_path: bool, keep_spelled: bool
) -> DataFrame:
    docs = docs.withColumn("body", text.strip(make_valid_utf8("body")))
    lexicon = prepare_lookup(lexicon)
    if fits_broadcast(lexicon):
        lexicon_table = lexicon.select("term", "freq").toArrow()
        total_freq = lexicon_table["freq"].to_numpy().sum(dtype=np.float64)
        return _segment_by_broadcast(
            docs, lexicon_table, _Segmenter(total_freq or 1, best_path, keep_spelled)
        )
    total_freq = lexicon.agg(F.sum(col("freq").cast("double"))).first()[0]
    return _segment_by_join(
        docs, lexicon, _Segmenter(total_freq or 1, best_path, keep_spelled)
    )


def best_path(
    docs: DataFrame, lexicon: DataFrame, keep_spelled: bool = False
) -> DataFrame:
    """Strip ``body`` and add ``tokens``, its most likely segmentation given the lexicon frequencies.

    Out-of-vocabulary characters have frequency 1; ties prefer the longer token first. With
    ``keep_spelled``, runs of digits and of cased letters are never split.
    """
    return _segment(docs, lexicon, best_path=True, keep_spelled=keep_spelled)


def longest_match(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Strip ``body`` and add ``tokens`` using greedy left-to-right longest matching."""
    return _segment(docs, lexicon, best_path=False, keep_spelled=False)


def remove_stop_words(tokenized_docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove whitespace and stop words from ``tokens``."""
    # Lexicon terms are stripped, so a whitespace token is always a single character.
    return stopwords.remove(tokenized_docs, stop_words, also=list(text.WHITE_SPACE))


def extract_content_words(
    docs: DataFrame, lexicon: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Segment documents with ``best_path``, then apply ``remove_stop_words``."""
    return remove_stop_words(best_path(docs, lexicon), stop_words)
