"""Test the text operators' primitives: tokenization, hashing, span removal and shuffling."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import create_df
from tests.support import collect_rows
from topicmill.kernels.arrow import to_numpy
from topicmill.llm import exchange
from topicmill.llm.cutting import cut
from topicmill.llm.exchange import Exchange, EarlierDocFinder
from topicmill.llm.words import PUNCTUATION_TOKENIZER, WHITESPACE_TOKENIZER

TEXTS = st.lists(st.none() | st.text("aAbé\0_. \n\t ", max_size=40), max_size=6)


def decode_words(words) -> list[list[str]]:
    decoded = [word.decode() for word in words.spellings().to_pylist()]
    return [decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_tokenizers_match_reference_regexes(texts):
    column = pa.array(texts, pa.string())
    assert decode_words(WHITESPACE_TOKENIZER(column)) == [
        brute_force.split(text) for text in texts
    ]
    assert decode_words(PUNCTUATION_TOKENIZER(column)) == [
        brute_force.normalised_words(text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("a\0", min_size=1, max_size=20), max_size=9)),
    st.integers(1, 3),
)
def test_hashes_match_iff_sequences_match(texts, n):
    words = WHITESPACE_TOKENIZER(
        pa.array([" ".join(text) for text in texts], pa.string())
    )
    hashes = words.sequence_hashes(words.windows(n), n).tolist()
    windows = [window for text in texts for window in brute_force.windows(text, n)]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_span_removal_preserves_remaining_whitespace():
    texts = pa.array([" a b\nc  d e", None, "f g", "", "h é i "])
    result = cut(
        texts,
        WHITESPACE_TOKENIZER(texts),
        np.array([2, 4, 5, 6, 8]),
        np.array([3, 5, 7, 7, 9]),
    )
    assert result["text"].to_pylist() == [" a b\nd ", None, "", "", "h i "]
    assert result["n_removed"].tolist() == [2, 0, 2, 0, 1]
    assert result["removed"].to_pylist()[2] == [{"start": 0, "end": 2}]


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 3), min_size=1))
def test_record_compression_round_trip(rows):
    records = np.array(rows).T
    assert np.array_equal(exchange.unpack(exchange.compress_records(records)), records)


def test_multi_stage_shuffle_partitions_records_by_key(spark, monkeypatch):
    def build_records(chunk):
        doc_ids = to_numpy(chunk["doc_id"])
        return np.stack([doc_ids % 200, doc_ids])

    def count_by_key(records):
        keys, counts = np.unique(records[0], return_counts=True)
        yield {"key": keys, "n": counts}

    monkeypatch.setattr(exchange, "FAN_OUT", 4)
    shuffle = Exchange(n_buckets=30, n_tasks=3)
    blocks = shuffle.scatter(
        create_df(spark, [(n, "") for n in range(3000)]), build_records
    )
    assert blocks.count() <= 3 * 4
    counts = shuffle.gather(blocks, count_by_key, "key long, n long")
    assert sorted(collect_rows(counts)) == [(key, 15) for key in range(200)]


def test_combine_emits_hot_key_once_per_batch():
    records = np.stack([np.full(1000, 7), np.arange(1000), np.zeros(1000, np.int64)])
    combined = EarlierDocFinder(8, 8).combine(records)
    assert Counter(combined[0].tolist())[7] == 1
    duplicate_idx, earliest_idx = EarlierDocFinder.followers(combined)
    assert sorted(combined[1, duplicate_idx]) == list(range(1, 1000))
    assert set(combined[1, earliest_idx]) == {0}
