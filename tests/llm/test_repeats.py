"""Test both repeated-passage removal methods against the same brute-force reference."""

import pytest

from tests.llm import brute_force, corpora
from tests.llm.corpora import create_df
from tests.support import collect_rows
from topicmill.llm import jobs, phrase_dedup, suffix_dedup

METHODS = [phrase_dedup.remove_repeated_phrases, suffix_dedup.remove_long_repeats]


def assert_removal_matches_brute_force(
    result: list[dict], docs: list[tuple], window: int
) -> None:
    texts = dict(docs)
    expected = brute_force.repeated_positions(docs, window)
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    assert any(expected.values())
    for row in result:
        words, removed = (
            brute_force.split(texts[row["doc_id"]]),
            expected[row["doc_id"]],
        )
        assert [
            pos for span in row["removed"] for pos in range(*span.values())
        ] == sorted(removed)
        assert (row["n_words"], row["n_removed"]) == (len(words), len(removed))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        assert brute_force.split(row["text"]) == remaining_words
        assert removed or row["text"] == texts[row["doc_id"]]


@pytest.mark.parametrize("remove", METHODS)
@pytest.mark.parametrize("window", [1, 13, 50])
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, remove, window):
    monkeypatch.setattr(phrase_dedup, "SHARD_WORDS", 3000)
    monkeypatch.setattr(suffix_dedup, "PART_SUFFIXES", 10)
    docs = corpora.repetitive_corpus(seed=window)
    assert_removal_matches_brute_force(
        remove(create_df(spark, docs), window).toArrow().to_pylist(), docs, window
    )


@pytest.mark.parametrize("remove", METHODS)
def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, remove):
    docs = (
        [(1, "a b c d")] * 2 + [(2, "x b c d y")] * 2 + [(None, "a b c d"), (3, None)]
    )
    input_df = corpora.with_clashing_columns(create_df(spark, docs)).selectExpr(
        "*", "'old' AS n_removed"
    )
    result = remove(input_df, 3).toArrow()
    expected = (
        [(1, "a b c d", 0)] * 2
        + [(2, "x y", 3)] * 2
        + [(3, None, 0), (None, "a b c d", 0)]
    )
    assert (
        sorted(collect_rows(result.select(["doc_id", "text", "n_removed"])), key=str)
        == expected
    )
    assert corpora.preserves_clashing_columns(result)


@pytest.mark.parametrize("remove", METHODS)
def test_removes_same_spans_from_texts_sharing_an_id(spark, remove):
    docs = [
        (1, "p q r a b c"),
        (1, ""),
        (2, "x y a b c z"),
        (2, "k l m n o p"),
        (2, "k"),
    ]
    texts = (
        remove(create_df(spark, docs), 3)
        .filter("doc_id = 2")
        .toArrow()["text"]
        .to_pylist()
    )
    assert sorted(texts) == ["k", "k l p", "x y z"]


@pytest.mark.parametrize("remove", METHODS)
@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (3, "too short")]])
def test_input_without_a_full_window_is_unchanged(spark, remove, docs):
    assert (
        sorted(collect_rows(remove(create_df(spark, docs)).select("doc_id", "text")))
        == docs
    )


def test_ignores_false_positive_fingerprint_matches(spark, monkeypatch):
    def fake_find_candidates(texts, window):
        return create_df(spark, [(2, 0, 1, 0, 3)], phrase_dedup.CANDIDATE_SCHEMA)

    monkeypatch.setattr(phrase_dedup, "_find_leads", fake_find_candidates)
    assert phrase_dedup.find_repeated_spans(
        create_df(spark, [(1, "a b c"), (2, "a b d")]), 3
    ).isEmpty()


def test_long_repeat_removal_matches_brute_force_on_corpus(spark):
    result = (
        jobs.long_repeat_removal(spark, corpora.data_folder()).toArrow().to_pylist()
    )
    assert_removal_matches_brute_force(
        result, corpora.read_table_rows("documents", "doc_id", "text"), 50
    )
