"""Test the suffix automaton and benchmark decontamination against brute-force search."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from tests.llm.corpora import create_df, prose
from tests.support import collect_rows
from topicmill.llm.decontamination import decontaminate
from topicmill.llm.suffix_automaton import SuffixAutomaton

ITEMS_SCHEMA = "item_id long, text string"
SEQUENCES = st.lists(st.integers(1, 3), max_size=12)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(SEQUENCES, st.integers(1, 5)), max_size=5), SEQUENCES)
def test_automaton_finds_longest_matches_and_all_matching_ngrams(entries, tokens):
    automaton = SuffixAutomaton(
        [item for item, _ in entries], [window_size for _, window_size in entries]
    )
    known_ngrams = {
        ngram
        for item, _ in entries
        for n in range(13)
        for ngram in brute_force.windows(item, n)
    }
    expected_lengths = [
        max(
            (n for n in range(end + 1) if tuple(tokens[end - n : end]) in known_ngrams),
            default=0,
        )
        for end in range(1, len(tokens) + 1)
    ]
    assert [length for _, length in automaton.match(tokens)] == expected_lengths
    matches = {
        (start, end, item)
        for start, end, items in automaton.find(tokens)
        for item in items
    }
    assert matches == {
        (start, start + window_size, item_index)
        for item_index, (item, window_size) in enumerate(entries)
        for start, ngram in enumerate(brute_force.windows(tokens, window_size))
        if ngram in brute_force.windows(item, window_size)
    }


def contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(0)
    texts = [prose(rng, n) for n in (1, 3, 9, 10, 11, 25, 40, 40)]
    texts += [texts[-1], f"{texts[1]} {texts[5]}", "What's 2+2, Élan?", None, "", "?!"]
    items = [*enumerate(texts, 5), (5, texts[0]), (None, "an item without id")]
    docs = [
        *corpora.EDGE_CASE_TEXTS,
        "WHAT S 2 2 Élan",
        "what s 2 2 élan",
        "An item, without id.",
    ]
    for _ in range(80):
        excerpt = rng.choice(texts[:10]).split()[rng.randrange(3) :][
            : rng.randrange(5, 30)
        ]
        docs.append(
            f"{prose(rng, 20)}\n{rng.choice([' ', ', ']).join(excerpt).upper()}. The end"
        )
    docs.append(f"{prose(rng, 100_000)} {texts[6]}")
    return [*enumerate(docs), (20, docs[20]), (None, docs[-1]), (None, docs[-2])], items


def find_expected_matches(
    text: str | None, items: list[tuple], coverage: float
) -> tuple[set[int], list[str]]:
    words = brute_force.normalised_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        if item_words := brute_force.normalised_words(item_text):
            n = min(10, math.ceil(coverage * len(item_words)))
            item_ngrams = set(brute_force.windows(item_words, n))
            for start, ngram in enumerate(brute_force.windows(words, n)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + n))
                    item_ids.add(item_id)
    return matched_positions, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "coverage, shard_bytes", [(1.0, 1 << 20), (0.5, 1 << 20), (1.0, 1200)]
)
def test_removes_exactly_the_matching_spans(spark, coverage, shard_bytes):
    docs, items = contaminated_corpus()
    input_df = corpora.with_clashing_columns(create_df(spark, docs)).selectExpr(
        "*", "text AS original"
    )
    result = decontaminate(
        input_df, create_df(spark, items, ITEMS_SCHEMA), 10, coverage, shard_bytes
    ).toArrow()
    assert len(result) == len(docs) and corpora.preserves_clashing_columns(result)
    for row in result.to_pylist():
        words = brute_force.normalised_words(row["original"])
        matched_positions, item_ids = find_expected_matches(
            row["original"], items, coverage
        )
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(matched_positions),
        )
        assert row["item_ids"] == item_ids
        expected_words = [
            word for pos, word in enumerate(words) if pos not in matched_positions
        ]
        assert brute_force.normalised_words(row["text"]) == expected_words
        assert matched_positions or row["text"] == row["original"]


def test_handles_empty_inputs(spark):
    docs_df = create_df(spark, [(1, "a b")])
    items_df = create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert collect_rows(decontaminate(docs_df, items_df.limit(0))) == [
        (1, "a b", 2, 0, [], [])
    ]
    assert decontaminate(docs_df.limit(0), items_df).isEmpty()


def test_does_not_shuffle_corpus(spark):
    docs_df = spark.read.parquet(f"{corpora.data_folder()}/documents.parquet")
    cleaned_df = decontaminate(
        docs_df, create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    ).filter("n_removed = 0")
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
