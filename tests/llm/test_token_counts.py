"""Test token attribution against character offsets from an independent tokenizer library."""

import os
import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm import corpora
from tests.llm.corpora import create_df
from tests.support import collect_records
from topicmill.llm import jobs, token_counts
from topicmill.llm.token_counts import Vocabulary, attribute_tokens

SECTIONED_DOCS_SCHEMA = f"doc_id long, text string, parts {token_counts.SECTIONS_TYPE}"


@pytest.fixture(scope="module")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary.read(
        spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    )


@pytest.fixture(scope="module")
def offsets():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens, tokenizer.post_processor = True, None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def assert_token_attribution(row: dict, spans: list[tuple], rule: str) -> None:
    def contains_token(section: dict, span: tuple) -> bool:
        pos = {"first": span[0], "middle": sum(span) // 2, "last": span[1] - 1}[rule]
        return section["start"] <= pos < section["end"]

    assert row["n_tokens"] == len(spans)
    unattributed = [
        span
        for span in spans
        if not any(contains_token(s, span) for s in row["sections"])
    ]
    assert row["n_unattributed"] == len(unattributed)
    for section in row["sections"]:
        attributed = [span for span in spans if contains_token(section, span)]
        crossing = [
            span
            for span in attributed
            if span[0] < section["start"] or span[1] > section["end"]
        ]
        assert (section["n_tokens"], section["n_crossing"]) == (
            len(attributed),
            len(crossing),
        )


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_attributes_tokens_to_arbitrary_sections_by_rule(
    spark, vocabulary, offsets, rule
):
    rng = random.Random(0)
    fragments = [
        "international",
        " the",
        " ",
        "\n\n",
        "北京",
        "😀",
        "é",
        "<|endoftext|>",
        "1234",
        "'s",
    ]
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=20)) for _ in range(60)),
    ]
    bounds = [None, *range(-3, 110)]
    rows = [
        (
            doc_id,
            text,
            [("part", *rng.choices(bounds, k=2)) for _ in range(doc_id % 5)] or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    result = attribute_tokens(
        create_df(spark, rows * 2, SECTIONED_DOCS_SCHEMA),
        vocabulary,
        col("parts"),
        rule,
    )
    assert len(result := collect_records(result, "doc_id")) == 2 * len(rows)
    for row in result:
        assert len(row["sections"]) == len(row["parts"] or [])
        assert_token_attribution(row, offsets(row["text"]), rule)


def test_attributes_tokens_across_concatenated_fields(spark, vocabulary):
    df = create_df(
        spark,
        [("inter", None, "national law")],
        "title string, lead string, body string",
    )
    concat_df = token_counts.concat_fields(df, ["title", "lead", "body"], separator="")
    (row,) = (
        attribute_tokens(concat_df, vocabulary, col("sections")).toArrow().to_pylist()
    )
    section_counts = [
        (s["name"], s["n_tokens"], s["n_crossing"]) for s in row["sections"]
    ]
    assert (row["n_tokens"], section_counts) == (
        2,
        [("title", 0, 0), ("lead", 0, 0), ("body", 2, 1)],
    )


def test_handles_long_texts_extra_columns_and_empty_input(spark, vocabulary):
    texts = [" " * 1_200_000 + "a", " word" * 600_000]
    docs = corpora.with_clashing_columns(create_df(spark, list(enumerate(texts))))
    result = attribute_tokens(docs, vocabulary).toArrow().sort_by("doc_id")
    assert result["n_tokens"].to_pylist() == [1_200_000, 600_000]
    assert corpora.preserves_clashing_columns(result)
    assert attribute_tokens(docs.limit(0), vocabulary).isEmpty()


def test_tokens_per_line_matches_reference_on_corpus(spark, offsets):
    texts = dict(
        corpora.read_table_rows("documents", "doc_id", "text", scale="sf0.001")
    )
    result = collect_records(
        jobs.tokens_per_line(spark, corpora.data_folder("sf0.001")), "doc_id"
    )
    assert len(result) == len(texts)
    for row in result:
        text = texts[row["doc_id"]]
        assert [
            text[s["start"] : s["end"]] for s in row["sections"]
        ] == text.splitlines(True)
        assert_token_attribution(row, offsets(text), "middle")
