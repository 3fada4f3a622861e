"""Test the corpus pipeline by validating each stage against the previous stage's output."""

import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute_force, corpora
from tests.support import collect_rows, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def out_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    corpus_pipeline.run(spark, corpora.data_folder(), str(path))
    return path


def read_texts(stage_dir) -> dict[int, str]:
    rows = stored(stage_dir, "doc_id")
    assert all(
        list(row) == COLUMNS and row["n_chars"] == len(row["text"]) for row in rows
    )
    return {row["doc_id"]: row["text"] for row in rows}


def test_quality_stage_drops_low_quality_and_keeps_clean_documents(out_dir):
    output_texts = read_texts(out_dir / "quality")
    labels = corpora.read_table_rows("labels", "doc_id", "quality")
    assert (
        output_texts.items()
        <= dict(corpora.read_table_rows("documents", "doc_id", "text")).items()
    )
    assert sum(
        (doc_id in output_texts) == label for doc_id, label in labels
    ) >= 0.98 * len(labels)


def test_keeps_first_document_per_duplicate_group(out_dir):
    input_texts = read_texts(out_dir / "quality")
    expected_ids = set(
        brute_force.components(
            input_texts, brute_force.jaccard_links(input_texts.items())
        ).values()
    )
    assert len(expected_ids) < len(input_texts)
    assert read_texts(out_dir / "near_copies") == {
        doc_id: input_texts[doc_id] for doc_id in expected_ids
    }


def test_removes_repeated_phrases(out_dir):
    input_texts = read_texts(out_dir / "near_copies")
    output_texts = read_texts(out_dir / "repeated_phrases")
    for doc_id, removed in brute_force.repeated_positions(
        input_texts.items(), 13
    ).items():
        expected_words = [
            word
            for pos, word in enumerate(brute_force.split(input_texts[doc_id]))
            if pos not in removed
        ]
        assert brute_force.split(output_texts.get(doc_id)) == expected_words


def test_removes_benchmark_passages_and_preserves_clean_documents(out_dir):
    def extract_ngrams(text: str | None) -> set[tuple]:
        return set(brute_force.windows(brute_force.normalised_words(text), 10))

    input_texts = read_texts(out_dir / "repeated_phrases")
    output_texts = read_texts(out_dir / "decontamination")
    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in corpora.read_table_rows("benchmark", "text")
        )
    )
    assert output_texts != input_texts
    for doc_id, text in input_texts.items():
        assert not extract_ngrams(output_texts.get(doc_id)) & benchmark_ngrams
        assert extract_ngrams(text) & benchmark_ngrams or output_texts[doc_id] == text


def test_mix_upsamples_cleaned_documents_and_rerun_skips_completed_stages(
    spark, out_dir
):
    input_texts = read_texts(out_dir / "decontamination")
    part_files = set(out_dir.rglob("part-*"))
    result = corpus_pipeline.run(spark, corpora.data_folder(), str(out_dir))
    assert set(out_dir.rglob("part-*")) == part_files
    copy_counts = Counter(collect_rows(result.select("doc_id", "text")))
    assert copy_counts.keys() <= input_texts.items() and set(copy_counts.values()) == {
        1,
        2,
    }
    n_output_words = sum(n * len(text.split()) for (_, text), n in copy_counts.items())
    n_input_words = sum(len(text.split()) for text in input_texts.values())
    assert n_output_words == pytest.approx(1.5 * n_input_words, rel=0.1)


@pytest.mark.parametrize("n_copies", [0, 2])
def test_handles_edge_case_rows_and_empty_corpus(spark, tmp_path, n_copies):
    for name in ("labels", "benchmark"):
        shutil.copy(f"{corpora.data_folder('sf0.001')}/{name}.parquet", tmp_path)
    texts = [*corpora.EDGE_CASE_TEXTS, "long " * 100_000]
    ids = [None, *range(-len(texts), -1)]
    columns = {"doc_id": ids, "text": texts, "source": pa.nulls(len(ids), pa.string())}
    columns |= dict.fromkeys(["score", "row", "n_removed", "rate"], ["mine"] * len(ids))
    table = pa.table(columns)
    input_table = pa.concat_tables([table[:0], *[table] * n_copies])
    pq.write_table(input_table, tmp_path / "documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path)).drop("copy")
    assert set(collect_rows(result)) == set(collect_rows(table) * n_copies)
