"""Tests for file ingestion, directory listing, dictionaries, model persistence and stage restarts."""

import pytest
from pyarrow import fs

from tests import plain
from tests.support import (
    Tables,
    assert_rows,
    collect_records,
    collect_rows,
    stored,
    summary,
    read_text_lines,
)
from topicmill.jobs import ingest
from topicmill.operators import lexicon
from topicmill.plans.stages import StageRunner
from topicmill.sources import sinks
from topicmill.sources.tree import list_folder


def readable(tables):
    return {
        path: data for path, _, data in tables.rows("news_files") if data is not None
    }


@pytest.fixture
def tree(built, tmp_path):
    root = tmp_path / "news tree"
    for path, content in readable(built).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    (root / "empty folder").mkdir()
    return root


def test_consolidation_round_trip(spark, tables, tmp_path):
    articles = [plain.parse_article(*file) for file in readable(tables).items()]
    assert_rows(ingest.news_consolidate(spark, tables.path, str(tmp_path)), articles)
    assert sorted(read_text_lines(tmp_path / "merged")) == sorted(
        map("\t".join, articles)
    )
    unreadable_paths = {
        row["file_path"] for row in stored(tmp_path / "unreadable", "file_path")
    }
    assert unreadable_paths == {file[0] for file in tables.rows("news_files")} - set(
        readable(tables)
    )
    assert summary(tmp_path)["succeeded"]


def test_consolidation_accepts_directory_or_file_and_overwrites_output(
    spark, built, tree, tmp_path
):
    out_dir = str(tmp_path / "out")
    articles = [plain.parse_article(*file) for file in readable(built).items()]
    assert_rows(ingest.news_consolidate(spark, "", out_dir, str(tree)), articles)
    single_file_df = ingest.news_consolidate(spark, "", out_dir, str(tree / "top.txt"))
    assert collect_rows(single_file_df) == [("top.txt", "no section\tand a tab ")]


def test_consolidation_reports_failure(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.news_consolidate(spark, "", str(tmp_path), str(tmp_path / "absent"))
    assert not summary(tmp_path)["succeeded"]


def test_tree_listing_includes_hidden_and_empty_files(spark, built, tree):
    files_df = ingest.list_file_tree(spark, f"{tree}/").drop("content_md5")
    assert_rows(
        files_df,
        [(p, p.split("/")[-1], len(data)) for p, data in readable(built).items()],
    )


def test_encoding_audit(spark, tables, tmp_path):
    section_stats, faulty_paths = {}, []
    for path, _, data in tables.rows("news_files"):
        text = (data or b"").decode("gbk", "replace")
        n_invalid = text.count("\N{REPLACEMENT CHARACTER}")
        file_stats = (
            1,
            data is None,
            data == b"",
            n_invalid > 0,
            n_invalid,
            len(text) - n_invalid,
        )
        section_stats.setdefault(path.split("/")[0] if "/" in path else "", []).append(
            file_stats
        )
        faulty_paths += [path] * (data is None or n_invalid > 0)
    expected = [
        (section, *map(sum, zip(*stats))) for section, stats in section_stats.items()
    ]
    assert_rows(ingest.encoding_audit(spark, tables.path, str(tmp_path)), expected)
    assert [
        row["file_path"] for row in stored(tmp_path / "faulty", "file_path")
    ] == sorted(faulty_paths)


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    files = {
        "a b.txt": [f" line {n}\rstill {n}　" for n in range(300)],
        "a!.txt": ["", "", "same", "same"],
        "a+.txt": [],
        "a-.txt": ["\ufeffmarked"] * 90,
        "b.txt": ["last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        numbered_df = ingest.list_corpus_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(numbered_df, list(enumerate(map(plain.strip, sum(files.values(), [])))))


def test_dictionary_merge_is_incremental_and_idempotent(spark, built, tmp_path):
    entries = built.rows("dict_entries")
    out_dir = tmp_path / "out"
    first_batch = Tables.write(tmp_path / "first", dict_entries=entries[:105])
    second_batch = Tables.write(tmp_path / "second", dict_entries=entries[105:])
    for batch in (first_batch, second_batch):
        ingest.merge_dictionaries(spark, batch.path, str(out_dir))
    before_replay = stored(out_dir / "lexicon", "entry_id")
    merged_df = ingest.merge_dictionaries(spark, first_batch.path, str(out_dir))
    assert_rows(
        merged_df,
        [(term, *entry) for term, entry in plain.lexicon(built).entries.items()],
    )
    assert stored(out_dir / "lexicon", "entry_id") == before_replay


def test_dictionary_file_has_optional_frequency_and_tag(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        "甲乙\n丙 12\nBlue Bay 3 ns\r\n丁 nr\n戊 -1\n\n"
    )
    entries_df = lexicon.read_dictionary(spark, str(tmp_path / "words.txt"), "mine", 10)
    assert [
        (e["term"], e["freq"], e["word_tag"])
        for e in collect_records(entries_df, "entry_id")
    ] == [
        ("甲乙", None, None),
        ("丙", 12, None),
        ("Blue Bay", 3, "ns"),
        ("丁", None, "nr"),
        ("戊", -1, None),
        (None, None, None),
    ]


def test_load_model_rejects_partially_written_model(spark, tmp_path):
    path = str(tmp_path)
    sinks.write_table(spark.range(3), f"{path}/first")
    with pytest.raises(sinks.IncompleteModelError):
        sinks.load_model(spark, path)
    sinks.save_model(path, first=spark.range(3), second=spark.range(4))
    assert sinks.load_model(spark, path)["second"].count() == 4
    sinks.write_table(spark.range(5), f"{path}/first")
    with pytest.raises(sinks.IncompleteModelError):
        sinks.load_model(spark, path)


def test_stages_rerun_only_when_inputs_or_settings_change(spark, tmp_path):
    source = tmp_path / "input.txt"
    source.write_text("one")

    def run_stages(setting_a: int, setting_b: int) -> list[str]:
        executed_stages = []

        def write_stage(path: str) -> None:
            executed_stages.append(path.split("/")[-1])
            sinks.write_table(spark.range(1), path)

        runner = StageRunner(spark, str(tmp_path / "out"), [str(source)])
        runner.run("a", write_stage, setting=setting_a)
        runner.run("b", write_stage, setting=setting_b)
        return executed_stages

    assert [run_stages(1, 1), run_stages(1, 1), run_stages(1, 2), run_stages(2, 2)] == [
        ["a", "b"],
        [],
        ["b"],
        ["a", "b"],
    ]
    source.write_text("other")
    assert run_stages(2, 2) == ["a", "b"]


def test_large_directory_is_listed_in_bounded_batches(tmp_path):
    for i in range(25):
        (tmp_path / f"{i}.txt").touch()
    batches = list(list_folder(fs.LocalFileSystem(), str(tmp_path), 10))
    assert [len(batch) for batch in batches] == [10, 10, 5]
    assert len({path for batch in batches for path in batch["path"].to_pylist()}) == 25
