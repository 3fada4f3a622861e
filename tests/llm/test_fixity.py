"""Tests for WARC archiving and fixity audits. The test pages and all corruption are synthetic."""

import gzip
import io
import random
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, substring_index

from tests.llm.corpora import data_folder, create_df, with_clashing_columns
from tests.support import collect_records, collect_rows, stored
from topicmill import cli
from topicmill.llm import fixity, jobs, warc

PAGES_SCHEMA = "url string, html string"
DATE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def member(number: int, body: bytes = b"x" * 2000) -> bytes:
    """Build a WARC record as an uncompressed gzip member, so equal-length bodies give equal sizes."""
    record = warc.format_record(f"https://example.org/{number:04d}", body, DATE)
    return gzip.compress(record, compresslevel=0, mtime=0)


MEMBER_SIZE = len(member(0))
ARCHIVE = b"".join(map(member, range(300)))


def write_replicas(root: Path, **files_by_replica: dict[str, bytes]) -> dict[str, str]:
    for replica, files in files_by_replica.items():
        (root / replica).mkdir()
        for name, content in files.items():
            (root / replica / f"{name}.warc.gz").write_bytes(content)
    return {replica: str(root / replica) for replica in files_by_replica}


def patch_bytes(content: bytes, offset: int, replacement: bytes) -> bytes:
    return content[:offset] + replacement + content[offset + len(replacement) :]


def collect_findings(spark, replica_dirs: dict[str, str]) -> set[tuple]:
    findings_df = fixity.audit_replicas(spark, replica_dirs)
    file_stem = substring_index("file", ".", 1)
    return set(
        collect_rows(
            findings_df.select("replica", file_stem, "offset", "status", "repair_from")
        )
    )


def test_pages_round_trip_through_archives(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        (f"https://example.org/{n}", rng.randbytes(n * 20).hex()) for n in range(100)
    ]
    pages += [pages[5], ("https://example.org/北京", "\r\n\r\nWARC/1.1\r\n\r\n")]
    pages.append(("https://example.org/long", rng.randbytes(3_000_000).hex()))
    input_df = create_df(
        spark, [*pages, (None, None), ("a b\r\nX: y", "")], PAGES_SCHEMA
    )
    archive_dir = str(tmp_path / "a")
    index_df = warc.write_archives(
        with_clashing_columns(input_df), archive_dir, file_bytes=2_000_000
    )
    records_df = warc.read_records(spark, archive_dir)
    expected = [*pages, ("about:blank", ""), ("a%20b%0D%0AX:%20y", "")]
    assert sorted(
        collect_rows(records_df.selectExpr("url", "string(payload)"))
    ) == sorted(expected)
    location_cols = ["file", "offset", "length"]
    assert sorted(collect_rows(records_df.select(location_cols))) == sorted(
        collect_rows(index_df.select(location_cols))
    )
    assert len(list(Path(archive_dir).iterdir())) == 4

    with pytest.raises(FileExistsError):
        warc.write_archives(input_df, archive_dir)
    assert not collect_findings(
        spark,
        {"a": archive_dir, "b": shutil.copytree(archive_dir, str(tmp_path / "b"))},
    )


@settings(deadline=None)
@given(
    st.integers(0, 8 * MEMBER_SIZE),
    st.integers(0, 3 * MEMBER_SIZE),
    st.binary(max_size=20),
)
def test_scan_covers_every_byte_and_recovers_after_corruption(
    offset, n_deleted, inserted
):
    content = (
        ARCHIVE[:offset] + inserted + ARCHIVE[offset + n_deleted : 12 * MEMBER_SIZE]
    )
    segments = list(warc.scan_file(io.BytesIO(content)))
    assert (
        b"".join(content[segment.offset :][: segment.length] for segment in segments)
        == content
    )
    intact_indices = [
        n
        for n in range(12)
        if (n + 1) * MEMBER_SIZE <= offset or n * MEMBER_SIZE >= offset + n_deleted
    ]
    assert {gzip.decompress(member(n)) for n in intact_indices} <= {
        segment.content for segment in segments
    }


def test_audit_locates_each_corruption_type(spark, tmp_path):
    replica_dirs = write_replicas(
        tmp_path,
        a={
            "one": patch_bytes(ARCHIVE, 7 * MEMBER_SIZE + 900, b"?"),
            "two": member(1),
            "stray": member(2),
        },
        b={
            "one": patch_bytes(ARCHIVE, 200 * MEMBER_SIZE, member(200, b"y" * 2000)),
            "two": member(1),
        },
        c={"one": ARCHIVE[: 298 * MEMBER_SIZE + 50], "hollow": b""},
    )
    assert collect_findings(spark, replica_dirs) == {
        ("a", "one", 7 * MEMBER_SIZE, "unreadable", "b"),
        ("a", "stray", 0, "extra", None),
        ("b", "one", 200 * MEMBER_SIZE, "altered", "a"),
        ("c", "one", 298 * MEMBER_SIZE, "unreadable", "a"),
        ("c", "one", 299 * MEMBER_SIZE, "missing", "a"),
        ("c", "two", 0, "missing", "a"),
        ("c", "hollow", 0, "unreadable", None),
    }


def test_two_replicas_with_different_record_order_are_disputed(spark, tmp_path):
    replica_dirs = write_replicas(
        tmp_path, a={"one": member(1) + member(2)}, b={"one": member(2) + member(1)}
    )
    expected = {
        (replica, "one", offset, "disputed", None)
        for replica in "ab"
        for offset in (0, MEMBER_SIZE)
    }
    assert collect_findings(spark, replica_dirs) == expected


def test_merkle_comparison_flags_only_the_differing_range(spark, tmp_path):
    intact_files = {"one": ARCHIVE, "two": ARCHIVE}
    replica_dirs = write_replicas(
        tmp_path,
        a=intact_files,
        b=intact_files | {"two": patch_bytes(ARCHIVE, 100_000, b"?")},
    )
    a_df, b_df = (
        warc.read_records(spark, path).withColumn("replica", lit(replica))
        for replica, path in replica_dirs.items()
    )
    levels = fixity.build_merkle_trees(a_df.union(b_df))
    assert len({root["sha256"] for root in collect_records(levels[0], "replica")}) == 2
    suspect_df = fixity.find_suspect_leaves(levels, 2).selectExpr(
        "file", "offset div 65536"
    )
    assert set(collect_rows(suspect_df)) == {("two.warc.gz", 1)}


def test_handles_empty_replicas(spark, tmp_path):
    empty_dir = str(tmp_path / "empty")
    assert warc.write_archives(create_df(spark, [], PAGES_SCHEMA), empty_dir).isEmpty()
    assert not collect_findings(spark, {"a": empty_dir, "b": empty_dir})
    replica_dirs = write_replicas(tmp_path, full={"one": member(1)}) | {
        "empty": empty_dir
    }
    assert collect_findings(spark, replica_dirs) == {
        ("empty", "one", 0, "missing", "full")
    }


def test_archive_and_audit_via_cli(spark, tmp_path):
    dir_a, dir_b, index_dir, findings_dir = (
        str(tmp_path / name) for name in ("a", "b", "index", "found")
    )
    data_dir = data_folder("sf0.001")
    cli.main(
        [
            "archive_pages",
            "--data-dir",
            data_dir,
            "--out-dir",
            dir_a,
            "--result",
            index_dir,
        ],
        [jobs],
    )
    (archive,) = Path(shutil.copytree(dir_a, dir_b)).iterdir()
    archive.write_bytes(archive.read_bytes()[:-1])
    cli.main(
        ["audit_archives", "--replicas", dir_a, dir_b, "--result", findings_dir], [jobs]
    )
    (finding,), last_record = (
        stored(findings_dir, "offset"),
        stored(index_dir, "offset")[-1],
    )
    assert (finding["replica"], finding["url"], finding["repair_from"]) == (
        dir_b,
        last_record["url"],
        dir_a,
    )
