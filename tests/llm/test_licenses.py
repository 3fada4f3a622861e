"""Tests for license detection. All copyright holders here are fictional."""

import textwrap

from tests.llm import corpora
from tests.llm.corpora import create_df
from tests.support import collect_records, collect_rows
from topicmill.llm import jobs
from topicmill.llm.license_texts import (
    MIT,
    MPL_HEADER,
    LICENSE_TEXTS,
    iter_license_texts,
)
from topicmill.llm.licenses import scan_licenses

LICENSES_SCHEMA = "license_id string, text string"


def scan(spark, texts: list, licenses_df=None) -> list[dict]:
    docs_df = corpora.with_clashing_columns(create_df(spark, list(enumerate(texts))))
    return collect_records(
        scan_licenses(docs_df.selectExpr("*", "1 AS lines"), licenses_df), "doc_id"
    )


def test_identifies_every_known_license_text(spark):
    license_ids, texts = zip(*iter_license_texts())
    assert tuple(row["license_id"] for row in scan(spark, texts)) == license_ids


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    variants = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Example Ltd\r\n{MIT}",
        f"© Someone\r{MIT.upper()}",
        MIT.replace('"', "“")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "),
        *(textwrap.indent(textwrap.fill(MIT, width), " * ") for width in range(15, 80)),
    ]
    assert {row["license_id"] for row in scan(spark, variants)} == {"MIT"}
    bulleted_text = (
        LICENSE_TEXTS["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* ")
    )
    (record,) = scan(
        spark, [f"Copyright 2001 Nobody\nAll rights reserved.\n{bulleted_text}"]
    )
    assert record["license_id"] == "BSD-2-Clause"


def test_modified_license_terms_do_not_match(spark):
    modified_texts = [
        MIT.replace("free of charge", "for a fee"),
        f"{MIT} Not for evil.",
        MIT[:-30],
    ]
    modified_texts.append("This is not released under the MIT License.")
    assert [row["license_ids"] for row in scan(spark, modified_texts)] == [[]] * 4


def test_detects_notices_at_end_of_long_text(spark):
    (record,) = scan(
        spark, ["prose\n" * 200_000 + f"{MPL_HEADER}\n# SPDX-License-Identifier: ISC"]
    )
    assert (record["license_id"], record["license_ids"]) == (None, ["ISC", "MPL-2.0"])


def test_handles_edge_cases_in_documents_and_license_table(spark, no_broadcast):
    license_rows = [("B", "Ours."), ("A", "ours"), ("C", None), ("D", "!"), (None, "x")]
    licenses_df = create_df(spark, license_rows, LICENSES_SCHEMA)
    records = scan(
        spark, [None, "", "***", "Copyright 2020 Nobody", "x", "OURS"], licenses_df
    )
    assert [row["license_id"] for row in records] == [None] * 5 + ["A"]
    assert [row["digest"] is None for row in records] == [True] * 4 + [False] * 2
    duplicates_df = create_df(spark, [(1, "ours"), (1, "ours"), (None, "ours")])
    result = collect_rows(
        scan_licenses(duplicates_df, licenses_df).select("doc_id", "license_id")
    )
    assert sorted(result, key=str) == [(1, "A"), (None, "A")]
    assert scan_licenses(create_df(spark, []), licenses_df).isEmpty()


def test_detects_corpus_notices_without_python_udfs(spark):
    result = jobs.license_scan(spark, corpora.data_folder())
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan
    licenses_by_doc = dict(collect_rows(result.select("doc_id", "license_ids")))
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "MIT": "Released under the MIT License.",
    }
    for doc_id, text in corpora.read_table_rows("documents", "doc_id", "text"):
        for license_id, notice in notices.items():
            assert (license_id in licenses_by_doc[doc_id]) == (
                notice in text.split("\n")
            )
