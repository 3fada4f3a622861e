"""Test job results against their reference SQL queries."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.support import assert_rows, collect_rows
from topicmill.llm import jobs, jobs_sql


@pytest.fixture(params=["odd rows", "sf0.01"])
def folder(request, tmp_path) -> str:
    if request.param != "odd rows":
        return corpora.data_folder(request.param)
    passage = corpora.prose(random.Random(0), 40)
    texts = [
        *corpora.EDGE_CASE_TEXTS,
        passage,
        f"\v É {passage}\r\n end  ",
        passage.upper(),
        "ONE",
    ]
    for name, id_col, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", texts[:8]),
    ):
        table = pa.table({id_col: range(7, 7 + len(values)), "text": values})
        pq.write_table(table, tmp_path / f"{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.repeated_phrase_removal, jobs_sql.REPEATED_PHRASE_REMOVAL),
        (jobs.shingle_components, jobs_sql.SHINGLE_COMPONENTS),
        (jobs.benchmark_contamination, jobs_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = conn.sql(statement).to_arrow_table()
    result = job(spark, folder)
    assert result.columns == expected.column_names
    assert_rows(result, collect_rows(expected))
