"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import importlib
import pkgutil

import duckdb
import pytest

from tests.support import assert_rows, collect_rows
from topicmill import jobs
from topicmill.sources.tables import SCHEMAS


def find_jobs_with_sql():
    for module in pkgutil.iter_modules(jobs.__path__, "topicmill.jobs."):
        if module.name.endswith("_sql"):
            statements = vars(importlib.import_module(module.name))
            functions = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, job in functions.items():
                if callable(job) and name.upper() in statements:
                    yield pytest.param(job, statements[name.upper()], id=name)


@pytest.mark.parametrize("job, statement", list(find_jobs_with_sql()))
def test_job_matches_reference_sql(spark, tables, job, statement):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{tables.path}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statement).to_arrow_table()
    result_df = job(spark, tables.path)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, collect_rows(expected))
