"""Helpers for reading and writing test tables and comparing results."""

import json
import math
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from topicmill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
    "array<struct<word:string,word_tag:string>>": pa.list_(
        pa.struct({"word": pa.string(), "word_tag": pa.string()})
    ),
}


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet input tables."""

    folder: Path

    @classmethod
    def write(cls, folder: Path, **tables: list[tuple]) -> "Tables":
        folder.mkdir(exist_ok=True)
        for name, rows in tables.items():
            pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
        return cls(folder)

    @property
    def path(self) -> str:
        return str(self.folder)

    def rows(self, name: str) -> list[tuple]:
        columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
        table = pq.read_table(self.folder / f"{name}.parquet", columns=columns)
        return list(zip(*table.to_pydict().values()))

    def append(self, name: str, rows: list[tuple]) -> Path:
        """Append rows as a new Parquet file to a table stored as a directory."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(name, rows), file)
        return file


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    return df.toArrow().sort_by([(name, "ascending") for name in sort_cols]).to_pylist()


def stored(path: Path, *sort_cols: str) -> list[dict]:
    return (
        pq.read_table(path)
        .sort_by([(name, "ascending") for name in sort_cols])
        .to_pylist()
    )


def read_text_lines(folder: Path) -> list[str]:
    content = b"".join(file.read_bytes() for file in sorted(folder.glob("part-*")))
    return content.decode().split("\n")[:-1]


def summary(out_dir: Path) -> dict:
    (line,) = read_text_lines(out_dir / "summary")
    return json.loads(line)


def _is_close(actual, expected) -> bool:
    if isinstance(expected, (list, tuple)):
        same_length = actual is not None and len(actual) == len(expected)
        return same_length and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row: tuple) -> list[str]:
    return [
        str(value) for value in row if not isinstance(value, (float, list, type(None)))
    ]


def assert_rows(result, expected) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = result if isinstance(result, list) else collect_rows(result)
    actual, expected = sorted(actual, key=_row_sort_key), sorted(
        expected, key=_row_sort_key
    )
    assert len(actual) == len(expected)
    assert [pair for pair in zip(actual, expected) if not _is_close(*pair)][:3] == []
