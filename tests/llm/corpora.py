"""Small synthetic corpora with injected duplicates and a full range of edge-case rows."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicmill.plans.blocks import arrow_schema

DOCS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "_result",
    "_doc_id",
    "_spans",
    "_earlier",
    "_source",
    "bucket",
    "start",
    "key",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "naïve café 北京 😀",
    "  padded text \n",
    "\0",
]


def create_df(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCS_SCHEMA
) -> DataFrame:
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def preserves_clashing_columns(table: pa.Table) -> bool:
    return all(set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS)


def data_folder(scale: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def read_table_rows(name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    table = pq.read_table(f"{data_folder(scale)}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def words(rng: random.Random, n: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def prose(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(words(rng, n, vocabulary))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(tokens)


def repetitive_corpus(seed: int = 0) -> list[tuple[int, str | None]]:
    """Generate exact and near duplicates, overlaps, periodic text and boilerplate, with sparse IDs."""
    rng = random.Random(seed)
    long_text = prose(rng, 30_000)
    boilerplate = prose(rng, 70)
    phrase = prose(rng, 7)
    base_words = words(rng, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(rng, long_text, 40),
        " ".join(base_words),
    ]
    texts += ["\n\t ".join(base_words), " ".join(base_words).upper()]
    texts += [apply_random_edits(rng, " ".join(base_words), n) for n in (1, 3, 10, 30)]
    for _ in range(30):
        start = rng.randrange(500)
        length = rng.choice([12, 13, 14, 49, 50, 51, 90])
        texts.append(
            " ".join(words(rng, 9) + base_words[start : start + length] + words(rng, 9))
        )
    texts += [
        f"{prose(rng, rng.randrange(40))} {boilerplate} {prose(rng, 30)}"
        for _ in range(60)
    ]
    texts += [
        f"{phrase} " * n + prose(rng, 5) + f" {phrase}" * n for n in (2, 3, 9, 40, 41)
    ]
    texts += ["again " * n for n in (12, 13, 50, 700)]
    texts += [f"{'x' * 200_000} {prose(random.Random(1), 60)}"] * 2
    texts += [prose(rng, 150, vocabulary=2) for _ in range(20)]
    texts += [prose(rng, 200) for _ in range(20)]
    ids = rng.sample(range(-(2**40), 2**62), len(texts) - 2) + [-5, 0]
    return list(zip(ids, texts))
