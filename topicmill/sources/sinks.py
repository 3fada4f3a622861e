"""Writers for job outputs. Each writer overwrites its previous output on a rerun."""

import json
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicmill.plans.workspace import run_concurrently
from topicmill.sources import folders

log = logging.getLogger(__name__)


class IncompleteModelError(RuntimeError):
    """Raised when a model directory is missing a table or mixes tables from different saves."""


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet and return a DataFrame that reads them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_lines(rows: DataFrame, line_col: Column | str, path: str) -> None:
    """Write one unquoted UTF-8 line per row, preserving row order across files sorted by name."""
    rows.select(line_col).write.mode("overwrite").text(path)


def write_summary(spark: SparkSession, out_dir: str, **metrics) -> None:
    """Log a job's summary metrics and write them to ``summary`` as a single JSON line."""
    summary_json = json.dumps(metrics)
    log.info("%s: %s", out_dir, summary_json)
    write_lines(
        spark.range(1, numPartitions=1), lit(summary_json), f"{out_dir}/summary"
    )


def _build_manifest(spark: SparkSession, path: str, table_names: list[str]) -> str:
    """Return each table's file names as JSON. They are unique per write, so they identify a save."""
    return json.dumps(
        {
            name: folders.list_child_names(spark, f"{path}/{name}")
            for name in table_names
        }
    )


def save_model(path: str, **tables: DataFrame) -> None:
    """Write a model's tables, then a manifest of their files that marks the save as complete."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        *(partial(write_table, tables[name], f"{path}/{name}") for name in tables),
    )
    manifest = lit(_build_manifest(spark, path, list(tables)))
    write_lines(spark.range(1, numPartitions=1), manifest, f"{path}/manifest")


def load_model(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load a model's tables keyed by name, raising ``IncompleteModelError`` for a partial save."""
    manifest = None
    if folders.exists(spark, f"{path}/manifest"):
        manifest = spark.read.text(f"{path}/manifest").first()
    if manifest is None:
        raise IncompleteModelError(f"the model in {path} has no manifest")
    table_names = list(json.loads(manifest.value))
    if manifest.value != _build_manifest(spark, path, table_names):
        raise IncompleteModelError(
            f"the files of the model in {path} differ from its manifest"
        )
    return {name: spark.read.parquet(f"{path}/{name}") for name in table_names}
