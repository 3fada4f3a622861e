"""List and read directory trees with one document per file.

Spark's built-in file sources skip empty files and names that start with a dot or an underscore.
In a crawled tree those are valid documents, so tasks list and read the tree through Arrow instead.
"""

import os
import re
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substr, timestamp_micros

from topicmill.plans.workspace import (
    get_parallelism,
    materialize_with_metrics,
    task_count,
)
from topicmill.sources import folders

LISTING_SCHEMA = "path string, is_folder boolean, size long, modified_us long"
ENTRIES_PER_BATCH = 10_000
BYTES_PER_TASK = 128 << 20
# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 16 << 10


def file_system_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI that ``pyarrow.fs.FileSystem.from_uri`` accepts on any executor."""
    return re.sub(r"^s3[an]:", "s3:", folders.to_uri(spark, path))


def _to_record_batch(entries: list[fs.FileInfo]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": pa.array([entry.path for entry in entries], pa.string()),
            "is_folder": pa.array(
                [e.type == fs.FileType.Directory for e in entries], pa.bool_()
            ),
            "size": pa.array([entry.size or 0 for entry in entries], pa.int64()),
            "modified_us": pa.array(
                [(e.mtime_ns or 0) // 1000 for e in entries], pa.int64()
            ),
        }
    )


def list_folder(
    file_system: fs.FileSystem, folder: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a directory's entries in batches of at most ``batch_size``.

    Locally mounted directories are listed lazily. For other file systems, Arrow can only return
    the full listing at once.
    """
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            while paths := [entry.path for entry in islice(entries, batch_size)]:
                yield _to_record_batch(file_system.get_file_info(paths))
    else:
        entries = file_system.get_file_info(fs.FileSelector(folder))
        yield from (
            _to_record_batch(entries[start : start + batch_size])
            for start in range(0, len(entries), batch_size)
        )


def _list_files(
    spark: SparkSession, uri: str, root_info: fs.FileInfo
) -> tuple[DataFrame, int]:
    """List the files under ``root_info`` with a distributed breadth-first traversal.

    Returns the listing and its estimated read cost in bytes.
    """

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                yield from list_folder(file_system, folder, ENTRIES_PER_BATCH)

    level_dfs = [spark.createDataFrame(pa.table(_to_record_batch([root_info])))]
    n_folders = int(not root_info.is_file)
    cost_bytes = 0
    while n_folders:
        pending_df = level_dfs[-1].filter("is_folder").select("path")
        repartitioned_df = pending_df.repartition(
            min(get_parallelism(spark), n_folders), "path"
        )
        entries_df, n_folders, n_bytes = materialize_with_metrics(
            repartitioned_df.mapInArrow(list_folders, LISTING_SCHEMA),
            count_if("is_folder"),
            F.sum(col("size") + OPEN_COST_BYTES),
        )
        level_dfs.append(entries_df)
        cost_bytes += n_bytes or 0
    return reduce(DataFrame.unionByName, level_dfs).filter("not is_folder"), cost_bytes


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List files under ``root`` as ``(path, file_path, modified_at)``, repartitioned for reading.

    ``path`` is the path in Arrow's file system, and ``file_path`` is relative to the root. If
    ``root`` is a file, only that file is returned.
    """
    uri = file_system_uri(spark, root)
    file_system, path = fs.FileSystem.from_uri(uri)
    root_info = file_system.get_file_info(path)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(root)
    files_df, cost_bytes = _list_files(spark, uri, root_info)
    base_dir = path.rpartition("/")[0] if root_info.is_file else path.rstrip("/")
    return files_df.repartition(
        task_count(spark, cost_bytes, BYTES_PER_TASK), "path"
    ).select(
        "path",
        substr("path", lit(len(base_dir) + 2)).alias("file_path"),
        timestamp_micros("modified_us").alias("modified_at"),
    )


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read every file listed by ``list_tree`` as ``(file_path, modified_at, file_bytes)``.

    ``file_bytes`` is null for unreadable files.
    """
    uri = file_system_uri(spark, root)

    def read_bytes(file_system: fs.FileSystem, path: str) -> bytes | None:
        try:
            with file_system.open_input_stream(path, compression=None) as stream:
                return stream.read()
        except (FileNotFoundError, PermissionError):
            return None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(uri)
        for batch in batches:
            contents = [
                read_bytes(file_system, path) for path in batch["path"].to_pylist()
            ]
            metadata = batch.drop_columns("path")
            yield metadata.append_column("file_bytes", pa.array(contents, pa.binary()))

    return list_tree(spark, root).mapInArrow(
        read_files, "file_path string, modified_at timestamp, file_bytes binary"
    )
