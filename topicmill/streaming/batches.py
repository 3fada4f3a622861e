"""Micro-batch processing with idempotent writes to Parquet tables."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from topicmill.kernels.arrow import to_numpy
from topicmill.plans.workspace import get_parallelism, setting
from topicmill.sources import folders

MergeFn = Callable[[DataFrame], DataFrame]

# Keeps state on executor disks; the default state store holds all of it on the heap.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, out_dir: str
) -> None:
    """Process all available data and stop. Later calls resume from the ``out_dir`` checkpoint."""
    writer = writer.option("checkpointLocation", f"{out_dir}/checkpoint").trigger(
        availableNow=True
    )
    with setting(
        spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER
    ):
        query = writer.start()
    query.awaitTermination()


def for_each_batch(
    stream_df: DataFrame,
    out_dir: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_fn`` on each available micro-batch. A restart may replay the last batch."""
    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_fn),
        out_dir,
    )


def repartition_batch(batch_df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a micro-batch by key across all cores, since it may come from a single file."""
    return batch_df.repartition(get_parallelism(batch_df.sparkSession), partition_key)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key. No watermark is set, so duplicates may arrive arbitrarily late.

    Spark shuffles all rows to its state store, so each Arrow batch is deduplicated locally first.
    Otherwise a heavily repeated key would skew the shuffle and overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(to_numpy(batch[key]), return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def sum_by_key(*keys: str) -> MergeFn:
    """Return a merge function that sums all value columns per key."""

    def merge(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, "batch")]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge


def latest_by_key(keys: Sequence[str], order_by: Sequence[str] = ("batch",)) -> MergeFn:
    """Return a merge function that keeps the latest row per key by ``order_by`` (nulls first)."""

    def merge(df: DataFrame) -> DataFrame:
        row = struct(*(name for name in df.columns if name != "batch"))
        return (
            df.groupBy(*keys)
            .agg(max_by(row, struct(*order_by)).alias("row"))
            .select("row.*")
        )

    return merge


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one write-once ``batch=N`` directory per micro-batch.

    Without ``fold``, the table is the union of all batches. With it, each batch stores only a delta
    and ``fold`` merges on read, so write cost scales with batch size rather than table size. Every
    ``snapshot_every`` batches, a full snapshot is written instead, and reads start from it.
    A run deletes the directories it wrote itself once two snapshots have superseded them.

    If ``partition`` is set, each batch is partitioned by that column, which enables partition
    pruning.
    """

    spark: SparkSession
    path: str
    schema: str
    fold: MergeFn | None = None
    snapshot_every: int = 20
    partition: str | None = None
    _written: list[int] = field(default_factory=list, init=False)

    def _is_snapshot(self, batch_id: int) -> bool:
        return self.fold is not None and (batch_id + 1) % self.snapshot_every == 0

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed, as shown by its ``_SUCCESS`` marker."""
        return folders.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS")

    def _batches(
        self, before: int | None, is_start_batch: Callable[[int], bool]
    ) -> DataFrame:
        matches = (
            re.fullmatch(r"batch=(\d+)", name)
            for name in folders.list_child_names(self.spark, self.path)
        )
        paths = []
        for batch_id in sorted(
            (int(match[1]) for match in matches if match), reverse=True
        ):
            if (before is None or batch_id < before) and self.has(batch_id):
                paths.append(self._folder(batch_id))
                if is_start_batch(batch_id):
                    break
        reader = self.spark.read.schema(f"{self.schema}, batch long")
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def changes(self, before: int | None = None) -> DataFrame:
        """Return unmerged rows with their ``batch``, starting from the latest snapshot if any."""
        return self._batches(before, self._is_snapshot)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state prior to batch ``before``."""
        return (
            self.fold(self.changes(before))
            if self.fold
            else self.changes(before).drop("batch")
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Return only the latest batch, for small tables that every batch rewrites in full."""
        return self._batches(before, lambda _: True).drop("batch")

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, skipping it if it is already committed."""
        if self.has(batch_id):
            return
        if self._is_snapshot(batch_id):
            df = df.withColumn("batch", lit(batch_id))
            df = self.fold(self.changes(batch_id).unionByName(df))
        if self.partition:
            writer = df.hint("rebalance", self.partition).write.partitionBy(
                self.partition
            )
        else:
            writer = df.write
        writer.mode("overwrite").parquet(self._folder(batch_id))
        folders.touch(self.spark, f"{self._folder(batch_id)}/_SUCCESS")
        oldest_retained_id = batch_id - self.snapshot_every
        while (
            self._is_snapshot(batch_id)
            and self._written
            and self._written[0] < oldest_retained_id
        ):
            folders.remove(self.spark, self._folder(self._written.pop(0)))
        self._written.append(batch_id)
