"""Hash partitioning and grouping of small integer records, one per word of a corpus.

One Spark row per word would take several times the space of the text. Instead, each task packs its
records into one compressed block per bucket, and Spark shuffles and groups the blocks.
"""

import math
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from topicmill.kernels.arrow import to_batch
from topicmill.llm.chunks import Columns, map_chunks, is_run_start, runs
from topicmill.llm.words import mix
from topicmill.plans.blocks import arrow_schema

BLOCKS_SCHEMA = "bucket int, block binary"
RECORDS_PER_BUCKET = 1_000_000
BUCKETS_PER_TASK = 4
# Maximum number of blocks per batch of records. More buckets than this need a multi-hop shuffle.
FAN_OUT = 1024
# A low estimate, including the separator. Texts of one-letter words double the bucket size.
BYTES_PER_WORD = 4

# An int64 array of shape (n_fields, n_records).
Records = np.ndarray


def compress_records(records: Records) -> bytes:
    """XOR-delta encode and zstd-compress records, so slowly changing fields take little space."""
    deltas = np.array(records, "<i8", order="C")
    deltas[:, 1:] ^= records[:, :-1]
    planes = deltas.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return bytes([len(records)]) + zstandard.compress(planes.tobytes(), 1)


def unpack(block: bytes) -> Records:
    """Decompress a block produced by ``compress_records``."""
    planes = np.frombuffer(zstandard.decompress(block[1:]), np.uint8).reshape(
        block[0], 8, -1
    )
    deltas = planes.transpose(0, 2, 1).copy().view("<i8")[..., 0]
    return np.bitwise_xor.accumulate(deltas, axis=1)


def estimate_words(texts: DataFrame) -> int:
    """Estimate the total word count of the texts, for sizing buckets."""
    return (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) // BYTES_PER_WORD


def plan_buckets(spark: SparkSession, amount: int, per_bucket: int) -> tuple[int, int]:
    """Return ``(n_buckets, n_tasks)`` for ``amount``, with buckets split evenly across tasks."""
    min_buckets = max(math.ceil(amount / per_bucket), 1)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, math.ceil(min_buckets / BUCKETS_PER_TASK))
    return n_tasks * math.ceil(min_buckets / n_tasks), n_tasks


@dataclass(frozen=True)
class Exchange:
    """Shuffles records into buckets, keyed by their first field.

    Subclasses avoid skew from hot keys by overriding ``combine`` and ``route``.
    """

    n_buckets: int
    n_tasks: int

    @classmethod
    def sized(cls, spark: SparkSession, n_records: int):
        """Create an exchange with enough buckets to bound each one's share of ``n_records``."""
        return cls(*plan_buckets(spark, n_records, RECORDS_PER_BUCKET))

    def combine(self, records: Records) -> Records:
        """Apply a map-side combine to a batch of records. A no-op by default."""
        return records

    def route(self, records: Records) -> np.ndarray:
        """Return the partition key that determines each record's bucket."""
        return records[0]

    def _strides(self) -> list[int]:
        """Return the number of buckets that one block covers at each hop."""
        strides = [1]
        while strides[0] * FAN_OUT < self.n_buckets:
            strides.insert(0, strides[0] * FAN_OUT)
        return strides

    def send(self, records: Records, hop: int = 0) -> Columns:
        """Partition a batch of records into compressed blocks, as ``BLOCKS_SCHEMA`` columns."""
        records = self.combine(records)
        stride = self._strides()[hop]
        ranges = (mix(self.route(records)) % np.uint64(self.n_buckets)).astype(
            np.int64
        ) // stride
        order = np.argsort((ranges % FAN_OUT).astype(np.uint16), kind="stable")
        records = records.take(order, axis=1)
        ranges = ranges[order]
        buckets, blocks = [], []
        for start, length in zip(*runs(is_run_start(ranges))):
            blocks.append(compress_records(records[:, start : start + length]))
            base = int(ranges[start]) * stride
            # Any bucket in the range can forward the block, so choose one by checksum.
            buckets.append(
                base + zlib.crc32(blocks[-1]) % min(stride, self.n_buckets - base)
            )
        return {
            "bucket": np.array(buckets, np.int32),
            "block": pa.array(blocks, pa.binary()),
        }

    def scatter(
        self, texts: DataFrame, map_fn: Callable[[pa.RecordBatch], Records]
    ) -> DataFrame:
        """Map ``(doc_id, text)`` chunks to records and pack them into ``BLOCKS_SCHEMA`` rows."""
        # Sort so that a retried task produces identical blocks.
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        return map_chunks(
            sorted_texts, lambda chunk: [self.send(map_fn(chunk))], BLOCKS_SCHEMA
        )

    def gather(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[Records], Iterable[Columns]],
        ddl: str,
    ) -> DataFrame:
        """Shuffle records to their final buckets and apply ``reduce_fn`` to each bucket."""
        for hop in range(1, len(self._strides())):
            blocks = self._each_bucket(
                blocks,
                lambda records, hop=hop: [self.send(records, hop)],
                BLOCKS_SCHEMA,
            )
        return self._each_bucket(blocks, reduce_fn, ddl)

    def _each_bucket(
        self,
        blocks: DataFrame,
        reduce_fn: Callable[[Records], Iterable[Columns]],
        ddl: str,
    ) -> DataFrame:
        schema = arrow_schema(ddl)

        def reduce_bucket(bucket: pa.Table) -> pa.Table:
            records = np.hstack(
                [unpack(block) for block in sorted(bucket["block"].to_pylist())]
            )
            return pa.Table.from_batches(
                [padded(cols, schema) for cols in reduce_fn(records)], schema
            )

        partitioned = blocks.repartitionById(self.n_tasks, "bucket")
        return partitioned.groupBy("bucket").applyInArrow(reduce_bucket, ddl)


def padded(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling missing schema columns with nulls."""
    nulls = pa.nulls(len(next(iter(columns.values()))))
    return to_batch(dict.fromkeys(schema.names, nulls) | columns, schema)


def find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the sorted indices of all keys that occur more than once."""
    order = np.argsort(keys)
    is_start = is_run_start(keys[order])
    return np.sort(order[~(is_start & np.roll(is_start, -1))])


class EarlierDocFinder(Exchange):
    """Finds an earlier document with the same key for ``(key..., doc_id, position)`` records."""

    @staticmethod
    def followers(records: Records) -> tuple[np.ndarray, np.ndarray]:
        """Find the records whose key also occurs with a smaller ``doc_id``.

        Returns their indices and, for each, the index of the key's earliest record.
        """
        order = find_duplicate_indices(records[0])
        order = order[np.lexsort(records[::-1, order])]
        starts, lengths = runs(is_run_start(*records[:-2, order]))
        earliest_idx = np.repeat(order[starts], lengths)
        is_later_doc = records[-2, order] != records[-2, earliest_idx]
        return order[is_later_doc], earliest_idx[is_later_doc]

    def combine(self, records: Records) -> Records:
        """Salt keys that repeat across the documents of a batch, to avoid skew.

        Only the earliest document keeps the original key; later ones are matched to it under a
        salted key. However many documents share a key, its bucket receives one per batch.
        """
        duplicate_idx, earliest_idx = self.followers(records)
        salted = records[:, earliest_idx]
        salted[0] ^= mix(salted[-2]).view(np.int64)
        combined = np.hstack([records, salted[:, is_run_start(earliest_idx)]])
        combined[0, duplicate_idx] = salted[0]
        return combined
