"""Document blocks for iterative training over a corpus.

As in MLlib's ALS, a block is a single row that packs many documents into flat arrays and lists the
features they use. Blocks are transferred between the JVM and Python as raw bytes, and a training
pass can send each block only the model rows for its own features; see ``models``.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    shiftright,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicmill.functions import arrays
from topicmill.kernels.arrow import (
    to_array,
    build_list_array,
    lengths_to_offsets,
    slice_by_load,
    to_batch,
    to_numpy,
)
from topicmill.kernels.rows import DenseRows, SparseRows, rows_from_table
from topicmill.plans.ordering import POSITION_BITS
from topicmill.plans.workspace import materialize_with_metrics

BLOCK_SCHEMA = (
    "group int, n_docs long, n_entries long, longest long, features array<long>,"
    " doc_ids binary, offsets binary, columns binary, values binary"
)
# Per-block document state carried from one training pass to the next.
STATE_SCHEMA = "block_id int, state binary"
BLOCK_ENTRIES = 1_000_000
BLOCK_DOCS = 50_000
# Spark sends many blocks of a partition to Python at once, so repartition above this limit.
BLOCKS_PER_TASK = 2


class Block(NamedTuple):
    """Documents from a single group, with any ``state`` from the previous pass."""

    group: int
    doc_ids: np.ndarray
    rows: DenseRows | SparseRows
    block_id: int | None = None
    state: bytes | None = None

    @classmethod
    def of(cls, table: pa.Table) -> "Block":
        """Build a block from rows with a ``doc_id``, a vector and an optional shared ``group``."""
        group = table["group"][0].as_py() if "group" in table.column_names else 0
        return cls(
            group, to_numpy(table["doc_id"]).astype(np.int64), rows_from_table(table)
        )

    def encode(self) -> dict:
        """Serialize the block to the columns of a single ``BLOCK_SCHEMA`` row."""
        rows = self.rows
        is_dense = isinstance(rows, DenseRows)
        values = rows.matrix if is_dense else rows.values
        return {
            "group": [self.group],
            "n_docs": [len(rows)],
            "n_entries": [values.size],
            "longest": [rows.lengths.max()],
            "features": build_list_array(
                np.array([0, len(rows.features)]), rows.features
            ),
            "doc_ids": [self.doc_ids.tobytes()],
            "offsets": [None if is_dense else rows.offsets.tobytes()],
            "columns": [None if is_dense else rows.columns.tobytes()],
            "values": [values.tobytes()],
        }

    def leave(self, state: np.ndarray) -> dict:
        """Serialize ``state`` to the columns of a single ``STATE_SCHEMA`` row."""
        return {"block_id": [self.block_id], "state": [state.tobytes()]}

    @classmethod
    def decode(cls, batch: pa.RecordBatch | pa.Table, index: int) -> "Block":
        """Deserialize the block at row ``index``; the inverse of ``encode``."""

        def read_array(name: str, dtype: type) -> np.ndarray:
            return np.frombuffer(batch[name][index].as_buffer(), dtype)

        doc_ids = read_array("doc_ids", np.int64)
        values = read_array("values", np.float64)
        if batch["offsets"][index].is_valid:
            offsets = read_array("offsets", np.int64)
            columns = read_array("columns", np.int32)
            rows = SparseRows(
                batch["features"][index].values.to_numpy(), offsets, columns, values
            )
        else:
            rows = DenseRows(values.reshape(len(doc_ids), -1))
        optional_cols = (
            name for name in ("block_id", "state") if name in batch.schema.names
        )
        return cls(
            batch["group"][index].as_py(),
            doc_ids,
            rows,
            *(batch[n][index].as_py() for n in optional_cols),
        )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _split_into_blocks(table: pa.Table) -> list[pa.Table]:
    vectors = to_array(table["vec" if "vec" in table.column_names else "features"])
    row_sizes = np.maximum(
        vectors.value_lengths().to_numpy(), BLOCK_ENTRIES // BLOCK_DOCS
    )
    groups = (
        to_numpy(table["group"])
        if "group" in table.column_names
        else np.zeros(len(table))
    )
    boundaries = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(table)]
    return [
        table[start:end][block_slice]
        for start, end in zip(boundaries, boundaries[1:])
        for block_slice in slice_by_load(row_sizes[start:end], BLOCK_ENTRIES)
    ]


def _encode(block: Block) -> Iterator[dict]:
    yield block.encode()


def pack_blocks(
    vectors: DataFrame,
    map_fn: Callable[[Block], Iterable[dict]] = _encode,
    ddl: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Pack documents into blocks without a shuffle; rows of each ``group`` should be contiguous.

    Passing ``map_fn`` and ``ddl`` combines packing and ``map_blocks`` in a single step.
    """
    schema = arrow_schema(ddl)

    def iter_block_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending = []
        for batch in filter(len, batches):
            *complete, last = _split_into_blocks(
                pa.concat_tables([*pending, pa.table(batch)])
            )
            pending = [last]
            yield from complete
        yield from pending

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in iter_block_tables(batches):
            yield from (
                to_batch(columns, schema) for columns in map_fn(Block.of(table))
            )

    input_cols = [
        c
        for c in vectors.columns
        if c in ("doc_id", "group", "vec", "features", "values")
    ]
    return vectors.select(*input_cols).mapInArrow(pack_partition, ddl)


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[Block], Iterable[dict]], ddl: str
) -> DataFrame:
    """Apply ``map_fn`` to each block; it must yield column dicts that match the ``ddl`` schema."""
    schema = arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from (
                    to_batch(columns, schema)
                    for columns in map_fn(Block.decode(batch, index))
                )

    return blocks.mapInArrow(map_partition, ddl)


class HeldBlocks:
    """Blocks that are materialized once, keyed by ``block_id``, and cached inside a ``with`` block.

    Blocks are repartitioned by ID at most once. States and model rows are then co-partitioned with
    them, so no training pass shuffles or rewrites the documents.
    """

    def __init__(self, blocks: DataFrame):
        partition_id = shiftright("block_id", POSITION_BITS).cast("int")
        materialized, partition_ids = materialize_with_metrics(
            blocks.withColumn("block_id", monotonically_increasing_id()),
            collect_list(partition_id),
        )
        partition_sizes = np.bincount(np.array(partition_ids, int))
        self._is_crowded = bool(partition_sizes.max(initial=0) > BLOCKS_PER_TASK)
        # Consecutive IDs give each block its own task, regardless of partition skew.
        offsets = arrays.array_literal(
            lengths_to_offsets(partition_sizes).tolist(), "int"
        )
        block_id = offsets[partition_id] + col("block_id") % (1 << POSITION_BITS)
        self.stored = materialized.withColumn("block_id", block_id.cast("int"))
        self.n_blocks = len(partition_ids)
        self._cached: dict[bool, DataFrame] | None = None

    def __enter__(self) -> "HeldBlocks":
        self._cached = {}
        return self

    def __exit__(self, *_) -> None:
        for df in self._cached.values():
            df.unpersist()
        self._cached = None

    def align(self, df: DataFrame, key: str = "block_id") -> DataFrame:
        """Co-partition ``df`` with the blocks, using the block ID in column ``key``.

        Each block has its own partition, so the data sorted per task does not grow with the corpus.
        """
        return df.repartitionById(max(self.n_blocks, 2), key).sortWithinPartitions(key)

    def rows(self, states: DataFrame | None = None, aligned: bool = False) -> DataFrame:
        """Return the blocks, joined with ``states`` if given and partitioned by ID if ``aligned``."""
        if states is not None:
            states = self.align(states.select("block_id", "state"))
            return self.rows(aligned=True).join(states.hint("merge"), "block_id")
        aligned = aligned or (self._is_crowded and self._cached is not None)
        if self._cached and aligned in self._cached:
            return self._cached[aligned]
        df = self.align(self.stored) if aligned else self.stored
        if self._cached is not None:
            self._cached[aligned] = df.persist()
            if aligned:
                # Spark only uses a cache's partitioning once the cache is materialized.
                df.write.format("noop").mode("append").save()
        return df
