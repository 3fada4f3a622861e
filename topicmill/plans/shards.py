"""Sharded sparse models that stay distributed between training passes.

Training rebuilds the model on every pass, so even one within the broadcast limit would go through
the driver repeatedly. Instead, features are hash-partitioned into shards and cells are shuffled as
arrays: one row from each block to each shard, where they are summed, and one row back.
"""

import weakref
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, size

from topicmill.functions import arrays
from topicmill.kernels.arrow import (
    build_list_array,
    lengths_to_offsets,
    unpack_list_array,
    spans,
    to_batch,
    to_numpy,
)
from topicmill.kernels.rows import uniform
from topicmill.plans import models
from topicmill.plans.blocks import Block, HeldBlocks, arrow_schema, map_blocks
from topicmill.plans.joins import broadcast_limit
from topicmill.plans.models import (
    CELL_BYTES,
    BroadcastModel,
    Columns,
    JoinedModel,
    Model,
    BlockVisitor,
)
from topicmill.plans.workspace import materialize, materialize_with_metrics, task_count

FIELDS = ["feature", "slot", "value"]
SHARD_SCHEMA = "shard int, feature array<long>, slot array<int>, value array<double>"
REQUEST_SCHEMA = "shard int, needed_by int, feature array<long>, column array<int>"
RESPONSE_SCHEMA = "needed_by int, column array<int>, size array<int>, slot array<int>, value array<double>"
CELLS_PER_SHARD = 2_000_000
# Partial cells are buffered until they outnumber both this and the cells already merged.
MAX_BUFFERED_CELLS = 250_000
# A model with at most this many cells may be collected to the driver on every pass.
RELAYED_CELLS = 250_000
# Every Python worker holds a full copy of a broadcast model, so larger models stay sharded.
BROADCAST_CELLS = 1_000_000

_request_cache: "weakref.WeakKeyDictionary[HeldBlocks, dict]" = (
    weakref.WeakKeyDictionary()
)


def split_into_shards(columns: Columns, n_shards: int) -> dict:
    """Hash-partition columns by ``feature`` into one row of arrays per non-empty ``shard``."""
    shard_ids = (uniform(columns["feature"]) * n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, stable=True)
    sizes = np.bincount(shard_ids)
    offsets = lengths_to_offsets(sizes[sizes > 0])
    list_columns = {
        name: build_list_array(offsets, values[order])
        for name, values in columns.items()
    }
    return {"shard": np.flatnonzero(sizes)} | list_columns


def _explode_cells(shards_df: DataFrame) -> DataFrame:
    return shards_df.select(inline(arrays_zip(*FIELDS)))


def _merge_partial_cells(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum chunks of partial cells and return the non-zero totals, sorted by feature and slot."""
    feature, slot, value = map(np.concatenate, zip(*chunks))
    (feature_codes, features), n_slots = (
        pd.factorize(feature, sort=True),
        int(slot.max(initial=0)) + 1,
    )
    cell_codes, keys = pd.factorize(feature_codes * n_slots + slot, sort=True)
    sums = np.bincount(cell_codes, value)
    keys = keys[sums != 0]
    return [
        features[keys // n_slots],
        (keys % n_slots).astype(np.int32),
        sums[sums != 0],
    ]


def add_cells(batches: Iterator[pa.RecordBatch]) -> Columns | None:
    """Sum ``SHARD_SCHEMA`` rows incrementally to limit memory use; return None for empty input."""
    chunks, n_buffered = [], 0
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        chunks.append([unpack_list_array(row[name])[1] for name in FIELDS])
        n_buffered += len(chunks[-1][0])
        if n_buffered > max(MAX_BUFFERED_CELLS, len(chunks[0][0])):
            chunks = [_merge_partial_cells(chunks)]
            n_buffered = 0
    return dict(zip(FIELDS, _merge_partial_cells(chunks))) if chunks else None


def _sum_by_shard(partial_df: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate partial cells into one row per shard."""
    schema = arrow_schema(SHARD_SCHEMA)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if cells := add_cells(batches):
            yield to_batch(split_into_shards(cells, n_shards), schema)

    return partial_df.repartitionById(n_shards, "shard").mapInArrow(
        sum_partition, SHARD_SCHEMA
    )


def _get_requests(blocks: HeldBlocks, n_shards: int) -> DataFrame:
    """Return the features each block needs from each shard, cached as all passes share them."""

    def build_requests(block: Block) -> Iterator[dict]:
        features = block.rows.features
        requests = split_into_shards(
            {"feature": features, "column": np.arange(len(features))}, n_shards
        )
        yield requests | {"needed_by": np.full(len(requests["shard"]), block.block_id)}

    cache = _request_cache.setdefault(blocks, {})
    if n_shards not in cache:
        cache[n_shards] = materialize(
            map_blocks(blocks.stored, build_requests, REQUEST_SCHEMA)
        )
    return cache[n_shards]


class ShardedModel(JoinedModel):
    """A sparse model of any size, checkpointed as one ``SHARD_SCHEMA`` row per shard."""

    def __init__(self, partial_df: DataFrame, n_shards: int):
        """Build the model by summing partial ``SHARD_SCHEMA`` rows."""
        shards_df, n_cells = materialize_with_metrics(
            _sum_by_shard(partial_df, n_shards), F.sum(size("slot"))
        )
        super().__init__(_explode_cells(shards_df))
        self.shards = shards_df
        self.n_shards = n_shards
        self.n_cells = n_cells or 0

    def broadcast_if_it_fits(self) -> Model:
        """Collect into a ``BroadcastModel`` if within the cell and byte limits, else return self."""
        spark = self.shards.sparkSession
        cells_df = self.table()
        if self.n_cells > min(BROADCAST_CELLS, broadcast_limit(spark) // CELL_BYTES):
            return self
        return BroadcastModel(spark, cells_df.toArrow(), cells_df)

    def _answers(self, blocks: HeldBlocks) -> DataFrame:
        schema = arrow_schema(RESPONSE_SCHEMA)

        def serve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features, slots, values = np.zeros((3, 0), np.int32)
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                if row["needed_by"].null_count:
                    features, slots, values = (
                        unpack_list_array(row[name])[1] for name in FIELDS
                    )
                    continue
                requested, columns = (
                    unpack_list_array(row[name])[1] for name in ("feature", "column")
                )
                starts = features.searchsorted(requested)
                sizes = features.searchsorted(requested, "right") - starts
                indices = spans(starts, sizes)
                response = (
                    columns[sizes > 0],
                    sizes[sizes > 0],
                    slots[indices],
                    values[indices],
                )
                cells = {
                    name: array[None, :]
                    for name, array in zip(schema.names[1:], response)
                }
                yield to_batch({"needed_by": row["needed_by"]} | cells, schema)

        # The shard's data row has a null ``needed_by``, so it sorts before the requests.
        combined_df = _get_requests(blocks, self.n_shards).unionByName(
            self.shards, True
        )
        sorted_df = combined_df.repartitionById(
            self.n_shards, "shard"
        ).sortWithinPartitions("needed_by")
        return sorted_df.mapInArrow(serve_requests, RESPONSE_SCHEMA)

    def map_blocks(
        self,
        blocks: HeldBlocks,
        visitor: BlockVisitor,
        ddl: str,
        states: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``visitor`` to each block and the model rows for its features."""
        schema = arrow_schema(ddl)

        def process_cogroup(block_table: pa.Table, model_table: pa.Table) -> pa.Table:
            rows = {
                name: unpack_list_array(model_table[name])[1]
                for name in ("column", "size", "slot", "value")
            }
            rows["column"] = np.repeat(rows["column"], rows.pop("size"))
            batches = [
                to_batch(result, schema)
                for result in visitor(Block.decode(block_table, 0), rows)
            ]
            return pa.Table.from_batches(batches, schema)

        grouped_model = blocks.align(self._answers(blocks), "needed_by").groupBy(
            "needed_by"
        )
        grouped_blocks = blocks.rows(states, aligned=True).groupBy("block_id")
        return grouped_blocks.cogroup(grouped_model).applyInArrow(process_cogroup, ddl)


@dataclass(frozen=True)
class Summing:
    """Aggregation strategy for the partial cells that blocks emit via ``split_into_shards``.

    ``max_partial`` and ``max_cells`` are upper bounds on the partial and result cell counts.
    """

    max_partial: int
    max_cells: int
    n_shards: int
    on_driver: bool

    @classmethod
    def of(cls, spark: SparkSession, max_partial: int, max_cells: int) -> "Summing":
        """Choose driver-side aggregation for a small corpus or model, and sharded otherwise."""
        max_cells = min(max_cells, max_partial)
        is_small = max_partial <= models.DIRECT_CELLS or max_cells <= RELAYED_CELLS
        if is_small and max_cells * CELL_BYTES <= broadcast_limit(spark):
            return cls(max_partial, max_cells, 1, True)
        return cls(
            max_partial, max_cells, task_count(spark, max_cells, CELLS_PER_SHARD), False
        )

    def add_up(self, partial_df: DataFrame, onto: Model | None = None) -> Model:
        """Sum ``SHARD_SCHEMA`` rows, optionally adding to ``onto``, this strategy's last result."""
        if self.on_driver:
            return models.sum_cells(
                _explode_cells(partial_df), self.max_partial, self.max_cells, onto
            )
        return ShardedModel(
            partial_df if onto is None else partial_df.union(onto.shards), self.n_shards
        )


def splice(spark: SparkSession, parts: Sequence[tuple[Model, np.ndarray]]) -> Model:
    """Merge like ``models.merge_slots``, but return a sharded model if any input is sharded."""
    n_shards = max(
        (model.n_shards for model, _ in parts if isinstance(model, ShardedModel)),
        default=0,
    )
    if not n_shards:
        return models.merge_slots(spark, parts)
    schema = arrow_schema(SHARD_SCHEMA)

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = {name: to_numpy(batch[name]) for name in FIELDS}
            yield to_batch(split_into_shards(cells, n_shards), schema)

    selected = (
        model.table().where(arrays.array_literal(mask.tolist(), "boolean")[col("slot")])
        for model, mask in parts
    )
    return ShardedModel(
        reduce(DataFrame.unionByName, selected).mapInArrow(shard_batches, SHARD_SCHEMA),
        n_shards,
    )
