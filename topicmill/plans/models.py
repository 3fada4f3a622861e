"""Distribute a model, a table with a ``feature`` column, to the blocks processed in a pass.

A model within the broadcast limit is broadcast. A larger one stays a checkpointed table, and each
block receives only the rows it needs, so neither corpus nor model has to fit on one machine.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, least, lit, struct, when

from topicmill.functions import arrays
from topicmill.kernels.arrow import to_array, spans, to_batch, to_numpy
from topicmill.plans.blocks import Block, HeldBlocks, arrow_schema, map_blocks
from topicmill.plans.joins import broadcast_limit, lookup_join, salted_join
from topicmill.plans.workspace import materialize_with_count

# A sparse matrix of sums. Negative feature IDs hold per-slot statistics, such as cluster size.
CELL_SCHEMA = "feature long, slot int, value double"
CELL_BYTES = 20
# Up to this many partial cells are summed on the driver, which saves a shuffle per pass.
DIRECT_CELLS = 1_000_000
# A feature used by more blocks than this is salted across several tasks.
BLOCKS_PER_FEATURE_TASK = 10_000

Columns = dict[str, np.ndarray]
# Takes a block and the model rows for its features, with ``feature`` replaced by ``column``, the
# feature's index in the block. Yields dicts of output columns.
BlockVisitor = Callable[[Block, Columns], Iterable[dict]]


def _take(columns: Columns, rows: np.ndarray) -> Columns:
    return {name: values.take(rows, axis=0) for name, values in columns.items()}


class BroadcastModel:
    """A model that is known to fit the broadcast limit."""

    def __init__(
        self, spark: SparkSession, rows: pa.Table, stored: DataFrame | None = None
    ):
        self.rows = rows.take(np.argsort(to_numpy(rows["feature"])))
        self._spark = spark
        self._stored = stored
        self._shared = None

    def table(self) -> DataFrame:
        """Return the model as a DataFrame."""
        return (
            self._spark.createDataFrame(self.rows)
            if self._stored is None
            else self._stored
        )

    def matching(self, lookup_table: pa.Table, key: str) -> DataFrame:
        """Inner join the model with a small table on ``key``."""
        return self._spark.createDataFrame(
            self.rows.join(lookup_table, key, join_type="inner")
        )

    def shared(self) -> Broadcast:
        """Return the lazily created broadcast of the model's columns, sorted by feature."""
        if self._shared is None:
            columns = {
                name: to_numpy(self.rows[name]) for name in self.rows.column_names
            }
            self._shared = self._spark.sparkContext.broadcast(columns)
        return self._shared

    def map_blocks(
        self,
        blocks: HeldBlocks,
        visitor: BlockVisitor,
        ddl: str,
        states: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``visitor`` to each block and the model rows for its features."""
        broadcast = self.shared()

        def process_block(block: Block) -> Iterable[dict]:
            model_columns = dict(broadcast.value)
            features = model_columns.pop("feature")
            starts = np.searchsorted(features, block.rows.features)
            counts = np.searchsorted(features, block.rows.features, "right") - starts
            rows = _take(model_columns, spans(starts, counts))
            rows["column"] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
            return visitor(block, rows)

        return map_blocks(blocks.rows(states), process_block, ddl)

    def release(self) -> None:
        """Unpersist the broadcast on the executors. Retried tasks can still fetch the model."""
        if self._shared is not None:
            self._shared.unpersist()


class JoinedModel:
    """A model of any size, backed by a checkpointed DataFrame."""

    def __init__(self, stored: DataFrame):
        self._stored = stored

    def table(self) -> DataFrame:
        """Return the model as a DataFrame."""
        return self._stored

    def matching(self, lookup_table: pa.Table, key: str) -> DataFrame:
        """Inner join the model with a small table on ``key``."""
        return lookup_join(
            self._stored, self._stored.sparkSession.createDataFrame(lookup_table), [key]
        )

    def map_blocks(
        self,
        blocks: HeldBlocks,
        visitor: BlockVisitor,
        ddl: str,
        states: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``visitor`` to each block and the model rows for its features."""
        schema = arrow_schema(ddl)
        value_cols = [name for name in self._stored.columns if name != "feature"]

        def process_cogroup(block_table: pa.Table, model_table: pa.Table) -> pa.Table:
            block = Block.decode(block_table, 0)
            feature_rows = to_array(model_table["rows"])
            rows = dict(
                zip(value_cols, map(to_numpy, feature_rows.flatten().flatten()))
            )
            column_indices = np.searchsorted(
                block.rows.features, to_numpy(model_table["feature"])
            )
            rows["column"] = np.repeat(column_indices, feature_rows.value_lengths())
            batches = [to_batch(result, schema) for result in visitor(block, rows)]
            return pa.Table.from_batches(batches, schema)

        # A feature has at most one row per slot. Group these rows so they are sent once to each
        # block that uses the feature, however many of its documents contain it.
        features_df = self._stored.groupBy("feature").agg(
            collect_list(struct(*value_cols))
        )
        requests_df = blocks.stored.selectExpr(
            "block_id AS needed_by", "explode(features) AS feature"
        )
        features_df = features_df.toDF("feature", "rows").hint("merge")
        if blocks.n_blocks > BLOCKS_PER_FEATURE_TASK:
            matched_df = salted_join(
                requests_df, features_df, ["feature"], BLOCKS_PER_FEATURE_TASK
            )
        else:
            matched_df = requests_df.join(features_df, "feature")
        grouped_model = blocks.align(matched_df, "needed_by").groupBy("needed_by")
        grouped_blocks = blocks.rows(states, aligned=True).groupBy("block_id")
        return grouped_blocks.cogroup(grouped_model).applyInArrow(process_cogroup, ddl)

    def release(self) -> None:
        """Do nothing, since executors do not cache this model."""


Model = BroadcastModel | JoinedModel


def build_model(rows: DataFrame, max_rows: float, row_bytes: int) -> Model:
    """Build a broadcast or joined model by size, counting rows if ``max_rows`` would not fit."""
    spark = rows.sparkSession
    row_limit = broadcast_limit(spark) // row_bytes
    if max_rows <= row_limit:
        return BroadcastModel(spark, rows.toArrow())
    rows, n_rows = materialize_with_count(rows)
    return (
        BroadcastModel(spark, rows.toArrow(), rows)
        if n_rows <= row_limit
        else JoinedModel(rows)
    )


def matrix_to_cells(
    features: np.ndarray, sums: np.ndarray, slot_stats: list, first_slot: int = 0
) -> Columns:
    """Return the non-zero cells of a features-by-slots matrix, with stats as features -1, -2..."""
    matrix = np.vstack([sums, *slot_stats])
    feature_ids = np.concatenate([features, -1 - np.arange(len(slot_stats))])
    nonzero_indices = np.flatnonzero(matrix != 0)
    row = nonzero_indices // matrix.shape[1]
    slot = (nonzero_indices - row * matrix.shape[1] + first_slot).astype(np.int32)
    return {
        "feature": feature_ids[row],
        "slot": slot,
        "value": matrix.take(nonzero_indices),
    }


def sum_cells(
    partial_df: DataFrame, max_partial: int, max_cells: int, onto: Model | None = None
) -> Model:
    """Sum the blocks' partial cells, optionally adding them to the existing model ``onto``.

    ``max_partial`` and ``max_cells`` are upper bounds on the partial and result cell counts.
    """

    def aggregate_cells(cells: DataFrame) -> DataFrame:
        totals_df = cells.groupBy("feature", "slot").agg(expr("sum(value) AS value"))
        return totals_df.filter("value != 0")

    spark = partial_df.sparkSession
    if onto is None:
        max_cells = min(max_cells, max_partial)
    if max_cells > broadcast_limit(spark) // CELL_BYTES:
        cells = partial_df if onto is None else partial_df.union(onto.table())
        return build_model(aggregate_cells(cells), max_cells, CELL_BYTES)

    cells = (
        partial_df if max_partial <= DIRECT_CELLS else aggregate_cells(partial_df)
    ).toArrow()
    if onto is not None:
        cells = pa.concat_tables([cells, onto.rows], promote_options="default")
    if onto is not None or max_partial <= DIRECT_CELLS:
        cells = cells.group_by(["feature", "slot"], use_threads=False).aggregate(
            [("value", "sum")]
        )
        cells = cells.rename_columns({"value_sum": "value"})
    return BroadcastModel(spark, cells.filter(to_numpy(cells["value"]) != 0))


def merge_slots(
    spark: SparkSession, parts: Sequence[tuple[Model, np.ndarray]]
) -> Model:
    """Merge sparse models into one, taking from each the slots selected by its mask."""
    if all(isinstance(model, BroadcastModel) for model, _ in parts):
        selected = (
            model.rows.filter(mask[to_numpy(model.rows["slot"])])
            for model, mask in parts
        )
        cells = pa.concat_tables(
            [arrow_schema(CELL_SCHEMA).empty_table(), *selected], None, "default"
        )
        if len(cells) * CELL_BYTES <= broadcast_limit(spark):
            return BroadcastModel(spark, cells)
    selected = (
        model.table().filter(
            arrays.array_literal(mask.tolist(), "boolean")[col("slot")]
        )
        for model, mask in parts
    )
    return build_model(reduce(DataFrame.unionByName, selected), math.inf, CELL_BYTES)


def collect_slot_stats(model: Model, n_stats: int, n_slots: int) -> np.ndarray:
    """Return a sparse model's per-slot sums of squares in row 0, then one row per statistic."""
    if isinstance(model, BroadcastModel):
        feature, slot, value = (
            to_numpy(model.rows[name]) for name in ("feature", "slot", "value")
        )
        value = np.where(feature < 0, value, value**2)
    else:
        value = when(col("feature") < 0, col("value")).otherwise(F.pow("value", 2))
        sums = model.table().groupBy(least("feature", lit(0)), "slot").agg(F.sum(value))
        feature, slot, value = map(to_numpy, sums.toArrow().columns)
    flat_indices = -np.minimum(feature, 0) * n_slots + slot
    sums = np.bincount(flat_indices, value, (n_stats + 1) * n_slots).astype(np.float64)
    return sums.reshape(n_stats + 1, n_slots)
