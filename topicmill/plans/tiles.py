"""Tiled pairwise comparison of the rows in each cell, so that no task has to hold a whole cell.

Rows have a ``doc_id``, a ``cell`` and a two-bit ``kind`` mask. Rows whose masks share a bit need
not be compared; kind 0 is compared with every row.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from topicmill.kernels.arrow import to_batch, to_numpy
from topicmill.plans.blocks import arrow_schema
from topicmill.plans.joins import lookup_join
from topicmill.plans.workspace import (
    get_parallelism,
    materialize_with_count,
    materialize_with_metrics,
)

KINDS = range(4)
# Part counts per kind for most cells: a single part of kind 0.
ONE_PART = "array(1L, 0L, 0L, 0L)"
PARTS_PER_TASK = 8
# Rows are replicated once per part of their cell, so beyond this count parts grow to their cap.
FEW_PARTS = 3


def _assign_tiles(
    df: DataFrame, part_size: int, max_part_size: int
) -> tuple[DataFrame, int]:
    """Return rows replicated per tile, with ``_part`` and ``_partner``, and an estimated part count."""
    df, n_rows = materialize_with_count(df)
    # Small parts are only useful for keeping all cores busy.
    target_size = min(
        max(part_size, n_rows // (2 * get_parallelism(df.sparkSession))), max_part_size
    )
    row_counts = [f"count_if(kind = {kind})" for kind in KINDS]
    part_counts = [
        f"greatest(least(ceil({count} / {target_size}), {FEW_PARTS}), ceil({count} / {max_part_size}))"
        for count in row_counts
    ]
    copies_sql = " + ".join(
        f"{row_counts[a]} * {part_counts[b]}" for a in KINDS for b in KINDS if not a & b
    )
    parts_df = df.groupBy("cell").agg(
        expr(f"array({', '.join(part_counts)}) AS _parts"),
        expr(f"{copies_sql} AS _copies"),
    )
    split_cells_df, n_copies = materialize_with_metrics(
        parts_df.filter(f"_parts != {ONE_PART}"), expr("coalesce(sum(_copies), 0)")
    )
    tiles_df = (
        lookup_join(df, split_cells_df, ["cell"], "left")
        .withColumn("_parts", expr(f"coalesce(_parts, {ONE_PART})"))
        .selectExpr("*", "posexplode(_parts) AS (_other_kind, _n_partners)")
        .filter("(kind & _other_kind) = 0 and _n_partners > 0")
        .withColumn("_place", expr("explode(sequence(0, _n_partners - 1))"))
        .selectExpr(
            *(f"`{name}`" for name in df.columns),
            f"pmod(xxhash64(doc_id), _parts[kind]) * {len(KINDS)} + kind AS _part",
            f"_place * {len(KINDS)} + _other_kind AS _partner",
        )
    )
    return tiles_df, (n_rows + n_copies) // part_size


def map_tiles(
    df: DataFrame,
    part_size: int,
    visitor: Callable[[pa.Table, int], Iterable[dict]],
    ddl: str,
    max_part_size: int | None = None,
    payload_df: DataFrame | None = None,
) -> DataFrame:
    """Apply ``visitor`` to tiles that cover each candidate pair in a cell exactly once.

    A cell's rows are split by kind and hashed into parts of about ``part_size`` rows. A tile has
    one or two parts. ``visitor`` receives the tile, sorted by part and ID, and the size of its
    first part. It should compare across the parts if there are two, and within the part otherwise.

    Parts of a large cell grow up to ``max_part_size`` rows to reduce replication. ``payload_df``
    has additional columns keyed by ``doc_id``. It is joined last to avoid checkpointing those
    columns once for every cell a document belongs to.
    """
    schema = arrow_schema(ddl)

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [("_part", "ascending"), ("doc_id", "ascending")]
        tile = pa.Table.from_batches(list(batches)).sort_by(sort_keys)
        low = tile["_low"][0].as_py()
        high = tile["_high"][0].as_py()
        first_part_size = int((to_numpy(tile["_part"]) == low).sum())
        if low == high or 0 < first_part_size < len(tile):
            yield from (
                to_batch(columns, schema) for columns in visitor(tile, first_part_size)
            )

    tiles_df, n_parts = _assign_tiles(df, part_size, max_part_size or part_size)
    if payload_df is not None:
        tiles_df = tiles_df.join(payload_df, "doc_id")
    n_tasks = max(3 * get_parallelism(df.sparkSession), n_parts // PARTS_PER_TASK)
    tile_keys = {
        "_low": least("_part", "_partner"),
        "_high": greatest("_part", "_partner"),
    }
    # Assign a cell's tiles to tasks round-robin; hashing so few large keys would cause skew.
    first_task = (
        f"pmod(xxhash64(cell, _low % {len(KINDS)}, _high % {len(KINDS)}), {n_tasks})"
    )
    row = f"(_high div {len(KINDS)})"
    column = f"(_low div {len(KINDS)})"
    task_id = expr(
        f"int(({first_task} + {row} * ({row} + 1) div 2 + {column}) % {n_tasks})"
    )
    return (
        tiles_df.withColumns(tile_keys)
        .withColumn("_task", task_id)
        .repartitionById(n_tasks, "_task")
        .groupBy("_task", "cell", "_low", "_high")
        .applyInArrow(process_tile, ddl)
    )
