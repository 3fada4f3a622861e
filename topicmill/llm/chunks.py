"""Apply NumPy functions to text DataFrames in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.types import StructType

from topicmill.kernels.arrow import to_array, slice_by_load, to_batch, to_numpy
from topicmill.plans.blocks import arrow_schema

# Rows are never split, so a chunk may exceed this size by at most one text.
CHUNK_BYTES = 2 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, np.ndarray | pa.Array]


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a size.

    With the 64 MB default, every task holds several copies of a batch in off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 2 * CHUNK_BYTES)


def split_text_batch(
    batch: pa.RecordBatch, target_bytes: int = CHUNK_BYTES
) -> list[pa.RecordBatch]:
    """Split a batch into chunks with about ``target_bytes`` of ``text`` each."""
    sizes = to_numpy(pc.binary_length(batch["text"]).fill_null(0))
    return [batch[row_slice] for row_slice in slice_by_load(sizes, target_bytes)]


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Apply ``func`` to each chunk of a DataFrame with a ``text`` column; return all output rows."""
    _set_default_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_text_batch(batch):
                yield from (to_batch(columns, schema) for columns in func(chunk))

    return df.mapInArrow(process_batches, ddl)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def annotate(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], ddl: str, **inputs: Column
) -> DataFrame:
    """Add the columns that ``func`` computes from chunks of ``text`` and any extra ``inputs``.

    Existing columns of the same name are replaced. All other columns stay in the JVM, unchanged.
    """
    _set_default_batch_size(df.sparkSession)
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def compute_columns(struct_array: pa.Array) -> pa.Array:
        chunks = split_text_batch(pa.RecordBatch.from_struct_array(struct_array))
        output_batches = (to_batch(func(chunk), schema) for chunk in chunks)
        return pa.concat_arrays([batch.to_struct_array() for batch in output_batches])

    input_cols = (column.alias(name) for name, column in inputs.items())
    input_struct = struct(col("text").cast("string").alias("text"), *input_cols)
    result_col = unique_column_name(df, "_result")
    # Mark the UDF nondeterministic so that a filter on a new column does not evaluate it twice.
    result_df = df.withColumn(
        result_col, compute_columns.asNondeterministic()(input_struct)
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, dropping rows where either is null."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string")).dropna()


def flatten_struct_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    column = to_array(column)
    lengths = to_numpy(column.value_lengths().fill_null(0))
    return np.repeat(np.arange(len(column)), lengths), *map(
        to_numpy, column.flatten().flatten()
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run flagged by ``is_start``."""
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))
