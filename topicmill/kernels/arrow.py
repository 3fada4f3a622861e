"""Conversions between Arrow columns and NumPy arrays."""

import numpy as np
import pyarrow as pa


def to_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    if isinstance(column, pa.Array):
        return column
    return column.combine_chunks() if len(column) else pa.array([], column.type)


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar column to a 1-D array, or a column of equal-length lists to a 2-D array."""
    column = to_array(column)
    if pa.types.is_list(column.type):
        values = column.flatten().to_numpy()
        return values.reshape(len(column), len(values) // max(len(column), 1))
    return column.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def unpack_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list column."""
    column = to_array(column)
    return (
        lengths_to_offsets(column.value_lengths().to_numpy()),
        column.flatten().to_numpy(),
    )


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array from offsets and values; the inverse of ``unpack_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_load(loads: np.ndarray, target_load: int) -> list[slice]:
    """Split items into contiguous slices, each with a total load of about ``target_load``."""
    bounds = [
        0,
        *(np.flatnonzero(np.diff(lengths_to_offsets(loads)[:-1] // target_load)) + 1),
        len(loads),
    ]
    return [slice(int(start), int(end)) for start, end in zip(bounds, bounds[1:])]


def to_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the given schema from a dict of vectors, matrices and Arrow arrays."""

    def to_arrow(values, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, np.ndarray) and values.ndim == 2:
            values = build_list_array(
                np.arange(len(values) + 1) * values.shape[1], values.ravel()
            )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow(columns[f.name], f.type) for f in schema], schema=schema
    )
