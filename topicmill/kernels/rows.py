"""Dense and sparse containers for a bounded set of document vectors within one task."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from topicmill.kernels.arrow import (
    lengths_to_offsets,
    unpack_list_array,
    spans,
    slice_by_load,
    to_numpy,
)

# Sparse rows are multiplied in batches of about this many entries, to fit in the CPU cache.
BUNDLE_ENTRIES = 4096
# Distances to many centres are held in memory for one chunk of rows at a time.
PIECE_ROWS = 4096
PIECE_ENTRIES = 32 * PIECE_ROWS
# Approximate per-entry cost of a sparse-sparse product relative to a sparse-dense product.
SPARSE_PRODUCT_COST = 12


def uniform(ids: np.ndarray, *salts: int) -> np.ndarray:
    """Hash each id with the salts to a value in [0, 1), so task retries are deterministic."""
    bits = ids.astype(np.uint64) + np.random.SeedSequence(salts).generate_state(
        1, np.uint64
    )
    # The shifts and multipliers of the SplitMix64 generator.
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return (bits >> np.uint64(11)) / 2.0**53


def row_sq_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def _products_to_sq_distances(
    products: np.ndarray, x_sq_norms: np.ndarray, y_sq_norms: np.ndarray
) -> np.ndarray:
    """Convert inner products to squared distances in place, given the squared norms."""
    products *= -2
    products += x_sq_norms[:, None]
    products += y_sq_norms
    return np.maximum(products, 0, out=products)


class DenseRows:
    """Vectors stored as the rows of a dense matrix. Centres are passed and returned as columns."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix.astype(np.float64, copy=False)
        self.features = np.arange(matrix.shape[1])
        self.lengths = np.full(len(matrix), matrix.shape[1])

    def __len__(self) -> int:
        return len(self.matrix)

    @cached_property
    def _origin(self) -> np.ndarray:
        return np.median(self.matrix[:64], axis=0)

    @cached_property
    def _shifted(self) -> np.ndarray:
        return self.matrix - self._origin

    @cached_property
    def sq_norms(self) -> np.ndarray:
        """Squared norms of the rows, centred to avoid losing precision to a common offset."""
        return row_sq_norms(self._shifted)

    @cached_property
    def pieces(self) -> list["DenseRows"]:
        """All rows as a single chunk, since they share an origin."""
        return [DenseRows(self.matrix)]

    def sq_distances(self, centers: np.ndarray, center_sq_norms=None) -> np.ndarray:
        """Return squared distances with shape ``(n_rows, n_centers)``.

        ``center_sq_norms`` is ignored, since dense centres include every feature.
        """
        shifted = centers - self._origin[:, None]
        return _products_to_sq_distances(
            self._shifted @ shifted, self.sq_norms, row_sq_norms(shifted.T)
        )

    def sums(self, labels: np.ndarray, k: int) -> np.ndarray:
        """Return the sum of each cluster's rows, with shape ``(n_features, k)``."""
        one_hot = np.zeros((len(self), k))
        one_hot[np.arange(len(self)), labels] = 1
        return self.matrix.T @ one_hot

    def as_centers(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the selected rows as column vectors."""
        return self.matrix[row_indices].T

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the selected rows in sparse format, with zeros stored explicitly."""
        offsets = lengths_to_offsets(self.lengths[row_indices])
        columns = np.tile(self.features, len(row_indices))
        return SparseRows(
            self.features, offsets, columns, self.matrix[row_indices].ravel()
        )


class SparseRows:
    """Vectors in compressed sparse row (CSR) format, with one column per id in ``features``."""

    def __init__(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
    ):
        self.features = features
        self.offsets = offsets
        self.columns = columns
        self.values = values
        self.lengths = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def row_of(self) -> np.ndarray:
        """The row index of each stored entry."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        sums = np.zeros(len(self))
        nonempty = np.flatnonzero(self.lengths)
        sums[nonempty] = np.add.reduceat(values, self.offsets[nonempty])
        return sums

    @cached_property
    def sq_norms(self) -> np.ndarray:
        return self.row_sums(self.values**2)

    @cached_property
    def pieces(self) -> list["SparseRows"]:
        """The rows split into contiguous chunks that share the underlying arrays and features."""
        chunks = []
        for row_slice in slice_by_load(
            np.maximum(self.lengths, PIECE_ENTRIES // PIECE_ROWS), PIECE_ENTRIES
        ):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            entries = (
                array[offsets[0] : offsets[-1]] for array in (self.columns, self.values)
            )
            chunks.append(SparseRows(self.features, offsets - offsets[0], *entries))
        return chunks

    @cached_property
    def _bundles(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows bucketed by length and zero-padded for batched matrix multiplication."""
        nonempty = np.flatnonzero(self.lengths)
        length_buckets = np.floor(3 * np.log2(self.lengths[nonempty]))
        batches = []
        for bucket in np.unique(length_buckets):
            bucket_rows = nonempty[length_buckets == bucket]
            positions = np.arange(self.lengths[bucket_rows].max())
            n_batches = min(
                len(bucket_rows),
                1 + len(bucket_rows) * len(positions) // BUNDLE_ENTRIES,
            )
            for row_indices in np.array_split(bucket_rows, n_batches):
                is_valid = positions < self.lengths[row_indices, None]
                entries = self.offsets[row_indices, None] + positions * is_valid
                batches.append(
                    (
                        row_indices,
                        self.columns[entries],
                        (self.values[entries] * is_valid)[:, None, :],
                    )
                )
        return batches

    @cached_property
    def _uses(self) -> np.ndarray:
        return np.bincount(self.columns, minlength=len(self.features))

    def rarely_meets(self, columns: np.ndarray, width: int) -> bool:
        """Return whether ``dot`` is cheaper with a sparse operand with entries for ``columns``."""
        return (
            self._uses[columns].sum() * SPARSE_PRODUCT_COST < len(self.columns) * width
        )

    def _dot_sparse(self, matrix: "SparseRows") -> np.ndarray:
        width = len(matrix.features)
        n_matches = matrix.lengths[self.columns]
        matches = spans(matrix.offsets[self.columns], n_matches)
        flat_indices = (
            np.repeat(self.row_of * width, n_matches) + matrix.columns[matches]
        )
        products = np.repeat(self.values, n_matches) * matrix.values[matches]
        totals = np.bincount(flat_indices, products, len(self) * width)
        return totals.astype(np.float64, copy=False).reshape(-1, width)

    def dot(self, matrix: "np.ndarray | SparseRows") -> np.ndarray:
        """Multiply by a dense or sparse matrix that has one row per feature."""
        if isinstance(matrix, SparseRows):
            return self._dot_sparse(matrix)
        matrix, product = np.ascontiguousarray(matrix), np.zeros(
            (len(self), matrix.shape[1])
        )
        for row_indices, columns, values in self._bundles:
            product[row_indices] = (values @ matrix.take(columns, axis=0))[:, 0]
        return product

    def sq_distances(self, centers: np.ndarray, center_sq_norms=None) -> np.ndarray:
        """Return squared distances with shape ``(n_rows, n_centers)``.

        Pass ``center_sq_norms`` if the centres have features that these rows lack.
        """
        if center_sq_norms is None:
            center_sq_norms = row_sq_norms(centers.T)
        return _products_to_sq_distances(
            self.dot(centers), self.sq_norms, center_sq_norms
        )

    def sums(self, labels: np.ndarray, k: int) -> np.ndarray:
        """Return the sum of each cluster's rows, with shape ``(n_features, k)``."""
        flat_indices = self.columns.astype(np.int64) * k + labels[self.row_of]
        totals = np.bincount(flat_indices, self.values, len(self.features) * k)
        return totals.astype(np.float64, copy=False).reshape(-1, k)

    def as_centers(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the selected rows as dense column vectors."""
        centers = np.zeros((len(self.features), len(row_indices)))
        for center, row in enumerate(row_indices):
            entries = slice(self.offsets[row], self.offsets[row + 1])
            centers[self.columns[entries], center] = self.values[entries]
        return centers

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the selected rows, dropping unused features."""
        entries = spans(self.offsets[row_indices], self.lengths[row_indices])
        used_columns, columns = np.unique(self.columns[entries], return_inverse=True)
        offsets = lengths_to_offsets(self.lengths[row_indices])
        return SparseRows(
            self.features[used_columns], offsets, columns, self.values[entries]
        )


def rows_from_table(table: pa.Table) -> DenseRows | SparseRows:
    """Read dense vectors from ``vec``, or sparse ones from ``features`` and optional ``values``."""
    if "vec" in table.column_names:
        return DenseRows(to_numpy(table["vec"]))
    offsets, entries = unpack_list_array(table["features"])
    columns, features = pd.factorize(entries, sort=True)
    values = np.ones(len(entries))
    if "values" in table.column_names:
        values[:] = unpack_list_array(table["values"])[1]
    return SparseRows(
        features.astype(np.int64), offsets, columns.astype(np.int32), values
    )
