"""Z-order (Morton) curve, an ordering of 2-D points that approximately preserves locality."""

import numpy as np
import pyarrow as pa

KEY_BYTES = 32


def z_order_keys(x: np.ndarray, y: np.ndarray) -> pa.Array:
    """Compute each point's Z-order key by interleaving the bits of x and y in 64.64 fixed point."""
    coords = np.clip(np.column_stack([x, y]), -(2.0**62), 2.0**62)
    limbs = np.floor(coords[:, :, None] * 2.0 ** np.array([-32, 0, 32, 64])) % 2.0**32
    bits = np.unpackbits(limbs.astype(">u4").view(np.uint8), axis=2)
    keys = np.packbits(bits.swapaxes(1, 2).reshape(len(coords), -1), axis=1)
    fixed_size_keys = pa.Array.from_buffers(
        pa.binary(KEY_BYTES), len(coords), [None, pa.py_buffer(keys)]
    )
    return fixed_size_keys.cast(pa.binary())


def radius_bounds(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius for each point that is guaranteed to enclose a total weight of at least ``k``.

    Expects points sorted in Z-order. Only the ``2 * k`` neighbors on each side are considered;
    the bound is infinite if the total weight in that window is below ``k``.
    """
    window = np.arange(len(x))[:, None] + np.arange(-2 * k, 2 * k + 1)
    neighbors = np.clip(window, 0, len(x) - 1)
    distances = np.hypot(x[:, None] - x[neighbors], y[:, None] - y[neighbors])
    order = np.argsort(distances, axis=1)
    cum_weights = np.take_along_axis(
        weights[neighbors] * (neighbors == window), order, 1
    ).cumsum(axis=1)
    return np.where(
        cum_weights >= k, np.take_along_axis(distances, order, 1), np.inf
    ).min(axis=1)
