"""Square spatial grids over the ``x`` and ``y`` columns.

A cell is keyed by its lower corner, ``(cx, cy)``. Cell sizes are powers of two, so assigning a
point to a cell introduces no floating-point error, however large its coordinates are.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sqrt,
    struct,
    when,
)

CELL_KEYS = ["cx", "cy"]
# Pad the search radius to include pairs whose computed distance is slightly underestimated.
RADIUS_PADDING_FACTOR = 1 + 1e-9


def ceil_cell_size(min_size: float) -> float:
    """Return the smallest power-of-two cell size that covers ``min_size`` plus padding."""
    if not 0 < min_size < math.inf:
        raise ValueError("the radius must be positive and finite")
    return 2.0 ** math.ceil(math.log2(min_size * RADIUS_PADDING_FACTOR))


def snap(value: Column, cell_size: Column | float) -> Column:
    """Round ``value`` down to the nearest multiple of ``cell_size``."""
    return when(
        F.abs(value) < cell_size * 2.0**52, floor(value / cell_size) * cell_size
    ).otherwise(value)


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm of ``(dx, dy)``."""
    return sqrt(dx * dx + dy * dy)


def place(points: DataFrame, cell_size: Column | float) -> DataFrame:
    """Add each point's grid cell as ``cx`` and ``cy``."""
    return points.withColumns(
        {"cx": snap(col("x"), cell_size), "cy": snap(col("y"), cell_size)}
    )


def explode_nearby_cells(
    points: DataFrame, radius: Column | float, cell_size: Column | float
) -> DataFrame:
    """Explode each point into up to four cells in range; ``cell_size`` must be twice ``radius``."""
    for axis in "xy":
        coords = (
            col(axis) + step * RADIUS_PADDING_FACTOR * radius for step in (-1, 0, 1)
        )
        cells = array_distinct(array(*(snap(coord, cell_size) for coord in coords)))
        points = points.withColumn(f"c{axis}", explode(cells))
    return points


def explode_quadrants(
    df: DataFrame, cell_size: float, cell_cols: list[str] = CELL_KEYS
) -> DataFrame:
    """Explode each row into the four quadrants of its cell."""
    for name in cell_cols:
        child_coords = array_distinct(array(name, col(name) + cell_size / 2))
        df = df.withColumn(name, explode(child_coords))
    return df


def box() -> Column:
    """Return an aggregate expression for a group's bounding box."""
    return expr("struct(min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1)")


def point_box() -> Column:
    """Return the zero-area bounding box of a single point."""
    return struct(
        *(col(axis).alias(f"{axis}{bound}") for axis in "xy" for bound in "01")
    )


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between a point in box ``a`` and a point in box ``b``."""
    gaps = (
        greatest(a[f"{axis}0"] - b[f"{axis}1"], b[f"{axis}0"] - a[f"{axis}1"], lit(0.0))
        for axis in "xy"
    )
    return length(*gaps)


def max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum distance between a point in box ``a`` and a point in box ``b``."""
    return length(
        *(
            greatest(a[f"{axis}1"] - b[f"{axis}0"], b[f"{axis}1"] - a[f"{axis}0"])
            for axis in "xy"
        )
    )
