"""Standardisation of dense vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    posexplode,
    stddev_pop,
    transform,
    when,
)

from topicmill.functions import arrays


def standardize(vectors: DataFrame) -> DataFrame:
    """Scale each dimension of ``vec`` to mean 0 and population variance 1; constant ones become 0.

    MLlib's scaler divides by the sample standard deviation instead. One row per dimension is
    collected to the driver.
    """
    value = col("value").cast("double")
    dim_stats = sorted(
        vectors.select(posexplode("vec").alias("dim", "value"))
        .groupBy("dim")
        .agg(avg(value), when(F.min(value) < F.max(value), stddev_pop(value)))
        .collect()
    )
    means = arrays.array_literal([mean for _, mean, _ in dim_stats], "double")
    stddevs = arrays.array_literal(
        [stddev or None for _, _, stddev in dim_stats], "double"
    )
    scaled = transform(
        "vec",
        lambda value, dim: coalesce((value - means[dim]) / stddevs[dim], lit(0.0)),
    )
    return vectors.withColumn("vec", scaled)
