"""Find near-duplicate embeddings with sorted passes over random projections (Charikar 2002).

Each pass hashes a vector to a key with one sign bit for each of 64 random hyperplanes. Sorting by
key tends to put similar vectors close together, so each is compared only with a window of its
successors. If a run of vectors with the same key prefix exceeds the window, the whole run is
compared in tiles. Pairs verified by exact cosine similarity are unioned across passes, and the
links are then counted within each connected component.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from topicmill.kernels.arrow import to_array, to_batch, to_numpy
from topicmill.kernels.graphs import label_components
from topicmill.llm.chunks import Columns
from topicmill.operators.components import connected_components
from topicmill.plans.blocks import arrow_schema
from topicmill.plans.joins import join_totals, lookup_join
from topicmill.plans.ordering import number_rows
from topicmill.plans.tiles import map_tiles
from topicmill.plans.workspace import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
)

# A pair of vectors that are linked directly or transitively.
EDGE_SCHEMA = "src long, dst long"
# Vectors with equal values in these columns form a contiguous run in a pass's sort order.
RUN_KEYS = ["pass_no", "n_dims", "prefix"]
KEY_BITS = 64
WINDOWS_PER_BLOCK = 8
# Number of passes batched into one shuffle. Each pass shuffles every vector once.
PASSES_PER_WAVE = 4
TILE_SIDE = 1500


def _prefix_bits(n_vectors: int, window: int) -> int:
    """Return the key prefix length at which an average run has at most ``window`` vectors."""
    return math.ceil(math.log2(max(n_vectors / window, 1)))


def passes_needed(
    n_vectors: int, threshold: float, window: int, miss_rate: float
) -> int:
    """Return the number of passes needed to miss at most ``miss_rate`` of pairs at the threshold.

    A pass connects every similar pair with the same key prefix, regardless of the size of the run.
    """
    collision_prob = (1 - math.acos(threshold) / math.pi) ** _prefix_bits(
        n_vectors, window
    )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )


def _unit_vectors_by_dim(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 unit vectors for each distinct dimensionality."""
    column = to_array(column)
    lengths = to_numpy(column.value_lengths())
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors = to_numpy(column.take(rows)).astype(np.float64)
        # Scaling by a power of two is exact, and avoids overflow and underflow in the norm.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rank_by_projection(
    vectors: DataFrame, n_passes: int, n_bits: int, seed: int
) -> DataFrame:
    """Rank the vectors by key, pass by pass, returning ``RUN_KEYS`` and ``(vec_id, place)``."""
    ddl = "pass_no int, n_dims int, key long, vec_id long"
    schema = arrow_schema(ddl)

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in _unit_vectors_by_dim(batch["embedding"]):
                for pass_no in range(n_passes):
                    rng = np.random.default_rng([seed, pass_no])
                    sign_bits = (
                        unit_vectors
                        @ rng.standard_normal((unit_vectors.shape[1], KEY_BITS))
                        > 0
                    )
                    columns = {
                        "pass_no": np.full(len(rows), pass_no),
                        "n_dims": np.full(len(rows), unit_vectors.shape[1]),
                        "key": np.packbits(sign_bits).view(">i8").astype(np.int64),
                        "vec_id": batch["vec_id"].take(rows),
                    }
                    yield to_batch(columns, schema)

    # Break ties with a per-pass hash, so vectors with equal keys get different neighbours.
    keys = vectors.mapInArrow(hash_vectors, ddl).withColumn(
        "luck", F.hash("vec_id", "pass_no")
    )
    ranked = number_rows(keys, ["pass_no", "n_dims", "key", "luck", "vec_id"], "place")
    prefix = shiftrightunsigned("key", KEY_BITS - n_bits) if n_bits else lit(0)
    return ranked.withColumn("prefix", prefix).select(*RUN_KEYS, "vec_id", "place")


def _iter_pass_batches(df: DataFrame, n_passes: int) -> Iterator[DataFrame]:
    for first_pass in range(0, n_passes, PASSES_PER_WAVE):
        yield df.filter(
            col("pass_no").between(first_pass, first_pass + PASSES_PER_WAVE - 1)
        )


def _spanning_edges(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> Columns:
    """Reduce row links to a spanning forest, with at most one ``EDGE_SCHEMA`` row per vector."""
    roots = ids[label_components(len(ids), a, b)]
    roots, ids = roots[roots != ids], ids[roots != ids]
    return {"src": np.minimum(roots, ids), "dst": np.maximum(roots, ids)}


def _compare_windows(
    ranked: DataFrame, vectors: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return edges connecting similar vectors ranked at most ``window`` apart in any pass."""
    schema = arrow_schema(EDGE_SCHEMA)
    block_rows = WINDOWS_PER_BLOCK * window

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        in_block = to_numpy(block["place"]) // block_rows == block["block"][0].as_py()
        matches = [np.empty((0, 2), np.int64)]
        for rows, unit_vectors in _unit_vectors_by_dim(block["embedding"]):
            for start in range(0, np.count_nonzero(in_block[rows]), window):
                cosines = (
                    unit_vectors[start:][:window] @ unit_vectors[start:][: 2 * window].T
                )
                pairs = np.argwhere(np.tril(np.triu(cosines >= threshold, 1), window))
                matches.append(rows[start + pairs])
        edges = _spanning_edges(to_numpy(block["vec_id"]), *np.concatenate(matches).T)
        return pa.table(edges, schema)

    # Replicate each block's first window into the previous block to cover pairs that span both.
    blocks = expr(f"array(place div {block_rows}, (place - {window}) div {block_rows})")
    ranked_vectors = ranked.select("pass_no", "vec_id", "place").join(vectors, "vec_id")
    ranked_vectors = ranked_vectors.withColumn("block", explode(array_distinct(blocks)))
    return ranked_vectors.groupBy("pass_no", "block").applyInArrow(
        compare_block, EDGE_SCHEMA
    )


def _find_oversized_runs(
    ranked: DataFrame, components: DataFrame, window: int
) -> DataFrame:
    """Return ``(pass_no, vec_id, cell, kind)`` for runs where the window may have missed a link.

    Members of a run's largest component get kind 1, as they need not be compared with each other.
    """
    members = ranked.join(components, "vec_id", "left").withColumn(
        "component", coalesce("component", "vec_id")
    )
    oversized_runs = (
        members.groupBy(*RUN_KEYS, "component")
        .agg(count("*").alias("n"), F.min("place").alias("place"))
        .groupBy(*RUN_KEYS)
        .agg(
            F.min("place").alias("cell"),
            F.sum("n").alias("size"),
            F.max(struct("n", "component")).alias("largest"),
        )
        .filter(f"size > {window} + 1 and size > largest.n")
    )
    return lookup_join(members, oversized_runs, RUN_KEYS).selectExpr(
        "pass_no", "vec_id", "cell", "int(component = largest.component) AS kind"
    )


def _compare_tile(
    tile: pa.Table, n_first: int, threshold: float
) -> tuple[slice, slice, np.ndarray]:
    """Return the row slices of the tile's two sides and their adjacency matrix, each pair once."""
    ((_, unit_vectors),) = _unit_vectors_by_dim(tile["embedding"])
    left = slice(n_first)
    right = slice(n_first % len(tile), None)
    adjacency = unit_vectors[left] @ unit_vectors[right].T >= threshold
    return left, right, np.triu(adjacency, 1) if n_first == len(tile) else adjacency


def _tile_spanning_edges(
    tile: pa.Table, n_first: int, threshold: float
) -> Iterator[Columns]:
    _, right, adjacency = _compare_tile(tile, n_first, threshold)
    a, b = np.nonzero(adjacency)
    yield _spanning_edges(to_numpy(tile["doc_id"]), a, right.start + b)


def _merge_run_components(
    oversized_runs: DataFrame,
    vectors: DataFrame,
    components: DataFrame,
    threshold: float,
) -> DataFrame:
    """Merge components that are linked by a pair of vectors in an oversized run."""
    oversized_runs, n_passes = materialize_with_metrics(
        oversized_runs, F.max("pass_no") + 1
    )
    if n_passes is None:
        return components
    edges = components.toDF("src", "dst")
    find_edges = partial(_tile_spanning_edges, threshold=threshold)
    for pass_batch in _iter_pass_batches(oversized_runs, n_passes):
        tile_rows = pass_batch.join(vectors, "vec_id").selectExpr(
            "cell", "kind", "vec_id AS doc_id", "embedding"
        )
        new_edges = map_tiles(tile_rows, TILE_SIDE, find_edges, EDGE_SCHEMA)
        edges = materialize(new_edges.union(edges).distinct())
    return materialize(connected_components(edges)).toDF("vec_id", "component")


def _count_tile_links(
    tile: pa.Table, n_first: int, threshold: float
) -> Iterator[Columns]:
    left, right, adjacency = _compare_tile(tile, n_first, threshold)
    ids = to_numpy(tile["doc_id"])
    n_copies = to_numpy(tile["n_copies"])
    yield {"vec_id": ids[left], "n_links": adjacency @ n_copies[right]}
    yield {"vec_id": ids[right], "n_links": n_copies[left] @ adjacency}


def _count_links(members: DataFrame, threshold: float) -> DataFrame:
    """Return ``(vec_id, n_links)``, counting all links in each component weighted by ``n_copies``.

    Vectors within half the threshold angle of the centroid form a clique, so their mutual links are
    counted without comparison. The remaining pairs are compared in tiles, which emit only counts.
    """

    def normalize_vectors(column: pa.Array) -> pa.Array:
        normalized = np.empty(len(column), object)
        for rows, unit_vectors in _unit_vectors_by_dim(column):
            normalized[rows] = np.fromiter(unit_vectors, object, len(rows))
        return pa.array(normalized, pa.list_(pa.float64()))

    members = materialize(
        members.withColumn(
            "unit", arrow_udf(normalize_vectors, "array<double>")("embedding")
        )
    )
    centroids = (
        members.select("component", posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("component")
        .agg(
            sort_array(collect_list(struct("pos", "value")))["value"].alias("centre"),
            sqrt(F.sum(col("value") ** 2)).alias("norm"),
        )
    )
    dot_product = expr(
        "aggregate(zip_with(unit, centre, (a, b) -> a * b), 0d, (sum, x) -> sum + x)"
    )
    is_core = dot_product > col("norm") * (math.cos(math.acos(threshold) / 2) + 1e-9)
    tile_rows = materialize(
        join_totals(members, centroids, "component").select(
            col("component").alias("cell"),
            is_core.cast("int").alias("kind"),
            col("vec_id").alias("doc_id"),
            "n_copies",
            "embedding",
        )
    )
    core = tile_rows.filter("kind = 1")
    totals = core.groupBy("cell").agg(F.sum("n_copies").alias("total"))
    count_links = partial(_count_tile_links, threshold=threshold)
    tile_counts = map_tiles(
        tile_rows, TILE_SIDE, count_links, "vec_id long, n_links long"
    )
    core_counts = join_totals(core, totals, "cell").selectExpr(
        "doc_id", "total - n_copies"
    )
    return (
        tile_counts.union(core_counts)
        .groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    window: int = 128,
    miss_rate: float = 1e-4,
    n_passes: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Link ``(vec_id, embedding)`` rows whose float64 cosine similarity is at least ``threshold``.

    Returns ``(vec_id, n_links, component_id, kept)`` for every row: the number of directly linked
    vectors, the smallest id in the connected component, and whether that id is the row's own. There
    are no false positives. Unless ``n_passes`` is given, it scales with the table so that a pair at
    the threshold is missed with probability at most ``miss_rate``, and a closer pair less often.
    Link counts within a component are exact.

    Identical vectors are deduplicated before the passes and always link. A vector that is null,
    empty or zero, contains a null or non-finite value, or has a null id gets no links and is kept.
    Vectors of different dimensions never link. Duplicate rows count as one vector and each get its
    result. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or window < 1:
        raise ValueError(
            "the threshold lies in (0, 1] and a window has at least one vector"
        )
    is_valid = expr(
        "vec_id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = struct(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    rows = embeddings.select(
        col("vec_id").cast("long"), "embedding", when(is_valid, digest).alias("digest")
    )
    valid_rows = rows.filter("digest is not null")
    ids = valid_rows.select("digest", "vec_id")
    groups = materialize(
        ids.distinct().groupBy("digest").agg(F.min("vec_id"), count("*"))
    ).toDF("digest", "vec_id", "n_copies")
    vectors, n_vectors = materialize_with_count(
        valid_rows.join(groups, ["vec_id", "digest"])
        .drop("digest")
        .dropDuplicates(["vec_id"])
    )

    n_passes = n_passes or passes_needed(n_vectors, threshold, window, miss_rate)
    n_bits = _prefix_bits(n_vectors, window)
    ranked = _rank_by_projection(
        vectors.select("vec_id", "embedding"), n_passes, n_bits, seed
    )
    edges = None
    for pass_batch in _iter_pass_batches(ranked, n_passes):
        new_edges = _compare_windows(pass_batch, vectors, threshold, window)
        edges = materialize(
            (new_edges if edges is None else new_edges.union(edges)).distinct()
        )

    components = materialize(connected_components(edges)).toDF("vec_id", "component")
    oversized_runs = _find_oversized_runs(ranked, components, window)
    components = _merge_run_components(oversized_runs, vectors, components, threshold)
    group_results = (
        groups.join(
            _count_links(vectors.join(components, "vec_id"), threshold),
            "vec_id",
            "left",
        )
        .join(components, "vec_id", "left")
        .select(
            "digest",
            (coalesce("n_links", lit(0)) + col("n_copies") - 1).alias("n_links"),
            coalesce("component", "vec_id").alias("component_id"),
        )
    )
    invalid_rows = rows.filter("digest is null").select("vec_id", lit(0), "vec_id")
    result = ids.join(group_results, "digest").drop("digest").union(invalid_rows)
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
