"""Exact Jaccard similarity self-join of documents on their word shingles.

Similar sets must have similar sizes, so documents are grouped into size bands, and each band is
split into bounded tiles. Within a tile, the popcount of the XOR of two hashed bitmap signatures
gives an upper bound on the overlap (Sandes et al. 2020). Only candidate pairs that pass this filter
are verified by intersecting their sorted arrays.

A corpus-wide band would still contain quadratically many pairs, so bands are built per prefix group
(the ``circle`` column): the documents that share a rare shingle. A cell is one band of one prefix
group. This prefix filter has no false negatives; see ``shingle_sets``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    ln,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from topicmill.kernels.arrow import to_numpy
from topicmill.llm import shingle_sets
from topicmill.llm.chunks import Columns, select_valid_texts
from topicmill.operators.components import connected_components
from topicmill.plans.joins import join_totals, salted_join
from topicmill.plans.tiles import map_tiles
from topicmill.plans.workspace import materialize_with_count, materialize

TILE_SIDE = 1000
PAIRS_PER_STEP = 8192
PAIRS_PER_TASK = 5000
# Number of prefix groups per document used in the first round of hub comparisons.
INITIAL_PREFIX_GROUPS = 3
# Bit flags for the ``kind`` column. Two rows that share a flag need not be compared.
VISITOR, SETTLED = 1, 2


def _fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold the bitmaps to the narrowest width and return them as rows of 64-bit words."""
    width = min(map(len, bitmaps))
    segments = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(-1, width // 8)
    starts = np.cumsum([0, *(len(bitmap) // width for bitmap in bitmaps[:-1])])
    return np.bitwise_xor.reduceat(segments, starts, axis=0)


def _filter_tile_candidates(
    tile: pa.Table, n_first: int, threshold: Fraction
) -> Iterator[Columns]:
    """Yield the pairs in a tile whose overlap upper bound meets the threshold."""
    doc_ids, sizes, n_left, components = (
        to_numpy(tile[name]) for name in ("doc_id", "n_shingles", "n_left", "component")
    )
    if n_first == len(tile):
        a, b = np.triu_indices(len(tile), 1)
    else:
        a, b = np.divmod(
            np.arange(n_first * (len(tile) - n_first)), len(tile) - n_first
        )
        b += n_first
    bitmaps = _fold_bitmaps(tile["bitmap"].to_pylist())
    ratio = threshold / (1 + threshold)
    min_overlap = -(-(sizes[a] + sizes[b]) * ratio.numerator // ratio.denominator)
    is_candidate = (np.minimum(n_left[a], n_left[b]) >= min_overlap) & (
        components[a] != components[b]
    )
    candidates = np.stack([a, b, min_overlap])[:, is_candidate]
    for start in range(0, candidates.shape[1], PAIRS_PER_STEP):
        a, b, min_overlap = candidates[:, start : start + PAIRS_PER_STEP]
        hamming_dist = np.bitwise_count(bitmaps[a] ^ bitmaps[b]).sum(
            axis=1, dtype=np.int64
        )
        passes = (sizes[a] + sizes[b] - hamming_dist) // 2 >= min_overlap
        endpoints = doc_ids[a[passes]], doc_ids[b[passes]]
        yield {"src": np.minimum(*endpoints), "dst": np.maximum(*endpoints)}


def _intersection_sizes(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the intersection size of each pair of sorted arrays."""

    def count_shared(a: np.ndarray, b: np.ndarray) -> int:
        return np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)

    sides = (
        (np.frombuffer(blob.as_buffer(), np.int64) for blob in side)
        for side in (left, right)
    )
    return pa.array(map(count_shared, *sides), pa.int64())


@dataclass(frozen=True)
class ShingleIndex:
    """A corpus indexed for the join. Identical sets are represented by their smallest ``doc_id``.

    ``members`` has ``(doc_id, n_shingles, representative)`` for every input row. For
    representatives that may have a match, ``sets`` has the ``shingles`` and ``signatures`` has the
    size, bitmap and prefix.
    """

    members: DataFrame
    sets: DataFrame
    signatures: DataFrame
    threshold: Fraction

    def _cells(self, prefix: Column) -> DataFrame:
        """Assign each representative to the (prefix group, size band) cells where it may match.

        A pair is compared in the band of the smaller document. A document is flagged ``VISITOR``
        in cells where it can only be the larger of the two.
        """
        num, denom = self.threshold.as_integer_ratio()

        def to_band(size: Column) -> Column:
            return floor(ln(size) / math.log(max(denom / num, 1.1)))

        size = col("n_shingles")
        n_left = col("n_shingles") - col("rank")
        min_size = expr(f"(n_shingles * {num} + {denom - 1}) div {denom}")
        max_size = expr(f"(n_shingles - rank) * {num + denom} div {num} - n_shingles")
        can_be_smaller = (col("band") == to_band(size)) & (max_size >= size)
        return (
            self.signatures.select("doc_id", "n_shingles", "bitmap", inline(prefix))
            .filter(max_size >= min_size)
            .withColumn(
                "band",
                explode(sequence(to_band(min_size), to_band(least(size, max_size)))),
            )
            .select(
                xxhash64("circle", "band").alias("cell"),
                when(can_be_smaller, 0).otherwise(VISITOR).alias("kind"),
                "doc_id",
                "n_shingles",
                n_left.alias("n_left"),
                "bitmap",
            )
        )

    def _links(self, cells: DataFrame) -> DataFrame:
        """Return ``(src, dst, n_shared, n_union)`` for the similar pairs within each cell."""
        filter_fn = partial(_filter_tile_candidates, threshold=self.threshold)
        pairs = materialize(
            map_tiles(cells, TILE_SIDE, filter_fn, "src long, dst long").distinct()
        )
        endpoints = pairs.withColumn("doc_id", explode(array("src", "dst")))
        paired_sets = (
            salted_join(endpoints, self.sets, ["doc_id"], PAIRS_PER_TASK)
            .groupBy("src", "dst")
            .agg(min_by("shingles", "doc_id"), max_by("shingles", "doc_id"))
            .toDF("src", "dst", "a", "b")
        )
        n_shared = arrow_udf(_intersection_sizes, "long").asNondeterministic()("a", "b")
        num, denom = self.threshold.as_integer_ratio()
        return (
            paired_sets.withColumn("n_shared", n_shared)
            .withColumn("n_union", expr("length(a) div 8 + length(b) div 8 - n_shared"))
            .filter(col("n_shared") * denom >= col("n_union") * num)
            .drop("a", "b")
        )

    def pairs(self) -> DataFrame:
        """Return ``(src, dst, n_shared, n_union)`` for every similar pair of representatives.

        A near-duplicate cluster has quadratically many pairs; ``components`` avoids listing them.
        """
        return self._links(
            self._cells(col("prefix")).withColumn("component", col("doc_id"))
        )

    def components(self) -> DataFrame:
        """Return the connected components as ``(doc_id, n_shingles, component_id)``.

        A component is identified by its smallest ``doc_id``. Documents are first compared only with
        each cell's hub, which connects most of a near-duplicate cluster in linear time. The last
        round compares all pairs that are still in different components.
        """
        labels = self.sets.selectExpr("doc_id AS node", "doc_id AS component").limit(0)
        prefix = col("prefix")
        initial_groups = F.slice(sort_array(prefix), 1, INITIAL_PREFIX_GROUPS)
        for groups, hubs_only in (
            (initial_groups, True),
            (prefix, True),
            (prefix, False),
        ):
            cells = _with_component(self._cells(groups), "doc_id", labels)
            cells, n_unresolved = materialize_with_count(
                _unresolved_cells(cells, hubs_only)
            )
            if n_unresolved:
                edges = self._links(cells).select("src", "dst")
                labels = materialize(connected_components(edges.union(labels)))
        labelled = _with_component(self.members, "representative", labels)
        return labelled.select(
            "doc_id", "n_shingles", col("component").alias("component_id")
        )


def _with_component(df: DataFrame, node: str, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component", coalesce("component", node))


def _unresolved_cells(cells: DataFrame, hubs_only: bool) -> DataFrame:
    """Keep the cells that span multiple components.

    Rows that need not be compared with each other are flagged ``SETTLED``. The hub is the
    highest-priority member of a cell's largest component: non-``VISITOR`` rows rank first, then
    those with the largest fraction of shingles remaining.
    """
    priority = struct(-col("kind"), col("n_left") / col("n_shingles"), "doc_id")
    hubs = (
        cells.groupBy("cell", "component")
        .agg(
            count("*").alias("n"),
            F.max(priority).alias("best"),
            F.min("kind").alias("kind"),
        )
        .groupBy("cell")
        .agg(
            F.max(struct("n", "best", "component")).alias("hub"),
            ((count("*") > 1) & (F.min("kind") != VISITOR)).alias("is_open"),
        )
        .filter("is_open")
        .selectExpr(
            "cell", "hub.best.doc_id AS hub_id", "hub.component AS hub_component"
        )
    )
    joined = join_totals(cells, hubs, "cell")
    is_settled = col("component") == col("hub_component")
    if hubs_only:
        joined = joined.filter(~is_settled | (col("doc_id") == col("hub_id")))
        is_settled = ~is_settled
    kind = col("kind") + when(is_settled, SETTLED).otherwise(0)
    return joined.withColumn("kind", kind).drop("hub_id", "hub_component")


def index_shingles(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> ShingleIndex:
    """Index ``(doc_id, text)`` for matching sets with Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's set contains the 64-bit
    hashes of all its distinct n-grams of ``shingle_words`` words, without truncation; a shorter
    text is one shingle. The threshold is inclusive and compared in exact integer arithmetic.

    A null or blank text has the empty set and matches nothing. The same applies to a row with a
    null ``doc_id``, whose component is null. Rows that share a ``doc_id`` are treated as one
    document and each get its result. Other columns are ignored, and empty input gives empty results.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold lies in (0, 1] and a shingle has at least one word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    prefixes = shingle_sets.build_rare_prefixes(
        select_valid_texts(docs), shingle_words, exact_threshold
    )
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sets = shingle_sets.summarize_sets(texts, prefixes, shingle_words)

    matchable = sets.filter("digest is not null")
    representatives = materialize(
        matchable.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    )
    assigned = matchable.join(representatives, "digest").select(
        "doc_id", "n_shingles", "representative"
    )
    members = assigned.union(
        sets.filter("digest is null").select("doc_id", "n_shingles", "doc_id")
    )
    rep_prefixes = prefixes.join(
        representatives.selectExpr("representative AS doc_id"), "doc_id", "left_semi"
    )
    bitmaps = matchable.select("doc_id", "n_shingles", "bitmap").distinct()
    signatures = materialize(bitmaps.join(rep_prefixes, "doc_id"))
    return ShingleIndex(
        members, matchable.select("doc_id", "shingles"), signatures, exact_threshold
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` of each component, with all of its columns.

    Rows with a null ``doc_id`` or no words match nothing and are kept; see ``index_shingles``.
    """
    components = index_shingles(docs, threshold, shingle_words).components()
    duplicates = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    has_id = col("doc_id").isNotNull()
    deduped = (
        docs.filter(has_id)
        .join(duplicates, "doc_id", "left_anti")
        .dropDuplicates(["doc_id"])
    )
    return docs.filter(~has_id).unionByName(deduped)
