"""Euclidean k-means that updates multiple runs in each pass over the data.

MLlib fits one initialization at a time, stores dense centres on one machine and may leave clusters
empty. Here all initializations, seeds and values of k share every pass, and centres are stored in
a sparse table that may be as wide as the vocabulary.

Each run is initialized from all rows with k-means|| (Bahmani et al., 2012): a few passes sample
candidates by squared distance from earlier candidates, one more counts the rows nearest to each,
and the weighted candidates are reduced to k centres. The run then iterates until it meets its
``StoppingCriteria``; runs are never pruned early for having a higher cost.

Input rows have a ``doc_id`` and either a dense ``vec`` or sparse ``features`` and ``values``.
If a zero-based ``group`` column is present, each group gets a separate model. A *run* is one
initialization of one ``(k, seed)`` setting. A *slot* is the index of a (group, run, cluster)
combination in the table of cluster sums.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
)

from topicmill.functions import arrays
from topicmill.kernels.arrow import (
    build_list_array,
    lengths_to_offsets,
    to_batch,
    to_numpy,
)
from topicmill.kernels.lloyd import (
    CANDIDATES_PER_CLUSTER,
    SEEDING_ROUNDS,
    StoppingCriteria,
    select_nearest,
    cluster_rows,
    sample_candidates,
    compute_fingerprints,
    reduce_candidates,
)
from topicmill.kernels.rows import SparseRows
from topicmill.plans.blocks import Block, HeldBlocks, arrow_schema, pack_blocks
from topicmill.plans.joins import lookup_join
from topicmill.plans.models import (
    CELL_SCHEMA,
    Columns,
    Model,
    matrix_to_cells,
    collect_slot_stats,
    sum_cells,
)
from topicmill.plans.ordering import number_rows, top_per_group
from topicmill.plans.shards import (
    SHARD_SCHEMA,
    ShardedModel,
    Summing,
    split_into_shards,
    splice,
)
from topicmill.plans.workspace import materialize, materialize_with_metrics, task_count

log = logging.getLogger(__name__)

# Groups within these limits are clustered in a single task, with the same result as a distributed fit.
SMALL_GROUP_DOCS = 10_000
SMALL_GROUP_ENTRIES = 500_000
GROUPS_PER_FIT = 5000
# Above this many slots per group, each block reads so much of the model that broadcasting is far cheaper.
WIDE_MODEL_SLOTS = 32

N_STATS = 3
ASSIGNMENT_SCHEMA = "doc_id long, n_features long, group int, run int, cluster_id int, sq_distance double"
CANDIDATE_SCHEMA = (
    "slot int, n_wanted int, time double, features array<long>, values array<double>"
)


def aggregate_clusters(
    block: Block, labels: np.ndarray, sq_distances: np.ndarray, k: int, slot: int
) -> Columns:
    """Return cells with each cluster's vector sum, size, cost and membership fingerprint."""
    stat_weights = (None, sq_distances, compute_fingerprints(block.doc_ids))
    cluster_stats = [np.bincount(labels, weights, k) for weights in stat_weights]
    return matrix_to_cells(
        block.rows.features, block.rows.sums(labels, k), cluster_stats, slot
    )


class _RunLayout:
    """Mapping between the runs of a fit and their slot ranges."""

    def __init__(self, settings: Sequence[tuple[int, int]], n_starts: int):
        self.settings, self.n_starts = settings, n_starts
        self.ks = np.repeat([k for k, _ in settings], n_starts)
        self.seeds = [
            (seed, start) for _, seed in settings for start in range(n_starts)
        ]
        self.offsets = lengths_to_offsets(self.ks)
        self.slots_per_group = int(self.offsets[-1])
        self.run_of = np.repeat(np.arange(len(self.ks)), self.ks)

    def places(self, run: int) -> slice:
        """Return the run's slot range, relative to the start of a group."""
        return slice(self.offsets[run], self.offsets[run + 1])

    def first_slot(self, group: int, run: int) -> int:
        return group * self.slots_per_group + int(self.offsets[run])

    def totals(self, per_slot: np.ndarray) -> np.ndarray:
        """Sum a ``(groups, slots)`` array by run into a ``(groups, runs)`` array."""
        return np.add.reduceat(per_slot, self.offsets[:-1], axis=1)

    def cheapest(self, costs: np.ndarray) -> np.ndarray:
        """Return a ``(groups, runs)`` mask of the lowest-cost run for each setting."""
        # Compare in single precision so runs that found the same clusters tie and the first is selected.
        best_start = (
            costs.astype(np.float32)
            .reshape(len(costs), -1, self.n_starts)
            .argmin(axis=2)
        )
        return (best_start[..., None] == np.arange(self.n_starts)).reshape(costs.shape)


class _PassTotals(NamedTuple):
    """Aggregates from one pass: the cluster ``sums`` and statistics of shape ``(groups, slots)``."""

    sums: Model
    sq_sums: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    marks: np.ndarray


@dataclass(frozen=True)
class _Centers:
    """Metadata that tasks use with the cluster sums to find the nearest centres of active runs."""

    runs: _RunLayout
    active: np.ndarray
    sizes: np.ndarray
    sq_sums: np.ndarray

    def _matrix(
        self, block: Block, cells: Columns, local_slots: np.ndarray
    ) -> np.ndarray | SparseRows:
        """Build the ``(features, clusters)`` centre matrix for the block's group.

        ``local_slots`` must be in ascending order and refer only to non-empty clusters.
        """
        slots = (local_slots + block.group * self.runs.slots_per_group).astype(
            cells["slot"].dtype
        )
        cell_indices = np.flatnonzero(
            (cells["slot"] >= slots[0]) & (cells["slot"] <= slots[-1])
        )
        clusters = slots.searchsorted(cells["slot"][cell_indices])
        sizes = self.sizes[block.group, local_slots]
        columns = cells["column"][cell_indices]
        values = cells["value"][cell_indices] / sizes[clusters]
        n_features = len(block.rows.features)
        if isinstance(block.rows, SparseRows) and block.rows.rarely_meets(
            columns, len(local_slots)
        ):
            order = columns.argsort()
            offsets = lengths_to_offsets(np.bincount(columns, None, n_features))
            return SparseRows(local_slots, offsets, clusters[order], values[order])
        centers = np.zeros((n_features, len(local_slots)))
        centers[columns, clusters] = values
        return centers

    def _closest(
        self, block: Block, cells: Columns, slot_range: slice
    ) -> list[np.ndarray]:
        non_empty = np.flatnonzero(self.sizes[block.group, slot_range])
        if not len(non_empty):
            return [
                np.zeros(len(block.rows), np.int64),
                np.full(len(block.rows), np.inf),
            ]
        stats_index = block.group, non_empty + slot_range.start
        centers = self._matrix(block, cells, stats_index[1])
        sq_norms = self.sq_sums[stats_index] / self.sizes[stats_index] ** 2
        results = (
            select_nearest(chunk.sq_distances(centers, sq_norms), chunk)
            for chunk in block.rows.pieces
        )
        labels, sq_distances = map(np.concatenate, zip(*results))
        return [non_empty[labels], sq_distances]

    def nearest(
        self, block: Block, cells: Columns
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield nearest-centre assignments as ``(run, labels, sq_distances)`` for each active run."""
        for run in np.flatnonzero(self.active[block.group]):
            yield run, *self._closest(block, cells, self.runs.places(run))

    def assignments(self, block: Block, cells: Columns) -> Iterator[Columns]:
        """Yield a batch of ``ASSIGNMENT_SCHEMA`` rows for each active run."""
        for run, labels, sq_distances in self.nearest(block, cells):
            yield {
                "doc_id": block.doc_ids,
                "n_features": block.rows.lengths,
                "group": np.full(len(labels), block.group),
                "run": np.full(len(labels), run),
                "cluster_id": labels,
                "sq_distance": sq_distances,
            }


@dataclass(frozen=True)
class KMeansModel:
    """Fitted model containing the lowest-cost run for each group and setting.

    ``costs`` has shape ``(groups, settings)``. ``n_passes`` is the iteration count of the longest run.
    """

    costs: np.ndarray
    n_docs: int
    n_passes: int
    _blocks: HeldBlocks
    _sums: Model
    _centers: _Centers

    @property
    def cost(self) -> float:
        """Within-cluster sum of squared distances over all documents, for the first setting."""
        return float(self.costs[:, 0].sum())

    def assign(self, vectors: DataFrame | None = None) -> DataFrame:
        """Assign ``vectors`` (by default, the training vectors) to their nearest centres.

        Returns ``(doc_id, n_features, cluster_id, sq_distance)``. With multiple settings, each
        vector gets one row per ``setting``.
        """
        blocks = self._blocks if vectors is None else HeldBlocks(pack_blocks(vectors))
        assignments = self._sums.map_blocks(
            blocks, self._centers.assignments, ASSIGNMENT_SCHEMA
        )
        if self.costs.shape[1] > 1:
            setting = col("run") / self._centers.runs.n_starts
            assignments = assignments.withColumn("setting", setting.cast("int"))
        return assignments.drop("group", "run")

    def _cells(self) -> DataFrame:
        runs = self._centers.runs
        slot_to_run = self._centers.runs.run_of
        group, local_slot = np.nonzero(self._centers.active[:, slot_to_run])
        slots = {
            "slot": (group * runs.slots_per_group + local_slot).astype(np.int32),
            "group": group.astype(np.int32),
            "setting": (slot_to_run[local_slot] // runs.n_starts).astype(np.int32),
            "cluster_id": (local_slot - runs.offsets[slot_to_run[local_slot]]).astype(
                np.int32
            ),
            "size": self._centers.sizes[group, local_slot],
        }
        best_cells = self._sums.matching(pa.table(slots), "slot")
        mean = (col("value") / col("size")).alias("value")
        return best_cells.select("group", "setting", "cluster_id", "feature", mean)

    def centers(self) -> DataFrame:
        """Return the non-zero centre coordinates as ``(group, setting, cluster_id, feature, value)``."""
        return self._cells().filter("feature >= 0")

    def dense_centers(self, dims: int) -> DataFrame:
        """Return the centres of an ungrouped fit on dense vectors as ``(setting, center_id, vec)``."""
        feature_map = map_from_entries(
            collect_list(struct(col("feature").cast("int"), "value"))
        )
        vec = transform(
            sequence(lit(0), lit(dims - 1)),
            lambda dim: coalesce(try_element_at("filled", dim), lit(0.0)),
        )
        return (
            self._cells()
            .groupBy("setting", col("cluster_id").cast("long").alias("center_id"))
            .agg(feature_map.alias("filled"))
            .select("setting", "center_id", vec.alias("vec"))
        )


class _KMeansTrainer:
    """Runs the initialization and Lloyd iterations of one fit over the input blocks."""

    def __init__(self, blocks: HeldBlocks, runs: _RunLayout):
        self.blocks = blocks
        self.runs = runs
        self.spark = blocks.stored.sparkSession
        groups = blocks.stored.groupBy("group").agg(
            F.sum("n_docs"),
            F.sum("n_entries"),
            F.max("longest"),
            count("*"),
            F.sum(size("features")),
            F.max(coalesce(array_max("features") + 1, lit(0))),
        )
        group_stats = {group: stats for group, *stats in groups.collect()}
        stats_matrix = np.array(
            [
                group_stats.get(i, [0] * 6)
                for i in range(max(group_stats, default=0) + 1)
            ]
        ).T
        self.n_docs, self.n_entries, self.longest = stats_matrix[:3]
        self.n_blocks, self.n_block_features, dims = stats_matrix[3:]
        self.n_features = np.minimum(dims, self.n_block_features)
        self.all_runs = np.ones((len(self.n_docs), len(runs.ks)), bool)

    def _totals(self, sums: Model, runs: _RunLayout) -> _PassTotals:
        slot_stats = collect_slot_stats(
            sums, N_STATS, len(self.n_docs) * runs.slots_per_group
        )
        return _PassTotals(sums, *slot_stats.reshape(N_STATS + 1, len(self.n_docs), -1))

    def _summing(self, active: np.ndarray) -> Summing:
        """Choose an aggregation strategy from upper bounds on the cell count.

        Each entry produces at most one cell per run, and each feature at most one per slot.
        """
        n_slots = active @ self.runs.ks

        def estimate_max_cells(
            n_features: np.ndarray, n_parts: np.ndarray | int
        ) -> int:
            n_sum_cells = np.minimum(
                n_features * n_slots, self.n_entries * active.sum(axis=1)
            )
            return int((n_sum_cells + N_STATS * n_parts * n_slots).sum())

        max_partial_cells = estimate_max_cells(self.n_block_features, self.n_blocks)
        return Summing.of(
            self.spark, max_partial_cells, estimate_max_cells(self.n_features, 1)
        )

    def _draw(self, pool: Model, candidates: _Centers, round_idx: int) -> DataFrame:
        """Sample each run's next candidates and return them as cells of singleton clusters in the pool."""
        runs = candidates.runs

        def sample_block(block: Block, cells: Columns) -> Iterator[dict]:
            for run, _, sq_distances in candidates.nearest(block, cells):
                n_samples = runs.ks[run] // SEEDING_ROUNDS
                salts = (*runs.seeds[run], round_idx)
                indices, sampling_keys = sample_candidates(
                    block.rows, block.doc_ids, sq_distances, n_samples, *salts
                )
                rows = block.rows.take(indices)
                yield {
                    "slot": np.full(
                        len(rows),
                        runs.first_slot(block.group, run) + round_idx * n_samples,
                    ),
                    "n_wanted": np.full(len(rows), n_samples),
                    "time": sampling_keys,
                    "features": build_list_array(
                        rows.offsets, rows.features[rows.columns]
                    ),
                    "values": build_list_array(rows.offsets, rows.values),
                }

        block_samples = pool.map_blocks(self.blocks, sample_block, CANDIDATE_SCHEMA)
        entries_with_size = (
            "arrays_zip(array_append(features, -1L), array_append(`values`, 1d))"
        )
        return (
            top_per_group(
                block_samples,
                ["slot"],
                ["time"],
                int(runs.ks.max()) // SEEDING_ROUNDS,
                "rank",
            )
            .filter("rank <= n_wanted")
            .selectExpr(
                "slot + rank - 1 AS slot",
                f"inline({entries_with_size}) AS (feature, value)",
            )
            .select("feature", "slot", "value")
        )

    def _reduce(self, pool: Model, candidates: _Centers) -> DataFrame:
        """Reduce each run's candidates, weighted by assigned row count, to the cells of its initial centres."""
        runs = self.runs
        pool_layout = candidates.runs
        schema = arrow_schema(CELL_SCHEMA)

        def count_assignments(block: Block, cells: Columns) -> Iterator[Columns]:
            for run, labels, _ in candidates.nearest(block, cells):
                candidate_ids, counts = np.unique(labels, return_counts=True)
                slots = candidate_ids + pool_layout.first_slot(block.group, run)
                yield {
                    "feature": np.full(len(slots), -1),
                    "slot": slots,
                    "value": counts,
                }

        def reduce_run(cells: pa.Table) -> pa.Table:
            features, slots, values, (group, *_), (run, *_) = map(
                to_numpy, cells.columns
            )
            features, row_indices = np.unique(features, return_inverse=True)
            matrix = np.zeros((len(features), pool_layout.ks[run]))
            matrix[row_indices, slots - pool_layout.first_slot(group, run)] = values
            centers = reduce_candidates(
                matrix[1:], matrix[0], runs.ks[run], runs.seeds[run]
            )
            sizes = np.ones(centers.shape[1])
            slot = runs.first_slot(group, run)
            return pa.table(
                to_batch(matrix_to_cells(features[1:], centers, [sizes], slot), schema)
            )

        weights = (
            pool.map_blocks(self.blocks, count_assignments, CELL_SCHEMA)
            .groupBy("feature", "slot")
            .sum("value")
        )
        slot_to_run = arrays.array_literal(pool_layout.run_of.tolist(), "int")
        return (
            weights.union(
                pool.table().select("feature", "slot", "value").filter("feature >= 0")
            )
            .withColumn("group", expr(f"slot div {pool_layout.slots_per_group}"))
            .withColumn("run", slot_to_run[col("slot") % pool_layout.slots_per_group])
            .groupBy("group", "run")
            .applyInArrow(reduce_run, CELL_SCHEMA)
        )

    def seed(self) -> _PassTotals:
        """Initialize the centres of every run with k-means||."""
        oversampling = SEEDING_ROUNDS * CANDIDATES_PER_CLUSTER
        pool_layout = _RunLayout(
            [(oversampling * k, s) for k, s in self.runs.settings], self.runs.n_starts
        )
        max_cells = int((self.longest + 1).sum()) * pool_layout.slots_per_group

        def as_centers(pool: Model) -> _Centers:
            totals = self._totals(pool, pool_layout)
            return _Centers(pool_layout, self.all_runs, totals.sizes, totals.sq_sums)

        pool = splice(self.spark, [])
        for round_idx in range(SEEDING_ROUNDS):
            prev_pool = pool
            sampled_cells = self._draw(pool, as_centers(pool), round_idx)
            pool = sum_cells(
                sampled_cells, max_cells // SEEDING_ROUNDS, max_cells, onto=prev_pool
            )
            prev_pool.release()
        initial_sums = sum_cells(
            self._reduce(pool, as_centers(pool)), max_cells, max_cells
        )
        pool.release()
        return self._totals(initial_sums, self.runs)._replace(marks=np.inf)

    def reassign(
        self, sums: Model, centers: _Centers, relocations: dict
    ) -> _PassTotals:
        """Run one Lloyd iteration.

        Each entry in ``relocations`` moves a document to an empty cluster, unless the document
        coincides with its nearest centre.
        """
        runs = self.runs
        aggregation = self._summing(centers.active)
        may_broadcast = (
            not aggregation.on_driver and runs.slots_per_group > WIDE_MODEL_SLOTS
        )
        if isinstance(sums, ShardedModel):
            # Once sharded, the model stays on the executors even as finished runs reduce its size.
            aggregation = replace(aggregation, n_shards=sums.n_shards, on_driver=False)
            may_broadcast = False
        n_shards = aggregation.n_shards

        def aggregate_block(block: Block, cells: Columns) -> Iterator[Columns]:
            for run, labels, sq_distances in centers.nearest(block, cells):
                if (block.group, run) in relocations:
                    doc_id, cluster = relocations[block.group, run]
                    labels[(block.doc_ids == doc_id) & (sq_distances > 0)] = cluster
                slot = runs.first_slot(block.group, run)
                yield split_into_shards(
                    aggregate_clusters(block, labels, sq_distances, runs.ks[run], slot),
                    n_shards,
                )

        new_sums = aggregation.add_up(
            sums.map_blocks(self.blocks, aggregate_block, SHARD_SCHEMA)
        )
        return self._totals(
            new_sums.broadcast_if_it_fits() if may_broadcast else new_sums, runs
        )

    def refills(
        self,
        sums: Model,
        centers: _Centers,
        totals: _PassTotals,
        prev_relocations: dict,
    ) -> dict:
        """Select the document farthest from its centre for each active run with an empty cluster.

        Returns ``{(group, run): (doc_id, empty_cluster_id)}``, skipping runs in ``prev_relocations``.
        """
        needs_relocation = (self.runs.totals(totals.sizes == 0) > 0) & (
            self.runs.totals(totals.costs) > 0
        )
        for run_key in prev_relocations:
            needs_relocation[run_key] = False
        if not needs_relocation.any():
            return {}
        farthest_docs = (
            sums.map_blocks(
                self.blocks,
                replace(centers, active=needs_relocation).assignments,
                ASSIGNMENT_SCHEMA,
            )
            .groupBy("group", "run")
            .agg(F.max(struct(col("sq_distance").cast("float"), "doc_id"))["doc_id"])
        )
        return {
            (group, run): (doc_id, totals.sizes[group, self.runs.places(run)].argmin())
            for group, run, doc_id in farthest_docs.collect()
        }

    def run(self, stopping: StoppingCriteria) -> KMeansModel:
        """Iterate until every run meets the stopping criteria, excluding finished runs from later passes."""
        runs = self.runs
        active = self.all_runs
        costs = np.full(self.all_runs.shape, np.inf)
        totals, finished, relocations, n_passes = self.seed(), [], {}, 0
        while active.any():
            prev_totals = totals
            prev_relocations = relocations
            n_passes = n_passes + 1
            centers = _Centers(runs, active, prev_totals.sizes, prev_totals.sq_sums)
            totals = self.reassign(prev_totals.sums, centers, prev_relocations)
            relocations = self.refills(
                prev_totals.sums, centers, totals, prev_relocations
            )

            prev_costs = costs
            costs = np.where(active, runs.totals(totals.costs), costs)
            fingerprint_change = runs.totals((totals.marks - prev_totals.marks) ** 2)
            converged = stopping.has_settled(
                fingerprint_change, self.n_docs[:, None], costs, prev_costs
            )
            for run_key in [*prev_relocations, *relocations]:
                converged[run_key] = False
            just_finished = active & (converged | (n_passes == stopping.max_iter))
            active = active & ~just_finished
            best_runs = ~active & runs.cheapest(np.where(active, np.inf, costs))
            if (best_runs & just_finished).any():
                sums, slots = (
                    prev_totals.sums,
                    (best_runs & just_finished)[:, runs.run_of].ravel(),
                )
                if not isinstance(sums, ShardedModel):
                    sums = splice(self.spark, [(sums, slots)])
                finished.append((sums, slots))
            best_slots = best_runs[:, runs.run_of].ravel()
            finished = [
                (sums, slots & best_slots)
                for sums, slots in finished
                if (slots & best_slots).any()
            ]
            prev_totals.sums.release()
            log.info("pass %d: %d runs left", n_passes, active.sum())

        best_sums = splice(self.spark, finished)
        final_totals = self._totals(best_sums, runs)
        best_costs = costs[best_runs].reshape(len(costs), -1)
        centers = _Centers(runs, best_runs, final_totals.sizes, final_totals.sq_sums)
        return KMeansModel(
            best_costs,
            int(self.n_docs.sum()),
            n_passes,
            self.blocks,
            best_sums,
            centers,
        )


def fit_settings(
    vectors: DataFrame,
    settings: Sequence[tuple[int, int]],
    n_starts: int = 1,
    stopping: StoppingCriteria = StoppingCriteria(),
) -> KMeansModel:
    """Fit one model per ``(k, seed)`` setting, keeping the lowest-cost of ``n_starts`` initializations."""
    if min(n_starts, *(k for k, _ in settings)) < 1:
        raise ValueError("k and n_starts must be at least 1")
    with HeldBlocks(pack_blocks(vectors)) as blocks:
        return _KMeansTrainer(blocks, _RunLayout(settings, n_starts)).run(stopping)


def fit(
    vectors: DataFrame,
    k: int,
    n_starts: int = 1,
    stopping: StoppingCriteria = StoppingCriteria(),
    seed: int = 1,
) -> KMeansModel:
    """Fit ``k`` clusters. No cluster is left empty if there are at least ``k`` distinct vectors."""
    return fit_settings(vectors, [(k, seed)], n_starts, stopping)


def cluster_groups(
    vectors: DataFrame,
    by: str,
    k: int,
    n_starts: int = 1,
    stopping: StoppingCriteria = StoppingCriteria(),
    seed: int = 1,
    in_place: bool = False,
) -> DataFrame:
    """Cluster sparse vectors independently for each non-null value of the ``by`` column.

    Returns ``(doc_id, n_features, cluster_id, sq_distance)``. Each small group is clustered in a
    single task. Large groups are split into blocks and fitted together, sharing passes over the
    data. Both paths produce the same clusters as calling ``fit`` on the group.

    Use ``in_place`` for a few groups whose vectors are cached and evenly partitioned. It skips
    materializing the input and packs large groups into blocks without repartitioning.
    """
    ddl = "doc_id long, n_features long, cluster_id int, sq_distance double"
    schema = arrow_schema(ddl)

    def cluster_small_group(group: pa.Table) -> pa.Table:
        _, doc_ids, rows, *_ = Block.of(group.drop_columns(by).sort_by("doc_id"))
        runs = (
            cluster_rows(rows, doc_ids, k, (seed, start), stopping)
            for start in range(n_starts)
        )
        best_run = min(runs, key=lambda run: np.float32(run[1].sum()))
        return pa.table([doc_ids, rows.lengths, *best_run], schema=schema)

    vectors = vectors.select("doc_id", by, "features", "values")
    vectors = vectors if in_place else materialize(vectors)
    n_entries = F.sum(size("features"))
    is_large = (count("*") > SMALL_GROUP_DOCS) | (n_entries > SMALL_GROUP_ENTRIES)
    group_sizes, n_docs, n_large, n_small = materialize_with_metrics(
        vectors.groupBy(by).agg(is_large.alias("is_large"), count("*").alias("n_docs")),
        F.sum("n_docs"),
        count_if("is_large"),
        count_if(expr("is_large is not true") | isnull(by)),
    )
    n_tasks = task_count(vectors.sparkSession, n_docs or 0, 10 * SMALL_GROUP_DOCS)
    small_group_vectors, results = vectors, []
    if n_large:
        large_groups = number_rows(
            group_sizes.filter("is_large").select(by), [by], "large_no"
        )
        indexed_vectors = lookup_join(vectors, large_groups, [by], "left")
        small_group_vectors = indexed_vectors.filter("large_no is null")
    for batch_start in range(0, n_large, GROUPS_PER_FIT):
        batch = indexed_vectors.withColumn(
            "group", (col("large_no") - batch_start).cast("int")
        )
        batch = batch.filter(col("group").between(0, GROUPS_PER_FIT - 1))
        if not in_place:
            batch = batch.repartitionByRange(n_tasks, "group", "doc_id")
        model = fit(batch.sortWithinPartitions("group"), k, n_starts, stopping, seed)
        results.append(model.assign())
    if n_small or not results:
        small_groups = small_group_vectors.repartition(2 * n_tasks, by).groupBy(by)
        results.append(small_groups.applyInArrow(cluster_small_group, ddl))
    return reduce(DataFrame.unionByName, results)
