"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

import os
import random
import time
from collections import Counter

import numpy as np
import pytest

from tests import plain
from tests.support import Tables, assert_rows, collect_rows, stored
from tests.test_vectors import nearest
from topicmill.jobs import streams
from topicmill.streaming.batches import BatchTable, sum_by_key
from topicmill.streaming.density import DensityClusters
from topicmill.streaming.models import DecayConfig

A_YEAR_AGO = time.time() - 365 * 24 * 3600


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a runner that streams a table to a job as three files and returns the final result."""

    def run_stream(job, tables: Tables, table_name: str, **options):
        static_tables = ("dict_entries", "stop_lines", "saved_centers")
        source = Tables.write(
            tmp_path / "in", **{table: tables.rows(table) for table in static_tables}
        )
        rows = tables.rows(table_name)
        random.Random(1).shuffle(rows)
        run_stream.parts = [rows[offset::3] for offset in range(3)]
        source.append(table_name, run_stream.parts[0])
        source.append(table_name, run_stream.parts[1])
        job(spark, source.path, str(tmp_path / "out"), batch_files=1, **options)
        # Simulate a crash after the second batch is written but before it is committed.
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "out/checkpoint/commits" / commit_file).unlink()
        # The last file is a backfill that retains its old modification time.
        os.utime(
            source.append(table_name, run_stream.parts[2]), (A_YEAR_AGO, A_YEAR_AGO)
        )
        return job(spark, source.path, str(tmp_path / "out"), batch_files=1, **options)

    return run_stream


@pytest.mark.parametrize(
    "job, name",
    [
        (streams.stream_document_frequency, "review_tokens"),
        (streams.stream_class_accuracy, "run_predictions"),
    ],
)
def test_results_are_independent_of_batch_boundaries(spark, built, follow, job, name):
    assert_rows(follow(job, built, name), collect_rows(job(spark, built.path)))


def test_each_vector_is_assigned_once(spark, built, follow, tmp_path):
    result_df = follow(streams.stream_assign_vectors, built, "stored_vectors")
    assert_rows(
        result_df, collect_rows(streams.stream_assign_vectors(spark, built.path))
    )
    ids, _ = plain.load_valid_vectors(built, "stored_vectors", 100)
    assert [
        row["doc_id"] for row in stored(tmp_path / "out/assignments", "doc_id")
    ] == ids
    assert len(stored(tmp_path / "out/broken", "doc_id")) == 6


def test_each_news_file_is_appended_once(tables, follow, tmp_path):
    files = tables.rows("news_files")
    expected = [
        (p, ts, *plain.parse_article(p, data))
        for p, ts, data in files
        if data is not None
    ]
    assert_rows(follow(streams.stream_news_consolidate, tables, "news_files"), expected)
    unreadable = stored(tmp_path / "out/corpus/status=unreadable", "file_path")
    assert len(unreadable) == len(files) - len(expected)


def test_upsert_keeps_latest_note_per_page(tables, follow):
    lines = plain.note_lines(tables)
    sorted_notes = sorted(
        tables.rows("travel_notes"),
        key=lambda row: (row[3] is not None, row[3], row[0]),
    )
    latest_by_page = {
        page: (page, n, site, ts, lines[n]) for n, page, site, ts, _ in sorted_notes
    }
    assert_rows(
        follow(streams.stream_note_tokens_upsert, tables, "travel_notes"),
        latest_by_page.values(),
    )


def test_late_and_duplicate_notes_are_counted_once_by_event_date(tables, follow):
    entries = plain.lexicon(tables).entries
    note_tokens = plain.note_cuts(tables)
    mention_counts, note_counts = Counter(), Counter()
    for note_id, _, site, event_time, _ in set(tables.rows("travel_notes")):
        dict_names = [
            entries[token][2]
            for token in note_tokens[note_id]
            if token in entries and event_time
        ]
        mention_keys = [
            (event_time.date(), site, name)
            for name in dict_names
            if name in ("sights", "food")
        ]
        mention_counts.update(mention_keys)
        note_counts.update(set(mention_keys))
    expected = [(*key, n, note_counts[key]) for key, n in mention_counts.items()]
    assert_rows(follow(streams.stream_daily_mentions, tables, "travel_notes"), expected)


def test_streaming_density_clusters_match_batch_result(tables, follow):
    expected = plain.point_roles(*plain.load_valid_vectors(tables, "plane_points", 2))
    assert_rows(
        follow(streams.stream_density_clusters, tables, "plane_points"), expected
    )


def test_density_batch_reads_only_affected_region_partitions(spark, tmp_path):
    def create_points_df(rows):
        return spark.createDataFrame(rows, "point_id long, x double, y double")

    clusters = DensityClusters(spark, str(tmp_path), 0.2, 2, n_regions=16)
    clusters.add(create_points_df([(n, 1000.0 * n + 9, 9.0) for n in range(40)]), 0)
    (target_region,) = (
        clusters.points.read().filter("point_id = 3").select("region").first()
    )
    for file in tmp_path.glob("points/*/*/*.parquet"):
        if file.parent.name != f"region={target_region}":
            # Corrupt the other partitions so that reading them fails the test.
            file.write_bytes(b"no table")
    nearby_df = clusters.stored_near(create_points_df([(99, 3009.1, 9.0)]), 1)
    assert collect_rows(nearby_df.select("point_id")) == [(3,)]


def expected_center_updates(
    tables, batches: list[list], config: DecayConfig
) -> list[list[tuple]]:
    ids, initial_centers = plain.load_valid_vectors(tables, "saved_centers", 100)
    centers = initial_centers.copy()
    weights = np.full(len(ids), config.prior_weight)
    models = []
    for matrix in map(np.array, batches):
        labels = nearest(matrix, centers)[0]
        for c in set(labels):
            decay_factors = config.decay ** np.arange(sum(labels == c) + 1)
            old_weight = weights[c] * decay_factors[-1]
            batch_weight = decay_factors[:-1].sum()
            weights[c] = old_weight + batch_weight
            centers[c] = (
                old_weight * centers[c]
                + batch_weight * matrix[labels == c].mean(axis=0)
            ) / weights[c]
        shifts = np.linalg.norm(centers - initial_centers, axis=1)
        models.append(list(zip(ids, centers.tolist(), weights, shifts)))
    return models


@pytest.mark.parametrize("how", [DecayConfig(0.9, 5.0), DecayConfig(1.0, 100.0)])
def test_streaming_kmeans_updates_centers_with_decay(built, follow, tmp_path, how):
    result_df = follow(
        streams.stream_kmeans_update, built, "stored_vectors", forgetting=how
    )
    valid_vectors = dict(zip(*plain.load_valid_vectors(built, "stored_vectors", 100)))
    batches = [
        [valid_vectors[n] for n, _ in part if n in valid_vectors]
        for part in follow.parts
    ]
    assert_rows(result_df, expected_center_updates(built, batches, how)[-1])
    assert len(list((tmp_path / "out/models").glob("batch=*"))) == 3


def test_feed_batches_are_processed_in_order_exactly_once(spark, built, tmp_path):
    feed = built.rows("vector_feed")
    source = Tables.write(tmp_path, saved_centers=built.rows("saved_centers"))
    for batch_ids in ((2, 5), (9,)):
        for part in (feed[::2], feed[1::2]):
            source.append("vector_feed", [row for row in part if row[1] in batch_ids])
        result_df = streams.follow_vector_feed(
            spark, source.path, str(tmp_path / "out")
        )
    vectors = dict(zip(*plain.load_valid_vectors(built, "stored_vectors", 100)))
    batches = [
        [vectors[n] for n, b, _ in feed if b == batch_id and n in vectors]
        for batch_id in (2, 5, 9)
    ]
    models = zip((2, 5, 9), expected_center_updates(built, batches, DecayConfig()))
    assert_rows(
        result_df,
        [(batch_id, *center) for batch_id, model in models for center in model],
    )


def test_batch_table_deletes_superseded_batches_from_current_run_only(spark, tmp_path):
    for batch_ids in ([0], range(1, 10)):
        table = BatchTable(
            spark, str(tmp_path), "n long", sum_by_key(), snapshot_every=3
        )
        for batch_id in batch_ids:
            table.write(batch_id, spark.range(1, 2).toDF("n"))
    assert [batch_id for batch_id in range(10) if table.has(batch_id)] == [
        0,
        5,
        6,
        7,
        8,
        9,
    ]
    assert (collect_rows(table.read()), collect_rows(table.read(before=8))) == (
        [(10,)],
        [(8,)],
    )


def test_batch_table_ignores_replays_and_uncommitted_batches(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), "key long, n long", sum_by_key("key"), snapshot_every=3
    )
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.write(
            batch_id, spark.createDataFrame([(batch_id % 2, 1), (9, 10)], table.schema)
        )
    spark.createDataFrame([(9, 500)], table.schema).write.parquet(
        str(tmp_path / "batch=4")
    )
    (tmp_path / "batch=4/_SUCCESS").unlink()
    assert_rows(table.read(), [(0, 2), (1, 2), (9, 40)])
    assert_rows(table.read(before=2), [(0, 1), (1, 1), (9, 20)])
    assert_rows(table.changes().select("batch").distinct(), [(2,), (3,)])
