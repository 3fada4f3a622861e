"""Tests for the query plan utilities that handle data skew and large inputs."""

import math
import re
from itertools import combinations, product

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from tests.support import assert_rows, collect_rows
from topicmill.functions.numbers import log_rising_factorial
from topicmill.jobs import features, ingest, labels
from topicmill.plans import joins, workspace
from topicmill.plans.blocks import STATE_SCHEMA, HeldBlocks, map_blocks, pack_blocks
from topicmill.plans.models import JoinedModel
from topicmill.plans.ordering import number_rows
from topicmill.plans.tiles import map_tiles

CONTINGENCY_SCHEMA = "label int, cluster int, n long"


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def create_skewed_df(spark, n_rows: int, id_col: str):
    """Create a DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 200)
    return spark.range(n_rows, numPartitions=8).select(
        key.alias("key"), col("id").alias(id_col)
    )


def largest_partition_share(df) -> float:
    sizes = [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(params=[200, 0], ids=["hot rows broadcast", "hot keys salted"])
def large_table(spark, request):
    """Lower the broadcast threshold so that either one row or no rows can be broadcast."""
    spark.conf.set(joins.BROADCAST_SETTING, request.param)
    yield
    spark.conf.unset(joins.BROADCAST_SETTING)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_on_large_table_matches_regular_join(
    spark, large_table, monkeypatch, how
):
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_TASK", 50)
    facts_df = create_skewed_df(spark, 6000, "fact")
    lookup_df = spark.range(150).selectExpr("int(id) key", "-id v")
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_rows(joined_df, collect_rows(facts_df.join(lookup_df, "key", how)))


def test_hot_key_is_spread_across_partitions(spark, large_table, monkeypatch):
    monkeypatch.setattr(joins, "LOOKUP_ROWS_PER_TASK", 200)
    joined_df = joins.lookup_join(
        create_skewed_df(spark, 60_000, "fact"), spark.range(200).toDF("key"), ["key"]
    )
    assert (
        largest_partition_share(workspace.materialize(joined_df).filter("key = 0"))
        < 0.4
    )


@pytest.mark.parametrize("uses", [None, "count"])
def test_hot_key_detection_does_not_recompute_fact_table(spark, large_table, uses):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    facts_df = create_skewed_df(spark, 6000, "fact")
    instrumented_df = facts_df.mapInArrow(count_rows, facts_df.schema)
    joined_df = joins.lookup_join(
        instrumented_df, facts_df.groupBy("key").count(), ["key"], "left", uses
    )
    assert len(collect_rows(joined_df)) == n_computed.value == 6000


@pytest.mark.parametrize("blocks_per_task", [10_000, 2])
def test_joined_model_does_not_reshuffle_documents(
    spark, monkeypatch, capsys, blocks_per_task
):
    def init_state(block):
        yield block.leave(block.doc_ids)

    def summarize_block(block, model_rows):
        assert block.state == block.doc_ids.tobytes()
        yield {"n": [len(block.rows)], "total": [model_rows["value"].sum()]}

    monkeypatch.setattr(
        "topicmill.plans.models.BLOCKS_PER_FEATURE_TASK", blocks_per_task
    )
    docs_df = spark.range(80, numPartitions=8).selectExpr(
        "id AS doc_id", "array(0L, 1L) AS features"
    )
    model = JoinedModel(spark.range(3).selectExpr("id AS feature", "id + 1 AS value"))
    with HeldBlocks(pack_blocks(docs_df)) as blocks:
        states_df = workspace.materialize(
            map_blocks(blocks.stored, init_state, STATE_SCHEMA)
        )
        result_df = model.map_blocks(
            blocks, summarize_block, "n long, total long", states_df
        )
        assert collect_rows(result_df) == [(10, 3)] * 8
        result_df.explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = set(re.findall(r"\) Exchange\nInput.*", plan))
    # The documents are shuffled only once, to populate the cache.
    assert "InMemoryRelation" in plan
    assert sum("doc_ids" in columns for columns in shuffle_inputs) == 1
    assert (
        len(re.findall(r"\) Exchange\nInput.*doc_ids.*\nArguments.*ENSURE", plan)) == 0
    )


def test_tiled_join_matches_regular_join(spark):
    left_df = create_skewed_df(spark, 300, "a")
    right_df = create_skewed_df(spark, 450, "b")
    assert_rows(
        joins.tiled_join(left_df, right_df, ["key"], 20),
        collect_rows(left_df.join(right_df, "key")),
    )


def test_rows_in_same_cell_are_paired_once_unless_kind_bitmasks_overlap(spark):
    rows = [(n, n % 3 and n % 7, n // 5 % 4 if n % 7 < 4 else 0) for n in range(150)]

    def generate_pairs(tile, n_left):
        ids = tile["doc_id"].to_pylist()
        pairs = list(product(ids[:n_left], ids[n_left:])) or list(combinations(ids, 2))
        yield {"a": [min(pair) for pair in pairs], "b": [max(pair) for pair in pairs]}

    cells_df = spark.createDataFrame(rows, "doc_id long, cell int, kind int")
    expected = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and not a[2] & b[2]
    ]
    for tile_size in (2, 20):
        assert_rows(
            map_tiles(cells_df, tile_size, generate_pairs, "a long, b long"), expected
        )


def test_size_estimate_counts_bytes_in_nested_values(spark):
    nested_df = spark.range(10).selectExpr(
        "array(struct(repeat('字', 1000) AS s)) AS v"
    )
    assert 30_000 < joins.materialize_with_size(nested_df)[1] < 31_000


def test_rows_are_numbered_across_partitions(spark):
    df = create_skewed_df(spark, 20_000, "id").na.drop()
    numbered_df = number_rows(df, ["key", "id"], "position", start=1)
    assert collect_rows(numbered_df) == [
        (*row, pos) for pos, row in enumerate(sorted(collect_rows(df)), 1)
    ]
    assert largest_partition_share(numbered_df) < 0.3


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(spark)


def test_outputs_default_to_shared_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in workspace.resolve_output_dir(
        spark, None, "job"
    )


@pytest.mark.parametrize("job", [features.term_counts, features.hashed_term_counts])
def test_term_counts_use_no_aggregation_or_python_udf(spark, built, job):
    assert not re.search("Aggregate|Python", get_executed_plan(job(spark, built.path)))


def test_label_from_name_does_not_read_file_contents(spark, built):
    plan = get_executed_plan(ingest.label_from_name(spark, built.path))
    assert "ReadSchema: struct<file_path:string>" in plan


def test_label_preview_applies_limit_before_shuffle(spark, built):
    plan = get_executed_plan(labels.label_preview(spark, built.path))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_log_rising_factorial_is_accurate_for_small_and_large_counts(spark):
    cases = [(x, n) for x in (0.1, 3.1, 900.5, 4e13) for n in (0, 1, 7, 8, 9, 5000)]
    df = spark.createDataFrame(cases, "x double, n long")
    actual = [
        value
        for (value,) in collect_rows(
            df.select(log_rising_factorial(col("x"), col("n")))
        )
    ]
    expected = [math.fsum(math.log(x + step) for step in range(n)) for x, n in cases]
    assert actual == pytest.approx(expected, rel=1e-11)


def test_blocks_from_skewed_input_get_one_partition_each(spark, monkeypatch):
    monkeypatch.setattr("topicmill.plans.blocks.BLOCK_ENTRIES", 20)
    docs_df = spark.range(320, numPartitions=4).selectExpr(
        "id AS doc_id", "array(0L, 1L) AS features"
    )
    cached_blocks = HeldBlocks(pack_blocks(docs_df.filter("doc_id >= 240")))
    partition_ids = (
        cached_blocks.rows(aligned=True).selectExpr("spark_partition_id()").collect()
    )
    assert len(set(partition_ids)) == cached_blocks.n_blocks == 8
