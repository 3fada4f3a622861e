"""Test source mixing: targets against exact arithmetic, and sample counts against their rates."""

from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import lit

from tests.llm import brute_force, corpora
from tests.llm.corpora import create_df
from tests.support import collect_records, collect_rows
from topicmill.llm import jobs, mixing, steps

SOURCES_SCHEMA = "source string, source_size long, weight double"
DOCS_SCHEMA = "doc_id long, source string, text string"


def exact_targets(
    sizes: dict, weights: dict, budget_share: Fraction = Fraction(3, 2)
) -> dict:
    targets, budget = dict.fromkeys(sizes, 0), budget_share * sum(sizes.values())
    uncapped = {
        source: Fraction(weight)
        for source, weight in weights.items()
        if (weight or 0) > 0
    }
    while uncapped:
        targets |= {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            over_cap := [
                source for source in uncapped if targets[source] > 2 * sizes[source]
            ]
        ):
            break
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return {source: float(target) for source, target in targets.items()}


@pytest.mark.parametrize("share", [0.5, 1.5, 3])
def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, share):
    sources = [
        ("a", 10, 5),
        ("b", 300, 5),
        ("c", 700, 4),
        ("d", 4000, 1),
        (None, 900, 1),
    ]
    sources += [("empty", 0, 2), ("unweighted", 50, None), ("unwanted", 50, 0)]
    plan = mixing.plan_mix(create_df(spark, sources, SOURCES_SCHEMA), share)
    sizes, weights = ({row[0]: row[column] for row in sources} for column in (1, 2))
    expected = exact_targets(sizes, weights, Fraction(share))
    assert dict(collect_rows(plan.select("source", "target"))) == pytest.approx(
        expected
    )


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "a10", "a2", "Ａ", "😀", None]
    weighted_df = mixing.assign_cyclic_weights(
        create_df(spark, [(n,) for n in names], "source string"), (5, 2, 1)
    )
    assert dict(collect_rows(weighted_df)) == dict(zip(names, [5, 2, 1] * 3))


def test_sampling_matches_rate_regardless_of_partitioning(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', null) AS source"
    )
    sources_df = create_df(
        spark, [("a", 10_000, 17), (None, 10_000, 3)], SOURCES_SCHEMA
    )
    plan = mixing.plan_mix(sources_df, budget_share=1)
    mixed_rows = collect_rows(mixing.mix(docs_df, plan))
    copy_counts = Counter(row[1:] for row in mixed_rows)
    assert copy_counts == pytest.approx(
        {("a", 1): 10_000, ("a", 2): 7000, (None, 1): 3000}, abs=150
    )
    assert set(mixed_rows) == set(
        collect_rows(mixing.mix(docs_df.repartition(5), plan))
    )
    assert set(mixed_rows) != set(collect_rows(mixing.mix(docs_df, plan, seed=1)))


def test_handles_edge_case_rows(spark, no_broadcast):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "a", None),
        (2, None, "z " * 10**6),
    ]
    docs_df = corpora.with_clashing_columns(
        create_df(spark, [*rows, (3, "blank", " ")], DOCS_SCHEMA)
    )
    sources_df = mixing.compute_source_sizes(
        docs_df, mixing.word_count("text")
    ).withColumn("weight", lit(1))
    plan = mixing.plan_mix(sources_df, budget_share=2)
    result = mixing.mix(
        docs_df.selectExpr("*", "'mine' AS rate", "'old' AS copy"), plan
    ).toArrow()
    expected = {(1, 1): 2, (1, 2): 2, (None, 1): 1, (None, 2): 1, (2, 1): 1, (2, 2): 1}
    assert Counter(collect_rows(result.select(["doc_id", "copy"]))) == expected
    assert corpora.preserves_clashing_columns(result) and set(
        result["rate"].to_pylist()
    ) == {"mine"}


def test_handles_empty_input(spark):
    docs_df = create_df(spark, [], DOCS_SCHEMA)
    assert mixing.mix(
        docs_df, steps.build_source_plan(docs_df, mixing.word_count("text"), (1,))
    ).isEmpty()


def test_source_mix_job_meets_targets(spark):
    texts = dict(corpora.read_table_rows("documents", "doc_id", "text"))
    result = collect_records(jobs.source_mix(spark, corpora.data_folder()), "doc_id")
    assert [row["doc_id"] for row in result] == sorted(texts)
    sizes = Counter()
    sampled_sizes = Counter()
    sum_squares = Counter()
    for row in result:
        assert row["size"] == len(brute_force.split(texts[row["doc_id"]]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
        sum_squares[row["source"]] += row["size"] ** 2
    targets = exact_targets(sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes))))
    assert {row["source"]: row["target"] for row in result} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in result} == sizes
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 2 * sum_squares[source] ** 0.5
        for source in sizes
    )
