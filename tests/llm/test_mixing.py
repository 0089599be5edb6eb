from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from marketloom.llm import jobs, mixing
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    add_colliding_columns,
)
from tests.support import as_tuples, assert_rows


def make_rows_with_sizes(**sizes_by_source):
    texts = [
        (source, "word " * size)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return [
        (doc_id, text, "en", source, 0) for doc_id, (source, text) in enumerate(texts)
    ]


def get_targets_by_source(plan):
    return dict(as_tuples(plan.select("source", "target").distinct()))


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark, tmp_path):
    # With a 1,500-word budget, B exceeds its cap first and b only after redistribution.
    # The remainder is weighted 1:3 between a and the null source.
    rows = make_rows_with_sizes(B=[20], a=[400], b=[200]) + [
        (9, "word " * 380, "en", None, 0)
    ]
    report = jobs.report_source_mixture(spark, write_corpus(spark, tmp_path, rows))
    assert get_targets_by_source(report) == pytest.approx(
        {"B": 40, "a": 300, "b": 400, None: 760}
    )


def test_caps_copies_at_max_epochs(spark):
    weights = mixing.named_weights({"a": 1, "b": 5})
    plan = mixing.plan_mixture(
        documents(spark, make_rows_with_sizes(a=[5, 7], b=[3], c=[9])),
        weights,
        budget=10,
        max_epochs=3,
    )
    assert_rows(plan.select("doc_id", "copies"), [(0, 3), (1, 3), (2, 3), (3, 0)])


def test_sampling_is_deterministic_and_within_one_document_of_each_target(
    spark, large_tables
):
    rows = make_rows_with_sizes(
        hot=[1 + i * 37 % 90 for i in range(900)], ties=[30] * 400, small=range(1, 60)
    )
    weights = mixing.named_weights({"hot": 2, "ties": 3, "small": 1})
    plan = mixing.plan_mixture(documents(spark, rows), weights, budget=0.6)
    for _, group in plan.toPandas().groupby("source"):
        assert (
            abs((group["size"] * group.copies).sum() - group.target.iloc[0])
            < group["size"].max()
        )
        assert ((group.copies - group.target / group.source_size).abs() < 1).all()
    baseline = as_tuples(plan.select("doc_id", "copies"))
    for seed, should_match in [(42, True), (1, False)]:
        rerun_plan = mixing.plan_mixture(
            documents(spark, rows[::-1]).repartition(5), weights, budget=0.6, seed=seed
        )
        assert (
            sorted(as_tuples(rerun_plan.select("doc_id", "copies"))) == sorted(baseline)
        ) == should_match


def test_emits_edge_case_rows_unchanged_with_planned_copy_counts(
    spark, many_partitions
):
    rows = make_edge_case_rows()
    weights = mixing.round_robin_weights([3, 1, 2])
    plan = as_tuples(
        mixing.plan_mixture(documents(spark, rows), weights).select(
            "doc_id", "size", "copies"
        )
    )
    assert Counter(row[:2] for row in plan) == Counter(
        (row[0], len(plain.words(row[1]))) for row in rows
    )
    mixed = as_tuples(mixing.mix_documents(documents(spark, rows), weights))
    assert (
        set(mixed) <= set(map(add_colliding_columns, rows))
        and max(row[2] for row in plan) == 2
    )
    expected_counts = Counter(row[:2] for row in plan for _ in range(row[2]))
    assert (
        Counter((row[0], len(plain.words(row[1]))) for row in mixed) == expected_counts
    )


def test_distributes_heavily_duplicated_row_across_partitions(spark, many_partitions):
    duplicates = spark.range(40_000).selectExpr(
        "7 AS doc_id", "'one word' AS text", "'web' AS source"
    )
    partition_counts = (
        mixing.mix_documents(duplicates, mixing.round_robin_weights([1]))
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for _, count in as_tuples(partition_counts)]
    assert sum(counts) == 60_000 and max(counts) <= 30_000


@pytest.mark.parametrize(
    "rows", [[], make_rows_with_sizes(a=[0, 0])], ids=["no rows", "no words"]
)
def test_empty_corpus_produces_empty_mixture(spark, rows):
    assert mixing.mix_documents(
        documents(spark, rows), mixing.round_robin_weights([1])
    ).isEmpty()


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="may not be negative"):
        mixing.plan_mixture(
            documents(spark, make_rows_with_sizes(a=[1])),
            mixing.named_weights({"a": -1}),
        )
