"""Tests for the common operators, using multi-partition data with one heavily skewed value."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from marketloom.errors import SparkConfigError, SizeLimitError
from marketloom.operators.common import blocks, joins, ordering, sampling
from marketloom.operators.common.components import connected_components, relabel_nodes
from marketloom.operators.common.encoding import ScalingStats, CategoryEncoding
from marketloom.operators.common.pairs import count_pairwise_outcomes
from marketloom.runtime import (
    collect_bounded,
    repartition_across_cores,
    materialize,
    get_partition_count,
    get_shared_dir,
    store,
    temporary_tables,
)
from marketloom.sources.paths import exists
from tests.support import as_tuples, assert_rows, get_physical_plan, table

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    values = np.where(rng.random(500) < 1 / 3, 7, rng.integers(0, 60, 500)).astype(
        float
    )
    return pd.DataFrame(
        {
            "id": rng.permutation(500),
            "kind": rng.choice(["a", "b", "b", "c"], 500),
            "value": values,
        }
    )


@pytest.fixture
def frame(spark, rows):
    return table(
        spark, "id long, kind string, value double", rows.itertuples(index=False)
    )


def test_row_numbers_match_pandas_sort(frame, rows):
    sorted_pdf = rows.sort_values(["value", "id"], ascending=[False, True])
    expected = zip(
        sorted_pdf.id,
        sorted_pdf.groupby("kind").cumcount() + 1,
        sorted_pdf.groupby("kind").id.transform("size"),
    )
    numbered_df = ordering.with_row_numbers(
        frame, [desc("value"), "id"], "place", by=["kind"], start=1, size="size"
    )
    assert_rows(numbered_df.select("id", "place", "size"), expected)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_running_totals_match_pandas_cumsum_including_null_group(frame, rows):
    groups = rows.sort_values("id").groupby("kind").value
    totals_df = ordering.with_running_totals(
        frame.replace("a", None), ["id"], ["value"], by=["kind"]
    )
    assert_rows(
        totals_df.select("id", "value_so_far", "value_total"),
        zip(range(500), groups.cumsum(), groups.transform("sum")),
    )
    assert "SinglePartition" not in get_physical_plan(
        totals_df
    ) and "hashpartitioning" not in get_physical_plan(totals_df)


def test_quantiles_and_medians_are_exact(frame, rows):
    probabilities = {"least": 0.0, "low": 0.137, "median": 0.5, "most": 1.0}
    expected = [
        (kind, *values.quantile(list(probabilities.values())))
        for kind, values in rows.groupby("kind").value
    ]
    assert_rows(
        ordering.exact_quantiles(frame, "value", probabilities, by=["kind"]), expected
    )
    assert_rows(
        ordering.group_medians(frame, ["kind"], "value", "median"),
        rows.groupby("kind").value.median().items(),
    )


def test_pairwise_outcome_counts_match_brute_force(frame, rows):
    signs = [
        np.sign(a - b)
        for a, b in product(rows.value[rows.kind == "a"], rows.value[rows.kind == "b"])
    ]
    group_indicators = tuple((col("kind") == kind).cast("int") for kind in "ab")
    assert_rows(
        count_pairwise_outcomes(frame, "value", [group_indicators]),
        [(0, signs.count(1), signs.count(-1), signs.count(0))],
    )


def test_stratified_sample_preserves_class_proportions_and_ignores_row_order(
    frame, rows
):
    sample_pdf = sampling.stratified_sample(frame, "kind", ["id"], 100).toPandas()
    assert (
        sample_pdf.kind.value_counts() - rows.kind.value_counts() / 5
    ).abs().max() <= 0.5
    assert set(
        sampling.stratified_sample(
            frame.orderBy("value").repartition(3), "kind", ["id"], 100
        )
        .toPandas()
        .id
    ) == set(sample_pdf.id)
    assert set(
        sampling.stratified_sample(frame, "kind", ["id"], 100, seed=1).toPandas().id
    ) != set(sample_pdf.id)


@pytest.mark.parametrize("tables", ["many_partitions", "large_tables"])
def test_connected_components_of_path_and_star_graphs(spark, request, tables):
    request.getfixturevalue(tables)
    edges = [(node, node + 2) for node in range(28)] + [
        (100, leaf) for leaf in range(100, 110)
    ]
    components_df = connected_components(table(spark, "a long, b long", edges))
    nodes_df = table(
        spark,
        "id long, name long",
        [(node, node) for node in [*range(30), *range(100, 110), 500]],
    )
    component_members = (
        relabel_nodes(nodes_df, "name", components_df)
        .toPandas()
        .groupby("name")
        .id.agg(frozenset)
    )
    assert set(component_members) == set(
        map(frozenset, [range(0, 30, 2), range(1, 30, 2), range(100, 110), [500]])
    )


def test_category_encoding_orders_by_code_point_and_maps_unseen_values_to_null(spark):
    encoding = CategoryEncoding.fit(
        table(spark, "x string", [("\U0001f35d",), ("\uff21",), ("",), (None,)]), ["x"]
    )
    encoded_df = encoding.encode(
        table(
            spark, "x string", [("",), ("\uff21",), ("\U0001f35d",), ("new",), (None,)]
        )
    )
    assert as_tuples(encoded_df) == [(0,), (1,), (2,), (None,), (None,)]


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = table(spark, "a int, b double", [(1, 0.1), (3, 0.1)])
    assert as_tuples(
        df.select(*map(ScalingStats.fit(df, "ab").standardised, "ab"))
    ) == [(-1, 0), (1, 0)]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_broadcast_size_check_includes_strings_and_nested_values(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    schema = "key int, nested map<int, array<struct<text: string>>>"
    assert joins.can_broadcast(
        table(spark, schema, [(1, {1: [("x" * 400,)] * 2}), (2, None)])
    )
    assert not joins.can_broadcast(table(spark, schema, [(1, {1: [("x" * 400,)] * 3})]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, large_tables, how):
    left_df = frame.replace("a", None)
    lookup_df = table(spark, "kind string, name int", [("b", 1), ("b", 2), (None, 3)])
    assert_rows(
        joins.lookup_join(left_df, lookup_df, "kind", how),
        as_tuples(left_df.join(lookup_df, "kind", how)),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, large_tables):
    duplicates_df = materialize(
        spark.range(0, 3000, numPartitions=12).select(lit(7).alias("key"))
    )
    joined_df = joins.lookup_join(
        duplicates_df, table(spark, "key int", [(7,), (8,)]), "key"
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().toPandas()["count"].max()
        <= 1000
    )


def test_salted_join_distributes_hot_key_from_single_input_partition(
    spark, large_tables
):
    skewed_df = materialize(
        spark.range(0, 3000, numPartitions=1).withColumn("key", lit(7))
    )
    joined_df = joins.lookup_join(
        skewed_df, table(spark, "key int", [(7,), (8,)]), "key"
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().toPandas()["count"].max()
        <= 1000
    )


def test_salt_bucket_size_scales_up_and_only_oversized_keys_are_split(
    spark, large_tables, monkeypatch
):
    monkeypatch.setattr(joins, "MOST_PIECES", 10)
    skewed_df = spark.range(1000).select(greatest(col("id") % 50, lit(24)).alias("key"))
    assert as_tuples(joins.find_hot_keys(skewed_df, ["key"])) == [(24, 5)]


def test_many_to_many_join_distributes_key_skewed_on_both_sides(spark, large_tables):
    left_df = spark.range(40).select(
        col("id").alias("a"), least("id", lit(3)).alias("key")
    )
    right_df = spark.range(30).select(
        col("id").alias("b"), least("id", lit(3)).alias("key")
    )
    joined_pdf = (
        joins.many_to_many_join(left_df, right_df, "key")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(joined_pdf[["key", "a", "b"]].itertuples(index=False)) == sorted(
        as_tuples(left_df.join(right_df, "key"))
    )
    assert joined_pdf.task.value_counts().max() < len(joined_pdf) / 3


def test_explode_range_is_complete_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(joins, "NUMBERS_PER_PIECE", 4)
    exploded_df = joins.explode_range(spark.range(1, 10, 4), col("id"), "number")
    assert_rows(
        exploded_df, [(count, number) for count in (1, 5, 9) for number in range(count)]
    )


def test_content_hash_supports_maps_and_distinguishes_null_positions(spark):
    df = table(
        spark,
        "`a.b` int, c int, d map<int, int>",
        [(1, None, {1: 2}), (None, 1, {1: 2}), (None, 1, {1: 3})],
    )
    assert df.select(joins.content_hash(df)).distinct().count() == 3


def test_temporary_tables_are_deleted_and_stored_tables_persist(spark):
    with temporary_tables(spark) as store_temporary:
        temp_df = store_temporary(spark.range(5))
        temp_files = temp_df.inputFiles()
        stored_df = store(temp_df)
    assert temp_files and not any(exists(spark, path) for path in temp_files)
    assert stored_df.count() == 5


def test_draw_rows_returns_exact_sample_size_and_ignores_row_order(frame):
    sample = as_tuples(sampling.draw_rows(frame, ["id"], 20))
    assert (
        len(sample) == 20
        and as_tuples(sampling.draw_rows(frame.orderBy("value"), ["id"], 20)) == sample
    )


def test_block_tree_aggregation_survives_cache_eviction(
    spark, frame, rows, monkeypatch
):
    monkeypatch.setattr(blocks, "SUMMARIES_PER_TASK", 2)
    with blocks.RowBlocks.of(
        materialize(frame.repartition(7)), ["id", array("value", lit(1.0))]
    ) as cached_blocks:
        for _ in range(2):
            assert cached_blocks.summarise(
                lambda block: block.sum(axis=0)
            ).tolist() == [rows.id.sum(), rows.value.sum(), 500]
            spark.catalog.clearCache()


def test_repartition_across_cores_never_reduces_partition_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [
        get_partition_count(
            repartition_across_cores(spark.range(0, 999, 1, num_partitions))
        )
        for num_partitions in (1, cores + 3)
    ] == [cores, cores + 3]


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(SparkConfigError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)


def test_materialize_checkpoints_to_configured_shared_dir(spark, frame):
    checkpointed_df = materialize(frame)
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_dir(spark)
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()


def test_connected_components_size_estimate_stays_bounded_across_iterations(spark):
    components_df = connected_components(spark.range(300).select("id", col("id") + 1))
    assert components_df.agg(F.count("*"), count_distinct("component")).first() == (
        301,
        1,
    )
    assert (
        len(
            components_df._jdf.queryExecution()
            .optimizedPlan()
            .stats()
            .productIterator()
            .mkString()
        )
        < 500
    )
