import random

import pytest
from pyspark.sql.functions import col

from marketloom.llm import jobs, simhash
from marketloom.operators.common.components import connected_components, relabel_nodes
from tests.llm import plain
from tests.llm.support import (
    write_corpus,
    documents,
    make_edge_case_rows,
    generate_text,
    add_colliding_columns,
)
from tests.support import as_tuples, assert_rows, table


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [
        (100 + i, f"{generate_text(50, 200)} END{i}", "en", "web", 0) for i in range(6)
    ]
    return (
        make_edge_case_rows()
        + near_duplicates
        + [(200 + i, generate_text(51, 40).title(), "en", "web", 0) for i in range(30)]
    )


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [plain.simhash(row[1]) for row in rows]
    groups = plain.group_by_hamming_distance(fingerprints, 2)

    def get_min_doc_id(group):
        return min(
            {
                row[0]
                for row, fingerprint in zip(rows, fingerprints)
                if fingerprint in group
            }
            - {None},
            default=None,
        )

    return [
        (row[0], f"{fingerprint:016x}", get_min_doc_id(groups[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]


def test_groups_match_brute_force_reference(
    spark, tmp_path, large_tables, rows, expected
):
    assert len({row[1] for row in expected if row[2] == 100}) > 1
    assert_rows(
        jobs.report_simhash_groups(spark, write_corpus(spark, tmp_path, rows)), expected
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, rows, expected):
    deduplicated = as_tuples(simhash.drop_near_duplicates(documents(spark, rows)))
    assert len(deduplicated) == len(set(deduplicated))
    assert set(deduplicated) == {
        add_colliding_columns(row)
        for row, (_, _, min_doc_id) in zip(rows, expected)
        if row[0] == min_doc_id
    }


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_half_radius_hamming_balls_yield_exact_components(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, -1]
    while len(fingerprints) < 40:
        flipped = rng.choice(fingerprints) ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
        )
        fingerprints.append((flipped + 2**63) % 2**64 - 2**63)
    fingerprints_df = table(
        spark, "fingerprint long", [(fingerprint,) for fingerprint in set(fingerprints)]
    )
    components = connected_components(
        simhash.build_fingerprint_edges(fingerprints_df, distance)
    )
    actual_pdf = relabel_nodes(
        fingerprints_df.withColumn("group", col("fingerprint")), "group", components
    ).toPandas()
    groups = actual_pdf.groupby("group").fingerprint.agg(frozenset)
    assert set(groups) == set(
        plain.group_by_hamming_distance(fingerprints, distance).values()
    )


def test_handles_empty_corpus(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
