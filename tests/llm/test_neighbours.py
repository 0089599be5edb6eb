import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from marketloom.llm import jobs
from marketloom.llm.hilbert import hilbert_keys
from marketloom.llm.neighbours import SearchConfig, find_nearest_neighbours
from tests.support import as_tuples, assert_rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: np.ndarray, query_ids, k):
    scores = (vectors[query_ids, None] * vectors).sum(axis=2)
    scores[range(len(query_ids)), query_ids] = -np.inf
    return [
        (query_id, rank, int(neighbour_id), query_scores[neighbour_id])
        for query_id, query_scores in zip(query_ids, scores)
        for rank, neighbour_id in enumerate(
            np.argsort(-query_scores, kind="stable")[:k], 1
        )
    ]


def recall(neighbours, vectors, query_ids, k):
    rows = as_tuples(neighbours)
    ground_truth = {
        (row[0], row[2]) for row in brute_force_neighbours(vectors, query_ids, k)
    }
    assert sorted(row[:2] for row in rows) == list(product(query_ids, range(1, k + 1)))
    assert [row[3] for row in rows] == pytest.approx(
        [vectors[row[0]] @ vectors[row[2]] for row in rows], abs=1e-12
    )
    return len(ground_truth & {(row[0], row[2]) for row in rows}) / len(ground_truth)


@pytest.mark.parametrize(("axes", "side"), [(2, 256), (3, 16), (5, 4)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, side):
    cells = np.array(list(product(range(side), repeat=axes)))
    hilbert_indices = np.array([int.from_bytes(key) for key in hilbert_keys(cells)])
    assert sorted(hilbert_indices) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[hilbert_indices.argsort()], axis=0)).sum(axis=1) == 1
    ).all()


def test_job_recall_is_at_least_90_percent(spark, medium_data):
    vectors = np.array(
        pq.read_table(f"{medium_data}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            jobs.report_embedding_neighbours(spark, medium_data),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "search",
    [SearchConfig(probes=40, tile_rows=150), SearchConfig(window=60)],
    ids=["measured on other queries", "narrow"],
)
def test_recall_with_low_intrinsic_dimension_and_unequal_norms(spark, search):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 24))
    vectors *= rng.uniform(0.97, 1, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors))
    neighbours = find_nearest_neighbours(df, df.filter("vec_id < 300"), 10, search)
    assert recall(neighbours, vectors, range(300), 10) >= 0.9


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark, large_tables):
    vectors = np.random.default_rng(1).normal(size=(300, 6)) / 9
    vectors[::3] = 0.7
    df = table(spark, VECTOR_SCHEMA, enumerate(vectors))
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id % 30 = 0"), 5, SearchConfig(curves=2, tile_rows=40)
    )
    assert_rows(neighbours, brute_force_neighbours(vectors, range(0, 300, 30), 5))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (0, [3.0, 0.0]),
        (1, [-1.0, -1.0]),
        (2, [5.0]),
        (3, [1.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
    )
    df = df.withColumns(
        dict.fromkeys(
            ["vector", "rank", "score", "curve", "place", "indexed"], lit("own")
        )
    )
    neighbours = find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_rows(neighbours, [(0, 1, 2, 5.0), (0, 2, 3, 5.0), (0, 3, 1, -3.0)])


@pytest.mark.parametrize(
    "rows",
    [[], [(0, None)], [(0, [1.0])]],
    ids=["no rows", "no vectors", "only the query"],
)
def test_returns_empty_result_without_candidates(spark, rows):
    neighbours = find_nearest_neighbours(*[table(spark, VECTOR_SCHEMA, rows)] * 2, 3)
    assert (
        neighbours.columns == ["query_id", "rank", "vec_id", "score"]
        and neighbours.isEmpty()
    )
