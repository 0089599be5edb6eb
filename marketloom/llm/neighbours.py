"""Approximate maximum inner product search using several shifted Hilbert curves.

Vectors and queries are sorted together along each curve using range partitioning. Each query is scored against the
vectors in a window around its position on every curve, and the top matches from all windows are merged. Unless it is
configured, the window size is calibrated on a sample: a few probe queries are answered by brute force, and the
smallest window that reaches the target recall on their true neighbours is used.

Recall is therefore predictable, while cost depends on the data. Vectors with low intrinsic dimensionality need narrow
windows. Vectors spread uniformly over many dimensions require scanning a fixed fraction of all rows, as with any index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    col,
    concat,
    dense_rank,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    percentile,
    sequence,
    size,
    when,
)

from marketloom.functions.numeric import l2_norm
from marketloom.llm.hilbert import HilbertCurves, project_to_unit_sphere
from marketloom.operators.common.blocks import as_matrix
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.ordering import with_running_totals, top_n_per_group
from marketloom.operators.common.sampling import DEFAULT_SEED, draw_rows
from marketloom.runtime import create_local_dataframe, store

_QUERY_BATCH_SIZE = 64
_SCORE_TOLERANCE = 1e-12
_KEYS_SCHEMA = "curve int, key binary, indexed int, vec_id long"
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a search along ``curves`` curves of ``axes`` dimensions, fitted on ``sample_rows`` random vectors.

    ``window`` is the number of rows searched on each side of a query. It defaults to the smallest value that reaches
    ``recall`` on ``probes`` random queries. A task holds at most ``tile_rows`` vectors and ``tile_rows`` queries.
    """

    curves: int = 8
    axes: int = 16
    sample_rows: int = 2048
    window: int | None = None
    recall: float = 0.96
    probes: int = 256
    tile_rows: int = 16_384
    seed: int = DEFAULT_SEED


def _valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_df = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    )
    valid_df = valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))
    return top_n_per_group(valid_df, ["vec_id"], ["vector"], 1).drop("rank")


def _top_k_matches(
    queries: pa.Table, vectors: pa.Table, k: int, is_allowed: np.ndarray | bool = True
) -> pa.Table:
    """Return the top ``k`` matches for each query in a small batch.

    A matrix product selects the candidates. They are then rescored component by component, so that a score does not
    depend on the tile in which it was computed and identical vectors tie exactly.
    """
    query_matrix = as_matrix(queries["vector"])
    vector_matrix = as_matrix(vectors["vector"])
    query_ids = queries["vec_id"].to_numpy()
    vector_ids = vectors["vec_id"].to_numpy()
    is_allowed = is_allowed & (query_ids[:, None] != vector_ids)
    approx_scores = np.where(is_allowed, query_matrix @ vector_matrix.T, -np.inf)
    kth = max(len(vector_matrix) - k, 0)
    tolerance = (
        _SCORE_TOLERANCE
        * np.abs(query_matrix).sum(axis=1)
        * max(vector_matrix.max(), -vector_matrix.min())
    )
    rows, columns = np.nonzero(
        is_allowed
        & (
            approx_scores
            >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
        )
    )
    scores = sum(
        query_matrix[rows, axis] * vector_matrix[columns, axis]
        for axis in range(query_matrix.shape[1])
    )
    order = np.lexsort((vector_ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": vector_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _batch_queries(queries: pa.Table) -> Iterator[pa.Table]:
    return (
        queries.slice(start, _QUERY_BATCH_SIZE)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE)
    )


def _merge(matches: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )


def _curve_positions(
    points: DataFrame, max_norm: float, config: SearchConfig
) -> DataFrame:
    """Compute the running counts of vectors (``place``) and queries (``turn``) at each point along each ``curve``."""
    sample = draw_rows(
        points.filter(col("indexed") == 1), ["vec_id"], config.sample_rows, config.seed
    ).toArrow()
    curves = HilbertCurves.fit(
        project_to_unit_sphere(as_matrix(sample["vector"]), max_norm),
        config.curves,
        config.axes,
        config.seed,
    )

    def compute_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors = as_matrix(batch["vector"])
            unit_vectors = np.where(
                batch["indexed"].to_numpy()[:, None],
                project_to_unit_sphere(vectors, max_norm),
                project_to_unit_sphere(vectors, None),
            )
            for curve in range(config.curves):
                key_columns = {
                    "curve": np.full(len(batch), curve, np.int32),
                    "key": [*map(bytes, curves.keys(unit_vectors, curve))],
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "indexed": batch["indexed"],
                        "vec_id": batch["vec_id"],
                    }
                )

    keyed = store(points.mapInArrow(compute_keys, _KEYS_SCHEMA)).withColumn(
        "asking", 1 - col("indexed")
    )
    running_counts = with_running_totals(
        keyed, ["key", "indexed", "vec_id"], ["indexed", "asking"], by=["curve"]
    )
    renames = {"indexed_so_far": "place", "asking_so_far": "turn"}
    return store(
        running_counts.withColumnsRenamed(renames).select(
            "curve", "indexed", "vec_id", "place", "turn"
        )
    )


def _estimate_window(
    points: DataFrame, positions: DataFrame, k: int, config: SearchConfig
) -> int:
    """Estimate the window that reaches the target recall, from each true neighbour's minimum curve distance to its probe."""
    is_indexed = col("indexed") == 1
    probes = (
        draw_rows(points.filter(~is_indexed), ["vec_id"], config.probes, config.seed)
        .toArrow()
        .combine_chunks()
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for queries in _batch_queries(probes):
                yield from _top_k_matches(queries, pa.table(batch), k).to_batches()

    ground_truth = _merge(
        points.filter(is_indexed).mapInArrow(brute_force_search, _MATCHES_SCHEMA), k
    )
    probe_positions = positions.filter(
        ~is_indexed & col("vec_id").isin(probes["vec_id"].to_pylist())
    )
    probe_positions = probe_positions.select(
        "curve", col("vec_id").alias("query_id"), col("place").alias("query_place")
    )
    # Both broadcast tables are bounded by the number of probes.
    distances = (
        positions.filter(is_indexed)
        .join(broadcast(ground_truth), "vec_id")
        .join(broadcast(probe_positions), ["curve", "query_id"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(col("place") - col("query_place"))).alias("distance"))
    )
    return distances.agg(ceil(percentile("distance", config.recall))).first()[0] or 0


def _search_tile(queries: pa.Table, vectors: pa.Table, window: int, k: int) -> pa.Table:
    vectors = vectors.sort_by("place").combine_chunks()
    positions = vectors["place"].to_numpy()
    matches = []
    for query_batch in _batch_queries(queries.sort_by("place")):
        centres = query_batch["place"].to_numpy()[:, None]
        start, end = np.searchsorted(
            positions, [centres.min() - window, centres.max() + window + 1]
        )
        in_window = (positions[start:end] >= centres - window) & (
            positions[start:end] <= centres + window
        )
        matches.append(
            _top_k_matches(query_batch, vectors.slice(start, end - start), k, in_window)
        )
    return pa.concat_tables(matches)


def _search_windows(
    positioned_points: DataFrame, num_vectors: int, window: int, k: int, tile_rows: int
) -> DataFrame:
    """Tile each curve's vectors (``block``) and queries (``crew``), then cogroup and search tiles within the window."""

    def tile_index(row_number: Column) -> Column:
        return floor((row_number - 1) / tile_rows)

    position = col("place")
    group_keys = ["curve", "block", "crew"]
    blocks_in_window = sequence(
        tile_index(greatest(position - window, lit(1))),
        tile_index(least(position + window, lit(num_vectors))),
    )
    queries = positioned_points.filter(col("indexed") == 0).withColumn(
        "crew", tile_index(col("turn"))
    )
    queries = queries.withColumn("block", explode(blocks_in_window))
    vectors = positioned_points.filter(col("indexed") == 1).withColumn(
        "block", tile_index(position)
    )
    vectors = lookup_join(
        vectors, store(queries.select(group_keys).distinct()), ["curve", "block"]
    )
    columns = [*group_keys, "place", "vec_id", "vector"]
    grouped_queries, grouped_vectors = (
        df.select(columns).toDF(*columns).groupBy(*group_keys)
        for df in (queries, vectors)
    )
    return grouped_queries.cogroup(grouped_vectors).applyInArrow(
        lambda left, right: _search_tile(left, right, window, k), _MATCHES_SCHEMA
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's approximate top ``k`` vectors as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner product, with ties
    broken by the smaller id. A query never matches its own id, and matches all other vectors if there are fewer than
    ``k``. Rows are dropped if the id is null or the vector is null, empty, all zeros or has a null or non-finite
    component. Duplicate ids are deduplicated, keeping the vector that sorts first. Shorter vectors are zero-padded.
    If either input is empty, so is the result.
    """
    inputs = _valid_vectors(vectors).withColumn("indexed", lit(1)), _valid_vectors(
        queries
    ).withColumn("indexed", lit(0))
    points = store(inputs[0].union(inputs[1]))
    num_vectors, num_queries, max_norm, num_dims = points.agg(
        F.sum("indexed"),
        F.sum(1 - col("indexed")),
        F.max(when(col("indexed") == 1, l2_norm("vector"))),
        F.max(size("vector")),
    ).first()
    if not num_vectors or not num_queries:
        return _merge(
            create_local_dataframe(vectors.sparkSession, [], _MATCHES_SCHEMA), k
        )
    points = points.withColumn(
        "vector", concat("vector", array_repeat(lit(0.0), num_dims - size("vector")))
    )
    positions = _curve_positions(points, max_norm, config)
    window = max(config.window or _estimate_window(points, positions, k, config), k + 1)
    positioned_points = positions.join(points, ["indexed", "vec_id"])
    return _merge(
        _search_windows(positioned_points, num_vectors, window, k, config.tile_rows), k
    )
