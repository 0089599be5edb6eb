"""Top-k similarity search over sparse vectors using an inverted index, without shuffling all candidate pairs.

A feature's audience is its bounded posting list: every vector that contains a rare feature, or a selected subset.
Vectors are packed into materialized blocks of bounded size, and each task compares two blocks (a tile). Posting lists
are not replicated per member. Vectors with few entries have the largest weights and are searched first, so that later
waves of blocks return only the few matches that outscore those already found.

A long vector, such as a very popular title, would skew its block. Its entries are hash-partitioned across all blocks
instead, and every partial sum that involves it is returned for the caller to aggregate.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from marketloom.functions.numeric import rounded_sort_key
from marketloom.operators.common.joins import lookup_join, union_all
from marketloom.operators.common.ordering import with_running_totals, top_n_per_group
from marketloom.runtime import materialize_as_parquet, materialize, compute_task_count

ENTRIES_PER_BLOCK = 2_000_000
PRODUCTS_PER_TASK = (2_000_000, 400_000_000)
PRODUCTS_AT_ONCE = 100_000
WAVE_GROWTH_FACTOR = 8

_TIE_MARGIN = 2e-9
_PAIR_SCHEMA = "id long, other long, score double, similarity double, shared long, is_partial boolean, block int"


def _group_offsets(group_ids: np.ndarray, count: int) -> np.ndarray:
    """Return CSR-style offsets: the start of each of ``count`` groups after sorting, then the end of the last."""
    return np.append(0, np.bincount(group_ids, minlength=count).cumsum()).astype(
        np.int32
    )


def _expand_groups(
    offsets: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each member of the given groups, return its group's index in ``group_ids`` and its own position."""
    sizes = offsets[group_ids + 1] - offsets[group_ids]
    group_idx = np.repeat(np.arange(len(group_ids)), sizes)
    return (
        group_idx,
        np.arange(len(group_idx))
        + (offsets[group_ids + 1] - sizes.cumsum())[group_idx],
    )


def _pack_block(entries: pa.Table) -> pa.Table:
    """Serialize a block's posting lists and its entries, sorted by vector and feature (both indexed in id order)."""
    ids, first_entries, vector = np.unique(
        entries["id"].to_numpy(), return_index=True, return_inverse=True
    )
    features, feature = np.unique(entries["feature"].to_numpy(), return_inverse=True)
    order = np.argsort(vector * len(features) + feature)
    vector = vector[order].astype(np.int32)
    feature = feature[order].astype(np.int32)
    in_audience = entries["in_audience"].to_numpy()[order]
    inside = np.flatnonzero(in_audience).astype(np.int32)
    outside = np.flatnonzero(~in_audience).astype(np.int32)
    block = SimpleNamespace(
        ids=ids,
        is_long=entries["is_long"].to_numpy()[first_entries],
        features=features,
        vector=vector,
        feature=feature,
        weight=entries["weight"].to_numpy()[order],
        audiences=inside[np.argsort(feature[inside], kind="stable")],
        audience_starts=_group_offsets(feature[inside], len(features)),
        outside=outside,
        outside_starts=_group_offsets(vector[outside], len(ids)),
    )
    return pa.table({"block": entries["block"][:1], "packed": [pickle.dumps(block)]})


def _iter_candidate_pairs(
    queries: SimpleNamespace, targets: SimpleNamespace
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted batches of candidate pairs with their dot products and shared feature counts over the audiences."""
    audience = targets.features.searchsorted(queries.features).clip(
        max=len(targets.features) - 1
    )
    costs = (
        np.diff(targets.audience_starts)[audience]
        * (targets.features[audience] == queries.features)
    )[queries.feature]
    probe_entries = np.flatnonzero(costs)
    batch_ids = (np.bincount(queries.vector, costs).cumsum() // PRODUCTS_AT_ONCE)[
        queries.vector[probe_entries]
    ]
    for entries in np.split(probe_entries, np.flatnonzero(np.diff(batch_ids)) + 1):
        entry_idx, posting_idx = _expand_groups(
            targets.audience_starts, audience[queries.feature[entries]]
        )
        query_entries = entries[entry_idx]
        target_entries = targets.audiences[posting_idx]
        pairs, pair_idx = np.unique(
            queries.vector[query_entries] * np.int64(len(targets.ids))
            + targets.vector[target_entries],
            return_inverse=True,
        )
        dot_products = np.bincount(
            pair_idx, queries.weight[query_entries] * targets.weight[target_entries]
        )
        yield *np.divmod(pairs, len(targets.ids)), dot_products, np.bincount(pair_idx)


def _non_audience_overlap(
    queries: SimpleNamespace,
    targets: SimpleNamespace,
    query_idx: np.ndarray,
    target_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For sorted pairs, return dot products and shared feature counts over the target's non-audience entries."""
    start, stop = queries.vector.searchsorted(
        np.array([query_idx[0], query_idx[-1] + 1], np.int32)
    )
    pair_idx, member_idx = _expand_groups(targets.outside_starts, target_idx)
    target_entries = targets.outside[member_idx]
    query_entries = slice(start, stop)
    features, query_feature_idx = np.unique(
        queries.features[queries.feature[query_entries]], return_inverse=True
    )
    target_features = targets.features[targets.feature[target_entries]]
    target_feature_idx = features.searchsorted(target_features).clip(
        max=len(features) - 1
    )
    keys = queries.vector[query_entries] * np.int64(len(features)) + query_feature_idx
    lookup_keys = query_idx[pair_idx] * len(features) + target_feature_idx
    key_idx = keys.searchsorted(lookup_keys).clip(max=len(keys) - 1)
    is_match = (keys[key_idx] == lookup_keys) & (
        features[target_feature_idx] == target_features
    )
    products = (
        queries.weight[query_entries][key_idx[is_match]]
        * targets.weight[target_entries[is_match]]
    )
    return np.bincount(pair_idx[is_match], products, len(query_idx)), np.bincount(
        pair_idx[is_match], minlength=len(query_idx)
    )


def _non_audience_norms(block: SimpleNamespace) -> np.ndarray:
    return np.sqrt(
        np.bincount(
            block.vector[block.outside],
            block.weight[block.outside] ** 2,
            len(block.ids),
        )
    )


def _top_matches_in_tile(
    queries: SimpleNamespace,
    targets: SimpleNamespace,
    thresholds: np.ndarray,
    count: int,
    by_similarity: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield each query vector's top matches in the target block that reach its score threshold."""
    query_residual_norms = _non_audience_norms(queries)
    target_residual_norms = _non_audience_norms(targets)

    def build_batch(
        query_idx: np.ndarray,
        target_idx: np.ndarray,
        *metrics: np.ndarray,
        is_partial: bool,
    ) -> pa.RecordBatch:
        columns = [
            queries.ids[query_idx],
            targets.ids[target_idx],
            *metrics,
            np.full(len(query_idx), is_partial),
        ]
        return pa.record_batch(
            columns, ["id", "other", "score", "similarity", "shared", "is_partial"]
        )

    for query_idx, target_idx, audience_dot, shared in _iter_candidate_pairs(
        queries, targets
    ):
        is_distinct, is_partial = (
            queries.ids[query_idx] != targets.ids[target_idx],
            queries.is_long[query_idx] | targets.is_long[target_idx],
        )
        if (mask := is_distinct & is_partial).any():
            yield build_batch(
                query_idx[mask],
                target_idx[mask],
                audience_dot[mask],
                audience_dot[mask],
                shared[mask],
                is_partial=True,
            )
        upper_bound = (
            audience_dot
            + query_residual_norms[query_idx] * target_residual_norms[target_idx]
            if by_similarity
            else audience_dot
        )
        if not (
            mask := is_distinct & ~is_partial & (upper_bound >= thresholds[query_idx])
        ).any():
            continue
        query_idx, target_idx, audience_dot, shared = (
            query_idx[mask],
            target_idx[mask],
            audience_dot[mask],
            shared[mask],
        )
        residual_dot, residual_shared = _non_audience_overlap(
            queries, targets, query_idx, target_idx
        )
        score = audience_dot + residual_dot if by_similarity else audience_dot
        rank_order = np.argsort(
            (query_idx << 32) - np.rint(1e9 * score).astype(np.int64), kind="stable"
        )
        top_idx = rank_order[
            np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < count
        ]
        matches = build_batch(
            query_idx,
            target_idx,
            score,
            audience_dot + residual_dot,
            shared + residual_shared,
            is_partial=False,
        )
        yield matches.take(top_idx[score[top_idx] >= thresholds[query_idx[top_idx]]])


def _search_tiles(
    count: int, by_similarity: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, packed_queries, packed_targets, known_thresholds in zip(
            batch["block"], batch["packed"], batch["searched"], batch["floors"]
        ):
            queries = pickle.loads(packed_queries.as_buffer())
            targets = pickle.loads(packed_targets.as_buffer())
            thresholds = np.zeros(len(queries.ids))
            if known_thresholds.is_valid:
                ids, scores = known_thresholds.values.flatten()
                thresholds[queries.ids.searchsorted(ids.to_numpy())] = (
                    scores.to_numpy() - _TIE_MARGIN
                )
            for pairs in _top_matches_in_tile(
                queries, targets, thresholds, count, by_similarity
            ):
                yield pairs.append_column("block", pa.repeat(block, len(pairs)))


def _partition_into_blocks(
    entries: DataFrame, vector_stats: DataFrame, product_count: int
) -> tuple[DataFrame, int]:
    """Return the materialized blocks (one per partition, shortest vectors first) and the block count."""
    total_entries, unsplit_entries = vector_stats.agg(
        F.sum("entries"), F.sum(when(~col("is_long"), col("entries")))
    ).first()
    min_blocks = math.ceil((total_entries or 0) / ENTRIES_PER_BLOCK)
    block_count = max(
        min_blocks,
        compute_task_count(
            vector_stats.sparkSession, product_count, *PRODUCTS_PER_TASK
        ),
    )
    assignments = vector_stats.withColumn("block", lit(0))
    if block_count > 1 and unsplit_entries:
        loads = vector_stats.withColumn(
            "load", when(col("is_long"), 0).otherwise(col("entries"))
        )
        assignments = with_running_totals(loads, ["entries", "id"], ["load"])
        block = floor(
            (col("load_so_far") - 1) / math.ceil(unsplit_entries / block_count)
        ).alias("block")
        assignments = materialize(assignments.select("id", "length", "is_long", block))
    block = when(col("is_long"), pmod(xxhash64("feature"), lit(block_count))).otherwise(
        col("block")
    )
    weight = (col("value") / col("length")).alias("weight")
    blocks = (
        lookup_join(
            entries, assignments.select("id", "length", "is_long", "block"), "id"
        )
        .select(
            block.cast("int").alias("block"),
            "id",
            "feature",
            weight,
            "in_audience",
            "is_long",
        )
        .repartitionById(block_count, "block")
        .groupBy("block")
        .applyInArrow(_pack_block, "block int, packed binary")
    )
    return materialize(blocks), block_count


def _compute_score_thresholds(pairs: DataFrame, count: int) -> DataFrame:
    """Collect per block, as ``floors``, the score at rank ``count`` of each vector with that many matches."""
    ranked = top_n_per_group(
        pairs.select("block", "id", "score"), ["id"], [desc("score")], count
    )
    cutoffs = ranked.filter(col("rank") == count)
    return cutoffs.groupBy("block").agg(
        collect_list(struct("id", "score")).alias("floors")
    )


def best_partners(
    entries: DataFrame,
    vector_stats: DataFrame,
    product_count: int,
    count: int,
    by_similarity: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return fully scored and partially scored candidate pairs, both materialized.

    The first result includes each vector's top ``count`` pairs without a long vector; the second has all pairs with one.

    ``entries`` has ``id``, ``feature``, ``value`` and an ``in_audience`` flag; each vector is compared with the
    audiences of all its features. ``vector_stats`` has each vector's L2 norm (``length``), number of ``entries`` and
    ``is_long`` flag. ``product_count`` is the number of weight products those comparisons require.

    Pairs have ``id``, ``other``, ``similarity``, the number of ``shared`` features and a ranking ``score``. The score
    is the dot product over the audiences, or the full similarity if ``by_similarity``, which requires each audience
    to contain either all vectors with that feature or none. For a pair with a long vector, all three metrics cover
    only the audiences and may be split across several rows.
    """
    blocks, block_count = _partition_into_blocks(entries, vector_stats, product_count)
    query_blocks = blocks.withColumn(
        "floors", lit(None).cast("array<struct<id: long, score: double>>")
    )
    results, wave = [], range(1)
    while True:
        target_blocks = blocks.filter(
            col("block").between(wave[0], wave[-1])
        ).repartitionById(len(wave), "block")
        target_blocks = materialize(
            target_blocks.select(col("packed").alias("searched"))
        )
        tiles = query_blocks.crossJoin(target_blocks.hint("shuffle_replicate_nl"))
        results.append(
            materialize_as_parquet(
                tiles.mapInArrow(
                    partial(_search_tiles, count, by_similarity), _PAIR_SCHEMA
                )
            )
        )
        complete_pairs, partial_sums = (
            union_all(results).filter(col("is_partial") == is_partial)
            for is_partial in (False, True)
        )
        if not (
            wave := range(wave.stop, min(wave.stop * WAVE_GROWTH_FACTOR, block_count))
        ):
            return complete_pairs.drop("block", "is_partial"), partial_sums.drop(
                "block", "is_partial"
            )
        query_blocks = blocks.join(
            _compute_score_thresholds(complete_pairs, count).hint("shuffle_hash"),
            "block",
            "left",
        )
        query_blocks = materialize(query_blocks.repartitionById(block_count, "block"))
