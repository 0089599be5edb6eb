"""Exact nearest-neighbour search by cosine similarity over sparse, non-negative vectors.

A self-join on feature would be quadratic in the number of users who rated a popular movie, so features
are split by how many vectors contain them:

* A rare feature occurs in a bounded number of vectors. :mod:`.audiences` finds each vector's top matches
  among those it shares a rare feature with.
* Vectors that share only popular features are matched by :mod:`.search`, on those features alone.
  The few with too many popular features for one row keep one row per entry and are matched with a join.

The result is exact: if such a vector is not a top match on popular features alone, those that are also
outrank it on full similarity.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from marketloom.functions.numeric import rounded_sort_key
from marketloom.operators.common.joins import (
    many_to_many_join,
    can_broadcast,
    lookup_join,
    union_all,
)
from marketloom.operators.common.ordering import top_n_per_group
from marketloom.operators.recommend.audiences import ENTRIES_PER_BLOCK, best_partners
from marketloom.operators.recommend.search import best_matches
from marketloom.runtime import materialize_as_parquet, materialize

# A feature is popular if its frequency exceeds the square root of the total entry count, clamped to this range.
POPULAR_THRESHOLD_RANGE = (64, 2048)

# A vector is long if it exceeds either limit: total entries or popular entries. All pairs with a long vector are
# shuffled, so a vector stays unsplit while it fits in a block: it matches each entry of another block at most once.
MOST_ENTRIES = ENTRIES_PER_BLOCK // 2
MOST_POPULAR_ENTRIES = 128

# Long-vector limit for champion-list search, where a champion's entries are looked up again for every candidate pair.
MAX_CHAMPION_ENTRIES = 2048

# A long vector is also wide if it has more popular entries than this. They are then never collected into one row.
MOST_ENTRIES_IN_A_ROW = 4096

_SHORTER = ("shorter", "feature", "weight")
_LONGER = ("longer", "feature", "other_weight")


def _top_k_by_similarity(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["id"], [rounded_sort_key(col("similarity")).desc(), "other"], count
    )


def _build_vector_profiles(entries: DataFrame) -> DataFrame:
    """Materialize each vector's ``length`` (L2 norm), ``entries``, ``breadth`` (popular entry count) and ``is_long``.

    Vectors that are not wide also carry their popular entries as ``features`` with normalized ``weights``.
    """
    popular_count = F.count("is_popular")
    entry_count = F.count("*").alias("entries")
    is_long = (
        (F.count("*") > MOST_ENTRIES) | (popular_count > MOST_POPULAR_ENTRIES)
    ).alias("is_long")
    norm = sqrt(F.sum(col("value") ** 2)).alias("length")
    vector_stats = materialize(
        entries.groupBy("id").agg(
            norm, entry_count, popular_count.alias("breadth"), is_long
        )
    )
    popular_entries = (
        lookup_join(
            entries.filter("is_popular"),
            vector_stats.filter(_is_wide()).select("id"),
            "id",
            "left_anti",
        )
        .groupBy("id")
        .agg(sort_array(collect_list(struct("feature", "value"))).alias("popular"))
    )
    weights = transform("popular.value", lambda value: value / col("length")).alias(
        "weights"
    )
    joined = vector_stats.join(popular_entries, "id", "left").withColumn(
        "popular", coalesce("popular", array())
    )
    return materialize(
        joined.select(
            *vector_stats.columns, col("popular.feature").alias("features"), weights
        )
    )


def _is_wide() -> Column:
    return col("breadth") > MOST_ENTRIES_IN_A_ROW


def _normalize_entries(entries: DataFrame, norms: DataFrame) -> DataFrame:
    """Materialize the ``id``, ``feature`` and ``weight`` of the L2-normalized vectors."""
    with_norms = lookup_join(entries, norms.select("id", "length"), "id")
    return materialize(
        with_norms.select(
            "id", "feature", (col("value") / col("length")).alias("weight")
        )
    )


def _aggregate_dot_products(weight_pairs: DataFrame) -> DataFrame:
    """Aggregate one row of weights per shared feature into each pair's ``similarity`` and ``shared`` count."""
    similarity = F.sum(col("weight") * col("other_weight")).alias("similarity")
    return weight_pairs.groupBy("id", "other").agg(
        similarity, F.count("*").alias("shared")
    )


def _compute_pair_dot_products(
    pairs: DataFrame, normalized_entries: DataFrame, query_is_shorter: Column
) -> DataFrame:
    """Score materialized pairs with :func:`_aggregate_dot_products`.

    The shorter vector's entries are looked up in the longer vector, which is not replicated per pair.
    """
    shorter = when(query_is_shorter, col("id")).otherwise(col("other")).alias("shorter")
    longer = when(query_is_shorter, col("other")).otherwise(col("id")).alias("longer")
    expanded_pairs = many_to_many_join(
        pairs.select("id", "other", shorter, longer),
        normalized_entries.toDF(*_SHORTER),
        "shorter",
    )
    return _aggregate_dot_products(
        lookup_join(
            expanded_pairs, normalized_entries.toDF(*_LONGER), ["longer", "feature"]
        )
    )


def _join_pair_profiles(
    pairs: DataFrame, profiles: DataFrame, profile_col: Column | str
) -> DataFrame:
    """Join both vectors' ``profile_col`` onto materialized pairs, as ``ours`` and ``theirs``."""
    lookup = profiles.select("id", profile_col)
    is_small = can_broadcast(lookup)
    with_query_profile = lookup_join(
        pairs, lookup.toDF("id", "ours"), "id", is_small=is_small
    )
    return lookup_join(
        with_query_profile, lookup.toDF("other", "theirs"), "other", is_small=is_small
    )


def _sum_by_pair(df: DataFrame) -> DataFrame:
    """Sum every non-key column by ``id`` and ``other``."""
    return df.groupBy("id", "other").agg(
        *(F.sum(name).alias(name) for name in df.drop("id", "other").columns)
    )


def _complete_long_pairs(
    pairs: DataFrame, profiles: DataFrame, popular_weights: DataFrame
) -> DataFrame:
    """Add the contribution of popular features to each pair with a long vector."""
    pairs = materialize(pairs)
    with_popular_counts = materialize(
        _join_pair_profiles(pairs, profiles.filter(col("breadth") > 0), "breadth")
    )
    return _sum_by_pair(
        pairs.unionByName(
            _compute_pair_dot_products(
                with_popular_counts, popular_weights, col("ours") <= col("theirs")
            )
        )
    )


def _score_wide_vector_pairs(
    profiles: DataFrame, popular_weights: DataFrame
) -> DataFrame:
    """Score pairs with a wide vector on their shared popular features alone, returning both directions."""
    wide_entries = materialize(
        lookup_join(
            popular_weights, profiles.filter(_is_wide()).select("id"), "id", "left_semi"
        )
    )
    pairs = _aggregate_dot_products(
        many_to_many_join(
            wide_entries,
            popular_weights.toDF("other", "feature", "other_weight"),
            "feature",
        )
    )
    pairs = pairs.filter(col("id") != col("other"))
    return pairs.union(pairs.select("other", "id", "similarity", "shared"))


def _match_on_popular_features(
    profiles: DataFrame, neighbours: DataFrame, count: int
) -> DataFrame:
    """Find each vector's top matches on popular features alone that could outrank its current ``neighbours``."""
    popular_vectors = profiles.filter(F.size("features") > 0).select(
        "id", "features", "weights"
    )
    thresholds = neighbours.filter(col("rank") == count).select(
        "id", col("similarity").alias("floor")
    )
    queries = (
        popular_vectors.join(thresholds, "id", "left")
        .fillna({"floor": 0.0})
        .withColumn("wanted", lit(count + 1))
    )
    # Among identical vectors, only the lowest ids can win the tie-break.
    targets = top_n_per_group(
        popular_vectors, ["features", "weights"], ["id"], count + 1
    ).drop("rank")
    matches = (
        best_matches(
            queries.withColumnRenamed("id", "query_id"),
            targets.withColumnRenamed("id", "target_id"),
        )
        .filter((col("score") > 0) & (col("query_id") != col("target_id")))
        .select("query_id", "target_id", "score")
        .toDF("id", "other", "similarity")
    )
    shared = F.size(array_intersect("ours", "theirs")).alias("shared")
    return _join_pair_profiles(matches, popular_vectors, "features").select(
        *matches.columns, shared
    )


def _zero_similarity_padding(
    profiles: DataFrame, neighbours: DataFrame, count: int
) -> DataFrame:
    """Return the lowest ids at similarity 0 as padding for vectors with fewer than ``count`` neighbours."""
    lowest_ids = [row.id for row in profiles.select("id").orderBy("id").take(count + 1)]
    other = explode(lit(lowest_ids).cast("array<long>")).alias("other")
    return (
        profiles.join(neighbours.filter(col("rank") == count), "id", "left_anti")
        .select("id", other, lit(0.0).alias("similarity"), lit(0).alias("shared"))
        .filter(col("id") != col("other"))
    )


def find_nearest_neighbours(
    entries: DataFrame,
    count: int,
    fill: bool = False,
    size: int | None = None,
    popular_above: int | None = None,
) -> DataFrame:
    """Return the ``count`` most similar ``other`` vectors per ``id``, breaking ties at 9 decimals by lower id.

    ``entries`` is a materialized table of integer ``id`` and ``feature`` with a positive ``value``.
    ``shared`` counts common features. Vectors with none in common appear only as padding when ``fill`` is set.
    ``size`` is the number of entries, if the caller knows it.
    """
    min_threshold, max_threshold = POPULAR_THRESHOLD_RANGE
    popular_above = popular_above or min(
        max(math.isqrt(size or entries.count()), min_threshold), max_threshold
    )
    feature_counts = materialize(
        entries.groupBy("feature").agg(F.count("*").alias("holders"))
    )
    frequency = col("holders")
    is_popular = frequency > popular_above
    popular_count, product_count = feature_counts.agg(
        count_if(is_popular),
        zeroifnull(F.sum(when(~is_popular, frequency * frequency))),
    ).first()
    popular_features = feature_counts.filter(is_popular).select(
        "feature", lit(True).alias("is_popular")
    )
    entries = lookup_join(entries, popular_features, "feature", "left")
    profiles = _build_vector_profiles(entries)
    has_long, has_wide = profiles.agg(bool_or("is_long"), bool_or(_is_wide())).first()

    flagged_entries = entries.withColumn("in_audience", col("is_popular").isNull())
    candidates, long_pairs = best_partners(
        flagged_entries, profiles, product_count, count, by_similarity=True
    )
    long_pairs = _sum_by_pair(long_pairs.drop("score"))
    extra_candidates = []
    if has_long and popular_count:
        popular_weights = _normalize_entries(entries.filter("is_popular"), profiles)
        long_pairs = _complete_long_pairs(long_pairs, profiles, popular_weights)
        # A pair of two wide vectors appears twice, so keep twice as many rows.
        extra_candidates += (
            [
                _top_k_by_similarity(
                    _score_wide_vector_pairs(profiles, popular_weights), 2 * count
                ).drop("rank")
            ]
            if has_wide
            else []
        )
    neighbours = materialize_as_parquet(
        _top_k_by_similarity(candidates.drop("score").unionByName(long_pairs), count)
    )
    extra_candidates += (
        [_match_on_popular_features(profiles, neighbours, count)]
        if popular_count
        else []
    )
    extra_candidates += (
        [_zero_similarity_padding(profiles, neighbours, count)] if fill else []
    )
    if extra_candidates:
        candidates = (
            union_all([neighbours.drop("rank"), *extra_candidates])
            .repartition("id")
            .groupBy("id", "other")
            .agg(
                F.max("similarity").alias("similarity"), F.max("shared").alias("shared")
            )
        )
        neighbours = _top_k_by_similarity(candidates, count)
    return _format_neighbour_lists(neighbours)


def _format_neighbour_lists(neighbours: DataFrame) -> DataFrame:
    return neighbours.select(
        "id",
        "rank",
        "other",
        least("similarity", lit(1.0)).alias("similarity"),
        "shared",
    )


def _flag_champion_entries(
    entries: DataFrame, vector_stats: DataFrame, champions: int
) -> DataFrame:
    """Materialize the entries, flagging each feature's top ``champions`` by normalized weight as ``in_audience``."""
    sort_key = struct(
        (-rounded_sort_key(col("value") / col("length"))).alias("lightness"), "id"
    )
    with_sort_key = materialize_as_parquet(
        lookup_join(entries, vector_stats.select("id", "length"), "id")
    ).withColumn("standing", sort_key)
    top_entries = top_n_per_group(
        with_sort_key.select("feature", "standing"),
        ["feature"],
        ["standing"],
        champions,
    )
    cutoffs = materialize(
        top_entries.filter(col("rank") == champions).select(
            "feature", col("standing").alias("last")
        )
    )
    in_audience = (col("last").isNull() | (col("standing") <= col("last"))).alias(
        "in_audience"
    )
    return materialize_as_parquet(
        lookup_join(with_sort_key, cutoffs, "feature", "left").select(
            *entries.columns, in_audience
        )
    )


def _top_k_candidates(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["id"], [rounded_sort_key(col("score")).desc(), "other"], count
    ).drop("rank", "score")


def find_approximate_neighbours(
    entries: DataFrame, count: int, champions: int
) -> DataFrame:
    """Approximate :func:`find_nearest_neighbours` with a bounded number of pairs per entry; may miss neighbours.

    A vector is compared only with the champion list of each of its features: the ``champions`` vectors with the
    highest weight for it. Its top ``champions`` candidates are then re-ranked by exact similarity.
    """
    norm = sqrt(F.sum(col("value") ** 2)).alias("length")
    is_long = (F.count("*") > min(MOST_ENTRIES, MAX_CHAMPION_ENTRIES)).alias("is_long")
    vector_stats = materialize(
        entries.groupBy("id").agg(norm, F.count("*").alias("entries"), is_long)
    )
    flagged_entries = _flag_champion_entries(entries, vector_stats, champions)
    products_per_feature = flagged_entries.groupBy("feature").agg(
        (F.count("*") * count_if("in_audience")).alias("products")
    )
    product_count = products_per_feature.agg(zeroifnull(F.sum("products"))).first()[0]
    candidates, long_pairs = best_partners(
        flagged_entries, vector_stats, product_count, champions, by_similarity=False
    )
    if long_pairs.isEmpty():
        return _format_neighbour_lists(
            _top_k_by_similarity(_top_k_candidates(candidates, champions), count)
        )
    long_pairs = _sum_by_pair(long_pairs.select("id", "other", "score"))
    top_candidates = materialize_as_parquet(
        _top_k_candidates(
            candidates.unionByName(long_pairs, allowMissingColumns=True), champions
        )
    )
    unscored = materialize(
        _join_pair_profiles(
            top_candidates.filter(col("similarity").isNull()), vector_stats, "entries"
        )
    )
    scored = _compute_pair_dot_products(
        unscored,
        _normalize_entries(entries, vector_stats),
        col("ours") <= col("theirs"),
    )
    return _format_neighbour_lists(
        _top_k_by_similarity(
            top_candidates.dropna(subset="similarity").unionByName(scored), count
        )
    )
