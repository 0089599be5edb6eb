"""Recommend movies by genre similarity to a user's favourites, searching over genre combinations (``kind``)."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from marketloom.functions.numeric import rounded_sort_key, l2_normalise
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.ordering import with_row_numbers, top_n_per_group
from marketloom.operators.recommend.genres import GenreSpace, genre_set, shared_genres
from marketloom.operators.recommend.ratings import valid_ratings
from marketloom.operators.recommend.search import best_matches_by_term
from marketloom.runtime import create_local_dataframe, materialize


def get_favourite_movies(
    space: GenreSpace, ratings: DataFrame, min_mean_rating: float = 4.0
) -> DataFrame:
    """Materialize each user's highly rated movies in ``space``, with ``kind`` and the mean rating as ``liking``."""
    return materialize(
        lookup_join(
            valid_ratings(ratings), space.members.select("movie_id", "kind"), "movie_id"
        )
        .groupBy("user_id", "movie_id", "kind")
        .agg(avg("rating").alias("liking"))
        .filter(col("liking") >= min_mean_rating)
    )


def get_favourites_by_title(
    space: GenreSpace, title_weights: Mapping[str, float]
) -> DataFrame:
    """Materialize a single user's favourites from a mapping of titles to positive weights.

    Duplicate titles resolve to the lowest movie ID. Unknown titles are skipped; raises ``LookupError`` if none match.
    """
    if not all(weight > 0 for weight in title_weights.values()):
        raise ValueError("the weight of a favourite must be positive")
    titles = create_local_dataframe(
        space.members.sparkSession, title_weights.items(), "title string, liking double"
    )
    matched = top_n_per_group(
        space.members.join(titles, "title"), ["title"], ["movie_id"], 1
    )
    favourites = materialize(
        matched.select(
            lit(0).cast("long").alias("user_id"), "movie_id", "kind", "liking"
        )
    )
    if favourites.isEmpty():
        raise LookupError("none of the titles was found")
    return favourites


def _build_taste_profiles(space: GenreSpace, favourite_kinds: DataFrame) -> DataFrame:
    """Return the L2-normalised weighted sum of the genre vectors of each user's favourites."""
    entry = when(col("term").isNotNull(), struct("term", "weight"))
    return (
        lookup_join(favourite_kinds, space.entries().drop("idf"), "kind", "left")
        .groupBy("user_id", "term")
        .agg(F.sum(col("liking") * col("weight")).alias("weight"))
        .groupBy("user_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(
            "user_id",
            col("entries.term").alias("features"),
            l2_normalise("entries.weight").alias("weights"),
        )
    )


def _select_candidate_movies(
    space: GenreSpace, matches: DataFrame, top_n: int
) -> DataFrame:
    """Select the lowest movie IDs from each user's closest genre combinations that could rank in the ``top_n``.

    Movies of one ``kind`` have consecutive row numbers (``seat``), so its first few form a short range. The
    range is extended by the number of favourites of that kind (``taken``), since those are excluded later.
    """
    numbered_movies = materialize(
        with_row_numbers(
            space.members.select("kind", "movie_id"), ["kind", "movie_id"], "seat"
        )
    )
    row_ranges = materialize(
        numbered_movies.groupBy("kind").agg(
            F.min("seat").alias("first"), F.max("seat").alias("last")
        )
    )
    first_row, last_row, num_favourites, num_needed = map(
        col, ["first", "last", "taken", "missing"]
    )
    higher_score_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("closeness"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    candidate_rows = (
        lookup_join(matches, row_ranges, "kind")
        .withColumn(
            "missing",
            top_n
            - zeroifnull(
                F.sum(last_row - first_row + 1 - num_favourites).over(
                    higher_score_window
                )
            ),
        )
        .filter(num_needed > 0)
        .withColumn(
            "seat",
            explode(
                sequence(
                    first_row,
                    least(last_row, first_row + num_needed + num_favourites - 1),
                )
            ),
        )
    )
    return lookup_join(candidate_rows, numbered_movies.drop("kind"), "seat")


def recommend_by_taste(
    space: GenreSpace, favourites: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` movies most similar to each user's taste profile, excluding their favourites."""
    favourite_kinds = materialize(
        favourites.groupBy("user_id", "kind").agg(
            F.sum("liking").alias("liking"), count("*").alias("taken")
        )
    )
    # Excluding favourites may leave a genre combination empty, so request one extra for each that has a favourite.
    user_counts = favourite_kinds.groupBy("user_id").agg(
        (count("*") + top_n).alias("wanted"), F.sum("taken").alias("favourites")
    )
    queries = (
        _build_taste_profiles(space, favourite_kinds)
        .join(user_counts, "user_id")
        .withColumnRenamed("user_id", "query_id")
    )
    matches = (
        best_matches_by_term(queries.drop("favourites"), space.as_targets())
        .select(
            col("query_id").alias("user_id"), col("target_id").alias("kind"), "score"
        )
        .withColumn("closeness", rounded_sort_key(col("score")).cast("long"))
        .join(favourite_kinds.drop("liking"), ["user_id", "kind"], "left")
        .fillna({"taken": 0})
    )
    candidates = _select_candidate_movies(space, matches, top_n).join(
        favourites, ["user_id", "movie_id"], "left_anti"
    )
    return (
        top_n_per_group(candidates, ["user_id"], [desc("closeness"), "movie_id"], top_n)
        .join(user_counts, "user_id")
        .select(
            "user_id",
            "rank",
            "movie_id",
            least("score", lit(1.0)).alias("similarity"),
            "favourites",
        )
    )


def top_match_overlap(
    movies: DataFrame, favourites: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count the genres each favourite shares with the user's top recommendation."""
    top_matches = recommendations.filter(col("rank") == 1).select(
        "user_id", col("movie_id").alias("match_id")
    )
    genre_sets = movies.select("movie_id", genre_set())
    return (
        favourites.select("user_id", col("movie_id").alias("favourite_id"))
        .transform(lookup_join, top_matches, "user_id")
        .transform(lookup_join, genre_sets.toDF("match_id", "match_genres"), "match_id")
        .transform(
            lookup_join,
            genre_sets.toDF("favourite_id", "favourite_genres"),
            "favourite_id",
        )
        .select(
            "user_id",
            "match_id",
            "favourite_id",
            *shared_genres("favourite_genres", "match_genres")
        )
    )
