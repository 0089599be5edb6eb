"""Content-based movie recommendations using genre similarity only.

The search runs over groups of movies with identical genre terms. Each group's key (``kind``) is its lowest movie id,
so the top n groups always contain the top n movies, and only the first few members of each group are considered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    least,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    zeroifnull,
)

from marketloom.functions.numeric import rounded_sort_key, clip, ratio_or_zero
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.ordering import top_n_per_group
from marketloom.operators.recommend.genres import GenreSpace, genre_set, shared_genres
from marketloom.operators.recommend.search import best_matches_by_term
from marketloom.runtime import materialize

TIE_SIMILARITY_THRESHOLD = 0.9995


def _nearest_movies_per_group(space: GenreSpace, count: int) -> DataFrame:
    """Materialize the array of ``closest`` movies for each group, including the group's own members."""
    queries = space.kinds.select(
        col("kind").alias("query_id"), "features", "weights", lit(count).alias("wanted")
    )
    matches = best_matches_by_term(queries, space.as_targets()).withColumnRenamed(
        "target_id", "kind"
    )
    first_members = materialize(
        top_n_per_group(space.members, ["kind"], ["movie_id"], count).drop("rank")
    )
    entry = struct(
        -rounded_sort_key(col("score")),
        "movie_id",
        "title",
        genre_set().alias("genre_set"),
        "score",
    )
    return materialize(
        lookup_join(matches, first_members, "kind")
        .groupBy(col("query_id").alias("kind"))
        .agg(F.slice(sort_array(collect_list(entry)), 1, count).alias("closest"))
    )


def find_similar_movies(space: GenreSpace, count: int = 10) -> DataFrame:
    """Return each movie's top ``count`` other movies by cosine similarity, breaking ties by lower id."""
    neighbours = F.slice(
        F.filter("closest", lambda neighbour: neighbour.movie_id != col("movie_id")),
        1,
        count,
    )
    return (
        lookup_join(
            space.members.withColumn("genre_set", genre_set()),
            _nearest_movies_per_group(space, count + 1),
            "kind",
        )
        .select("movie_id", "genre_set", posexplode(neighbours).alias("place", "other"))
        .select(
            "movie_id",
            (col("place") + 1).alias("rank"),
            col("other.movie_id").alias("similar_id"),
            col("other.title").alias("similar_title"),
            least("other.score", lit(1.0)).alias("similarity"),
            *shared_genres("genre_set", "other.genre_set"),
        )
    )


def get_recommendations_for_title(
    movies: DataFrame, recommendations: DataFrame, title: str
) -> DataFrame:
    """Return recommendations for the lowest movie id with this title. Raises ``LookupError`` if there is none."""
    movie_id = movies.filter(col("title") == title).agg(F.min("movie_id")).first()[0]
    if movie_id is None:
        raise LookupError(f"movie {title!r} not found")
    return recommendations.filter(col("movie_id") == movie_id).orderBy("rank")


def compute_list_diversity(space: GenreSpace, recommendations: DataFrame) -> DataFrame:
    """Compute each list's mean intra-list cosine similarity and how many of its movies tie with the source movie.

    For each term, the sum of pairwise products equals the square of the sum minus the sum of squares.
    """
    vector = map_from_arrays("features", "weights").alias("vector")
    vectors = materialize(
        space.movie_vectors().select(col("movie_id").alias("similar_id"), vector)
    )
    is_first_term = zeroifnull("place") == 0
    weight = col("weight")
    list_size = col("list_size")
    totals = (
        lookup_join(recommendations, vectors, "similar_id")
        .repartition("movie_id")
        .select(
            "movie_id",
            "similarity",
            posexplode_outer("vector").alias("place", "term", "weight"),
        )
        .groupBy("movie_id", "term")
        .agg(
            count_if(is_first_term).alias("list_size"),
            count_if(
                is_first_term & (col("similarity") >= TIE_SIMILARITY_THRESHOLD)
            ).alias("ties"),
            (F.sum(weight) * F.sum(weight) - F.sum(weight * weight)).alias("products"),
        )
        .groupBy("movie_id")
        .agg(*(F.sum(name).alias(name) for name in ("list_size", "ties", "products")))
    )
    return (
        space.members.join(totals, "movie_id", "left")
        .fillna(0)
        .select(
            "movie_id",
            list_size.cast("int"),
            clip(
                ratio_or_zero("products", list_size * (list_size - 1)), 0.0, 1.0
            ).alias("intra_similarity"),
            col("ties").cast("int"),
        )
    )
