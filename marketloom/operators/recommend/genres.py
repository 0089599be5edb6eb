"""Genre sets and TF-IDF term vectors for movies."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from marketloom.functions.numeric import l2_normalise
from marketloom.operators.common.joins import lookup_join
from marketloom.operators.common.projection import principal_plane
from marketloom.runtime import collect_bounded, materialize

# Tokens of the catalogue's placeholder for a movie without genres, and the only stop word among genre terms.
NO_GENRE_TOKENS = ("(no", "genres", "listed)")
STOP_WORD = "no"

MAX_PCA_TERMS = 4096


def genre_set(genres: Column | str = "genres") -> Column:
    """Return the distinct genres in code-point order."""
    tokens = regexp_extract_all(coalesce(genres, lit("")), lit(r"(?U)[^|\s]+"), 0)
    return sort_array(array_except(tokens, lit(list(NO_GENRE_TOKENS))))


def list_distinct_genres(genres: Column | str = "genres") -> Column:
    """Return sorted lower-case tokens of two or more characters, dropping the stop word but keeping duplicates."""
    tokens = regexp_extract_all(
        lower(coalesce(genres, lit(""))), lit(r"[\p{L}\p{N}_]{2,}"), 0
    )
    return sort_array(array_remove(tokens, STOP_WORD))


def shared_genres(genres: Column | str, other_genres: Column | str) -> list[Column]:
    """Return the number of genres two movies share and the first movie's genre count."""
    return [
        size(array_intersect(genres, other_genres)).alias("shared_genres"),
        size(genres).alias("own_genres"),
    ]


def all_genres(movies: DataFrame) -> DataFrame:
    """Return the catalogue's distinct genres in code-point order."""
    return (
        movies.select(explode(genre_set()).alias("genre")).distinct().orderBy("genre")
    )


def summarize_genre_sets(
    movies: DataFrame, highlight_genres: Sequence[str] = ("Comedy", "Drama")
) -> DataFrame:
    """Return each movie's genre set, how many other movies have the same set, and its ``highlight_genres``."""
    genre_sets = movies.select("movie_id", genre_set().alias("genre_set"))
    duplicate_counts = materialize(
        genre_sets.groupBy("genre_set").agg((count("*") - 1).alias("twins"))
    )
    matched_genres = array_intersect(lit(list(highlight_genres)), "genre_set")
    highlight = when(
        size(matched_genres) > 0, array_join(matched_genres, " + ")
    ).otherwise("other")
    return lookup_join(genre_sets, duplicate_counts, "genre_set").select(
        "movie_id", "genre_set", "twins", highlight.alias("highlight")
    )


def _explode_terms() -> Column:
    columns = (
        col("features").alias("term"),
        col("idfs").alias("idf"),
        col("weights").alias("weight"),
    )
    return inline(arrays_zip(*columns))


@dataclass(frozen=True)
class GenreSpace:
    """L2-normalized TF-IDF vectors, deduplicated across movies with identical terms.

    Many movies have identical terms. They form one group, whose key (``kind``) is its lowest ``movie_id``, and vectors
    are computed and compared per group. ``kinds`` holds ``kind``, the ``movies`` count, and arrays of ``features``
    with their ``idfs`` and ``weights``; ``members`` is the catalogue with each movie's ``kind``.
    """

    kinds: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, movies: DataFrame) -> Self:
        """Build the vectors using smoothed IDF: ln((1 + n) / (1 + df)) + 1 for a term in df of n movies."""
        catalogue = materialize(movies.withColumn("terms", list_distinct_genres()))
        entries = (
            catalogue.groupBy("terms")
            .agg(F.min("movie_id").alias("kind"), count("*").alias("movies"))
            .withColumn("term", explode_outer(array_distinct("terms")))
        )
        idf = log((1 + catalogue.count()) / (1 + F.sum("movies"))) + 1
        idfs = materialize(entries.groupBy("term").agg(idf.alias("idf")))
        term_frequency = size("terms") - size(array_remove("terms", col("term")))
        entry = when(
            col("term").isNotNull(),
            struct("term", "idf", (term_frequency * col("idf")).alias("weight")),
        )
        group_vectors = (
            lookup_join(entries, idfs, "term", "left")
            .groupBy("kind", "movies", "terms")
            .agg(sort_array(collect_list(entry)).alias("entries"))
            .select(
                "kind",
                "movies",
                "terms",
                col("entries.term").alias("features"),
                col("entries.idf").alias("idfs"),
                l2_normalise("entries.weight").alias("weights"),
            )
        )
        group_vectors = materialize(group_vectors)
        members = lookup_join(catalogue, group_vectors.select("terms", "kind"), "terms")
        return cls(group_vectors.drop("terms"), materialize(members.drop("terms")))

    def entries(self) -> DataFrame:
        """Return one row per group and term."""
        return self.kinds.select("kind", _explode_terms())

    def movie_vectors(self) -> DataFrame:
        """Join each movie in the catalogue to its group's vector."""
        return lookup_join(self.members, self.kinds, "kind")

    def as_targets(self) -> DataFrame:
        """Return the group vectors as similarity search targets."""
        return self.kinds.select(col("kind").alias("target_id"), "features", "weights")


def term_weights(space: GenreSpace) -> DataFrame:
    """Return one row per movie and term, with the term's ``idf`` and its ``weight`` in the movie."""
    return space.movie_vectors().select("movie_id", _explode_terms())


def project_genres_pca(space: GenreSpace) -> DataFrame:
    """Project each movie's term vector onto the first two principal components."""
    vocabulary = collect_bounded(
        space.entries().select("term").distinct(), MAX_PCA_TERMS, "genre terms"
    )
    if not vocabulary:
        return space.members.select(
            "movie_id", lit(0.0).alias("x"), lit(0.0).alias("y")
        )
    terms = lit(sorted(row.term for row in vocabulary))
    weight_by_term = map_from_arrays("features", "weights")
    dense = space.kinds.withColumn(
        "vector",
        transform(terms, lambda term: coalesce(weight_by_term[term], lit(0.0))),
    )
    plane = principal_plane(dense, "vector", col("movies"))
    coordinates = dense.select(
        "kind",
        plane.coordinate("vector", 0).alias("x"),
        plane.coordinate("vector", 1).alias("y"),
    )
    return lookup_join(space.members, coordinates, "kind").select("movie_id", "x", "y")
