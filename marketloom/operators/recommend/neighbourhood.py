"""User-based and item-based collaborative filtering."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from marketloom.functions.numeric import rounded_sort_key
from marketloom.operators.common.joins import (
    many_to_many_join,
    lookup_join,
    can_broadcast_numeric,
)
from marketloom.operators.common.ordering import top_n_per_group
from marketloom.operators.recommend.cosine import (
    find_nearest_neighbours,
    find_approximate_neighbours,
)
from marketloom.operators.recommend.ratings import dense_numbers, title_ratings
from marketloom.runtime import materialize, compute_task_count

PROLIFIC_ABOVE = 2_000

_VOTES_PER_TASK = (200_000, 2_000_000)


@dataclass(frozen=True)
class RatingMatrix:
    """Mean ratings per user and title. Titles are encoded as integers that preserve their sort order.

    ``size`` is the number of cells.
    """

    cells: DataFrame
    titles: DataFrame
    size: int

    @classmethod
    def of(cls, movies: DataFrame, ratings: DataFrame) -> Self:
        titles = dense_numbers(movies, "title", "title_no")
        cells = materialize(
            title_ratings(
                lookup_join(movies, titles, "title"), ratings, "title_no"
            ).drop("n_ratings")
        )
        return cls(cells, titles, cells.count())

    def vectors(self, owner: str, feature: str) -> DataFrame:
        """Return the matrix rows or columns as sparse vector entries, using ``owner`` as the vector id."""
        return self.cells.select(owner, feature, "rating").toDF(
            "id", "feature", "value"
        )

    def with_title(self, df: DataFrame, index_col: str, output_col: str) -> DataFrame:
        """Look up the title encoded in ``index_col`` and add it as ``output_col``."""
        return lookup_join(
            df,
            self.titles.select("title_no", "title").toDF(index_col, output_col),
            index_col,
        )


def similar_users(
    matrix: RatingMatrix, count: int = 30, fill: bool = False
) -> DataFrame:
    """Return each user's nearest neighbours by the cosine similarity of their ratings."""
    neighbours = find_nearest_neighbours(
        matrix.vectors("user_id", "title_no"), count, fill, matrix.size
    )
    return neighbours.toDF(
        "user_id", "rank", "neighbour_id", "similarity", "common_titles"
    )


def find_approximate_similar_users(
    matrix: RatingMatrix, count: int, champions: int
) -> DataFrame:
    """Return each user's nearest neighbours among the ``champions`` highest-weighted raters of each title they rated."""
    neighbours = find_approximate_neighbours(
        matrix.vectors("user_id", "title_no"), count, champions
    )
    return neighbours.drop("shared").toDF(
        "user_id", "rank", "neighbour_id", "similarity"
    )


def similar_titles(matrix: RatingMatrix, count: int = 10) -> DataFrame:
    """Return each rated title's most similar titles, padding short lists with titles that share no rater."""
    neighbours = find_nearest_neighbours(
        matrix.vectors("title_no", "user_id"), count, fill=True, size=matrix.size
    )
    with_titles = matrix.with_title(
        matrix.with_title(neighbours, "id", "title"), "other", "similar_title"
    )
    return with_titles.select("title", "rank", "similar_title", "similarity")


def find_similar_to_title(
    matrix: RatingMatrix, title: str, count: int = 10
) -> DataFrame:
    """Compute :func:`similar_titles` for a single title, without comparing any other pairs.

    Raises ``LookupError`` if the title has no ratings.
    """
    title_no = (
        matrix.titles.filter(col("title") == title).agg(F.min("title_no")).first()[0]
    )
    query_ratings = matrix.cells.filter(col("title_no") == lit(title_no)).select(
        "user_id", col("rating").alias("own")
    )
    query_norm = query_ratings.agg(sqrt(F.sum(col("own") ** 2))).first()[0]
    if query_norm is None:
        raise LookupError(f"no ratings of {title!r} were found")
    dot_product = zeroifnull(F.sum(col("rating") * col("own")))
    norm = sqrt(F.sum(col("rating") ** 2))
    similarities = (
        lookup_join(
            matrix.cells.filter(col("title_no") != title_no),
            query_ratings,
            "user_id",
            "left",
        )
        .groupBy("title_no")
        .agg(least(dot_product / norm / query_norm, lit(1.0)).alias("similarity"))
    )
    top_titles = top_n_per_group(
        similarities,
        [],
        [rounded_sort_key(col("similarity")).desc(), "title_no"],
        count,
    )
    return matrix.with_title(top_titles, "title_no", "similar_title").select(
        "rank", "similar_title", "similarity"
    )


def _replicate_neighbour_ratings(
    neighbours: DataFrame,
    neighbour_ratings: DataFrame,
    prolific_users: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Return all ratings by each user's neighbours, partitioned by user.

    Ratings are shuffled as one array per neighbour, or several for a prolific one, and exploded only after the shuffle.
    """
    num_buckets = ceil(coalesce("count", lit(1)) / PROLIFIC_ABOVE)
    rating_arrays = (
        lookup_join(neighbour_ratings, prolific_users, "neighbour_id", "left")
        .groupBy("neighbour_id", pmod(xxhash64("title_no"), num_buckets))
        .agg(sort_array(collect_list(struct("rating", "title_no"))).alias("rated"))
        .select("neighbour_id", "rated.title_no", "rated.rating")
    )
    return (
        many_to_many_join(neighbours, materialize(rating_arrays), "neighbour_id")
        .select("user_id", "similarity", "title_no", "rating")
        .repartition(num_partitions, "user_id")
        .select("user_id", "similarity", inline(arrays_zip("title_no", "rating")))
    )


def _get_candidate_ratings(
    matrix: RatingMatrix, neighbours: DataFrame, min_raters: int, num_partitions: int
) -> DataFrame:
    """Return the neighbours' ratings of every title that could reach ``min_raters`` for a user.

    A user's ``min_raters - 1`` most prolific neighbours cannot meet that threshold alone, so their ratings are only
    looked up for titles that another neighbour has rated, instead of being replicated in full to every similar user.
    """
    neighbour_ratings = matrix.cells.withColumnRenamed("user_id", "neighbour_id")
    is_small = can_broadcast_numeric(matrix.size, 3)
    prolific_users = materialize(
        neighbour_ratings.groupBy("neighbour_id")
        .count()
        .filter(col("count") > PROLIFIC_ABOVE)
    )
    if prolific_users.isEmpty():
        return _replicate_neighbour_ratings(
            neighbours, neighbour_ratings, prolific_users, num_partitions
        )
    activity_rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("count"), "neighbour_id")
    )
    is_looked_up = (col("count").isNotNull() & (activity_rank < min_raters)).alias(
        "is_looked_up"
    )
    with_rating_counts = lookup_join(neighbours, prolific_users, "neighbour_id", "left")
    flagged_neighbours = materialize(
        with_rating_counts.select(*neighbours.columns, is_looked_up)
    )
    replicated_ratings = _replicate_neighbour_ratings(
        flagged_neighbours.filter("NOT is_looked_up"),
        neighbour_ratings,
        prolific_users,
        num_partitions,
    )
    lookup_keys = (
        replicated_ratings.select("user_id", "title_no")
        .distinct()
        .join(flagged_neighbours.filter("is_looked_up"), "user_id")
    )
    matched_ratings = lookup_join(
        lookup_keys, neighbour_ratings, ["neighbour_id", "title_no"], is_small=is_small
    )
    return replicated_ratings.unionByName(
        matched_ratings.select(replicated_ratings.columns)
    )


def recommend_from_neighbours(
    matrix: RatingMatrix, count: int = 10, num_neighbours: int = 30, min_raters: int = 5
) -> DataFrame:
    """Recommend titles a user has not rated, ranked by the similarity-weighted mean of their neighbours' ratings."""
    num_partitions = compute_task_count(
        matrix.cells.sparkSession, num_neighbours * matrix.size, *_VOTES_PER_TASK
    )
    neighbours = materialize(
        similar_users(matrix, num_neighbours, fill=True).select(
            "user_id", "neighbour_id", "similarity"
        )
    )
    candidates = (
        _get_candidate_ratings(matrix, neighbours, min_raters, num_partitions)
        .groupBy("user_id", "title_no")
        .agg(
            try_divide(
                F.sum(col("similarity") * col("rating")), F.sum("similarity")
            ).alias("score"),
            F.count("*").cast("int").alias("raters"),
        )
        .filter((col("raters") >= min_raters) & col("score").isNotNull())
        .join(matrix.cells, ["user_id", "title_no"], "left_anti")
    )
    sort_order = [rounded_sort_key(col("score")).desc(), desc("raters"), "title_no"]
    top_titles = top_n_per_group(candidates, ["user_id"], sort_order, count)
    return matrix.with_title(top_titles, "title_no", "title").select(
        "user_id", "rank", "title", "score", "raters"
    )
