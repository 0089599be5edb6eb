"""Recommendation jobs over ``movies`` and ``ratings``. Only ratings from 0.5 to 5 are valid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from marketloom.operators.recommend import (
    biases,
    content,
    evaluation,
    factors,
    genres,
    neighbourhood,
    ratings,
    taste,
)
from marketloom.operators.recommend.genres import GenreSpace
from marketloom.operators.recommend.neighbourhood import RatingMatrix
from marketloom.runtime import materialize, run_concurrently
from marketloom.sources.stored import JobOutputs
from marketloom.sources.tables import read_table


def _read_movies_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")


def _build_genre_space(spark: SparkSession, data_dir: str) -> GenreSpace:
    return GenreSpace.of(read_table(spark, data_dir, "movies"))


def _build_rating_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix.of(*_read_movies_and_ratings(spark, data_dir))


def _read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.valid_ratings(read_table(spark, data_dir, "ratings"))


def movie_ratings_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate raw ratings into one mean rating per user and title.

    Movies with the same title are merged. Publishes the result as ``title_ratings`` and the number of rejected
    rows per reason as ``unusable_ratings``.
    """
    tables = _read_movies_and_ratings(spark, data_dir)
    title_ratings_df, _ = JobOutputs(spark, out_dir).publish_all(
        title_ratings=ratings.title_ratings(*tables),
        unusable_ratings=ratings.unusable_ratings(*tables),
    )
    return title_ratings_df


def genre_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for each movie's genre terms.

    One row per movie and term. Each movie's weight vector is L2-normalized.
    """
    return genres.term_weights(_build_genre_space(spark, data_dir))


def movie_genre_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    chosen: tuple[str, ...] = ("Comedy", "Drama"),
) -> DataFrame:
    """Measure genre granularity by counting, for each movie, the other movies with an identical genre set.

    One row per movie, labelled with the ``chosen`` genres it has. Publishes the full genre list as ``genres``.
    """
    movies_df = read_table(spark, data_dir, "movies")
    JobOutputs(spark, out_dir).publish("genres", genres.all_genres(movies_df))
    return genres.summarize_genre_sets(movies_df, chosen)


def genre_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the genre vectors to two dimensions with PCA, for use in a scatter plot.

    One row per movie, with its coordinates on the first two principal components.
    """
    return genres.project_genres_pca(_build_genre_space(spark, data_dir))


def content_similar_movies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 10,
    title: str | None = None,
) -> DataFrame:
    """Recommend movies by genre similarity alone, which also covers unrated (cold-start) movies.

    One row per movie and ``rank``, published as ``similar_movies``. If ``title`` is given, returns only that
    movie's recommendations and raises ``LookupError`` if it is not found.
    """
    space = _build_genre_space(spark, data_dir)
    similar_df = JobOutputs(spark, out_dir).publish(
        "similar_movies", content.find_similar_movies(space, count)
    )
    return (
        similar_df
        if title is None
        else content.get_recommendations_for_title(space.members, similar_df, title)
    )


def content_list_diversity(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Measure the diversity of the genre-based recommendation lists.

    One row per movie, with the mean intra-list similarity and the number of recommendations that are
    indistinguishable from the movie by genre.
    """
    space = _build_genre_space(spark, data_dir)
    return content.compute_list_diversity(
        space, content.find_similar_movies(space, count)
    )


def taste_profile_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend the movies most similar to a genre profile built from each user's favourites.

    One row per user and ``rank``. Favourites are movies the user rated 4 or more on average, weighted by that
    rating. Publishes ``top_match_overlap`` to explain each user's top recommendation.
    """
    space = _build_genre_space(spark, data_dir)
    favourites_df = taste.get_favourite_movies(
        space, read_table(spark, data_dir, "ratings")
    )
    recs_df = materialize(taste.recommend_by_taste(space, favourites_df, count))
    JobOutputs(spark, out_dir).publish(
        "top_match_overlap",
        taste.top_match_overlap(space.members, favourites_df, recs_df),
    )
    return recs_df


def movies_for_titles(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float], count: int = 10
) -> DataFrame:
    """Recommend movies from a mapping of titles to weights, for a cold-start user with no ratings.

    One row per ``rank``. Skips unknown titles and raises ``LookupError`` if all titles are unknown.
    """
    space = _build_genre_space(spark, data_dir)
    recs_df = taste.recommend_by_taste(
        space, taste.get_favourites_by_title(space, weights), count
    )
    return (
        recs_df.join(space.members, "movie_id")
        .select("rank", "movie_id", "title", "similarity")
        .orderBy("rank")
    )


def user_top_rated(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List each user's highest-rated titles, as context for their recommendations.

    One row per user and ``rank``.
    """
    return ratings.top_rated(
        ratings.title_ratings(*_read_movies_and_ratings(spark, data_dir)), count
    )


def user_neighbours(spark: SparkSession, data_dir: str, count: int = 30) -> DataFrame:
    """Find each user's exact nearest neighbours by cosine similarity of their full rating vectors.

    One row per user and ``rank``. Only users with a rated title in common are compared.
    """
    return neighbourhood.similar_users(_build_rating_matrix(spark, data_dir), count)


def user_neighbours_approx(
    spark: SparkSession, data_dir: str, count: int = 30, champions: int = 60
) -> DataFrame:
    """Find each user's approximate nearest neighbours, keeping candidate pairs linear in the number of ratings.

    Users are compared only with the champion list of each title they rated: the ``champions`` users with the
    highest weight for that title. Similarities are exact, but neighbours on none of those lists are missed.
    """
    return neighbourhood.find_approximate_similar_users(
        _build_rating_matrix(spark, data_dir), count, max(champions, count + 1)
    )


def user_based_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 10,
    neighbours: int = 30,
    fewest_raters: int = 5,
) -> DataFrame:
    """Recommend unseen titles using user-based collaborative filtering.

    One row per user and ``rank``, published as ``user_recommendations``. A title must be rated by at least
    ``fewest_raters`` of the user's ``neighbours``, so that a single high rating cannot dominate the ranking.
    """
    recs_df = neighbourhood.recommend_from_neighbours(
        _build_rating_matrix(spark, data_dir), count, neighbours, fewest_raters
    )
    return JobOutputs(spark, out_dir).publish("user_recommendations", recs_df)


def item_based_similar_titles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Find similar titles using item-based collaborative filtering, regardless of genre.

    One row per rated title and ``rank``, published as ``similar_titles``.
    """
    return JobOutputs(spark, out_dir).publish(
        "similar_titles",
        neighbourhood.similar_titles(_build_rating_matrix(spark, data_dir), count),
    )


def titles_rated_like(
    spark: SparkSession, data_dir: str, title: str, count: int = 10
) -> DataFrame:
    """Find the titles rated most similarly to ``title``, without computing all pairwise similarities.

    One row per ``rank``. Raises ``LookupError`` if the title has no ratings.
    """
    return neighbourhood.find_similar_to_title(
        _build_rating_matrix(spark, data_dir), title, count
    ).orderBy("rank")


def rating_dense_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Encode user and movie ids as the contiguous row and column indices that matrix libraries require.

    One row per rating. Publishes the index-to-id lookup tables as ``user_index`` and ``movie_index``.
    """
    ratings_df = _read_valid_ratings(spark, data_dir)
    index = ratings.DenseIndex.of(ratings_df)
    JobOutputs(spark, out_dir).publish_all(
        user_index=index.users, movie_index=index.movies
    )
    return index.encode(ratings_df)


def rating_bias_baseline(
    spark: SparkSession, data_dir: str, passes: int = biases.DEFAULT_PASSES
) -> DataFrame:
    """Fit a baseline model of user and movie rating biases.

    One row per user and per movie, with its offset from the global mean rating. Biases estimated from few
    ratings are regularized towards 0.
    """
    return biases.fit_biases(_read_valid_ratings(spark, data_dir), passes).as_table()


def baseline_recommendations(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Recommend the unseen movies with the highest movie bias, as a baseline for personalized models.

    One row per user and ``rank``, with the rating predicted by the bias model.
    """
    ratings_df = _read_valid_ratings(spark, data_dir)
    return biases.best_liked_unseen(biases.fit_biases(ratings_df), ratings_df, count)


def factor_model_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 10,
    **settings: float
) -> DataFrame:
    """Recommend movies using matrix factorization, splitting each score into bias and latent factor components.

    One row per user and ``rank``, published as ``factor_recommendations`` along with ``user_model``,
    ``movie_model`` and ``training_error``. ``settings`` accepts ``factors``, ``passes``, ``penalty`` and
    ``seed``.
    """
    outputs = JobOutputs(spark, out_dir)
    ratings_df = _read_valid_ratings(spark, data_dir)
    model = factors.fit_factor_model(ratings_df, factors.FactorSettings(**settings))
    rmse_df = model.predict(ratings_df).agg(evaluation.rating_rmse().alias("rmse"))
    recs_df, *_ = run_concurrently(
        spark,
        [
            lambda: outputs.publish(
                "factor_recommendations",
                factors.recommend_unseen(model, ratings_df, count),
            ),
            lambda: outputs.publish("training_error", rmse_df),
            lambda: model.save(outputs),
        ],
    )
    return recs_df


def rating_model_holdout(
    spark: SparkSession, data_dir: str, test_fraction: float = 0.25
) -> DataFrame:
    """Compare the bias and factor models with a global mean baseline on held-out ratings.

    One row per model and number of passes, with the training and test errors.
    """
    return evaluation.compare_on_holdout(
        _read_valid_ratings(spark, data_dir), test_fraction
    )


def rating_grid_completion(
    spark: SparkSession, data_dir: str, n_movies: int = 5
) -> DataFrame:
    """Illustrate the factor model by predicting missing ratings for the ``n_movies`` most-rated movies.

    One row per selected movie and user, for users who rated at least two of them and left at least two unrated.
    """
    ratings_df = _read_valid_ratings(spark, data_dir)
    return evaluation.complete_grid(
        factors.fit_factor_model(ratings_df),
        evaluation.rating_grid(ratings_df, n_movies),
    )
