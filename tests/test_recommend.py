import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from marketloom.operators.common import joins
from marketloom.operators.recommend import audiences, cosine, neighbourhood
from marketloom.plans.recommend import jobs, sql
from marketloom.runtime import materialize
from marketloom.sources.stored import JobOutputs
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows,
    write_input_tables,
    get_job_test_id,
    project_onto_principal_axes,
    run_sql,
    measure_shuffle_writes,
    table,
)

SQL_PARITY_CASES = [
    (jobs.genre_tfidf, sql.GENRE_TFIDF),
    (jobs.movie_genre_sets, sql.GENRE_SETS),
    (jobs.content_similar_movies, sql.SIMILAR_MOVIES),
    (jobs.content_list_diversity, sql.LIST_DIVERSITY),
    (jobs.taste_profile_recommendations, sql.TASTE_PROFILE_RECOMMENDATIONS),
    (jobs.user_top_rated, sql.TOP_RATED),
    (jobs.user_neighbours, sql.SIMILAR_USERS),
    (jobs.item_based_similar_titles, sql.SIMILAR_TITLES),
    (jobs.user_based_recommendations, sql.USER_BASED_RECOMMENDATIONS),
    (jobs.rating_bias_baseline, sql.RATING_BIASES),
    (jobs.baseline_recommendations, sql.BASELINE_RECOMMENDATIONS),
]
VALID_RATINGS_SQL = (
    "SELECT user_id, movie_id, rating FROM ratings WHERE rating BETWEEN 0.5 AND 5"
)
RATING_SCHEMA = "user_id long, movie_id long, rating double"
QUERY_SCHEMA = "query_id long, features array<int>, weights array<double>, wanted int"
TARGET_SCHEMA = (
    "target_id long, features array<int>, weights array<double>, bonus double"
)


@pytest.fixture
def four_movies(tmp_path):
    movies = [
        (1, "A", "Action|Adventure"),
        (2, "B", "Adventure|Action"),
        (3, "C", "Comedy|Romance"),
        (4, "A", "Comedy"),
    ]
    return write_input_tables(
        tmp_path / "data", movies=movies, ratings=[(9, 3, 5.0, None), (9, 4, 1.0, None)]
    )


def top_k_indices(scores, k):
    """Return the indices of the top k scores, rounding to nine decimals and breaking ties by lowest index."""
    return np.argsort(-scores.round(9), kind="stable")[:k]


@pytest.mark.parametrize(("job", "expected"), SQL_PARITY_CASES, ids=get_job_test_id)
def test_job_matches_sql(spark, odd_data, job, expected):
    assert_matches_sql(job(spark, odd_data), expected, odd_data)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.content_list_diversity, sql.LIST_DIVERSITY),
        (jobs.user_based_recommendations, sql.USER_BASED_RECOMMENDATIONS),
    ],
    ids=get_job_test_id,
)
def test_job_matches_sql_without_broadcast(
    spark, odd_data, large_tables, job, expected
):
    assert_matches_sql(job(spark, odd_data), expected, odd_data)


def test_load_reconciles_valid_and_rejected_rating_counts(spark, odd_data, tmp_path):
    title_ratings_df = jobs.movie_ratings_load(spark, odd_data, str(tmp_path))
    assert_matches_sql(title_ratings_df, sql.TITLE_RATINGS, odd_data)
    rejected_counts = dict(
        as_tuples(JobOutputs(spark, str(tmp_path)).read("unusable_ratings"))
    )
    assert set(rejected_counts) == {
        "no rating",
        "rating out of range",
        "movie not listed",
    }
    assert title_ratings_df.toPandas().n_ratings.sum() + sum(
        rejected_counts.values()
    ) == len(run_sql("FROM ratings", odd_data))


def test_duplicate_title_resolves_to_lowest_id_and_unknown_title_raises(
    spark, four_movies
):
    similar_df = jobs.content_similar_movies(spark, four_movies, title="A")
    assert_rows(
        similar_df.drop("own_genres"),
        [(1, 1, 2, "B", 1.0, 2), (1, 2, 3, "C", 0.0, 0), (1, 3, 4, "A", 0.0, 0)],
    )
    with pytest.raises(LookupError, match="not found"):
        jobs.content_similar_movies(spark, four_movies, title="Z")


def test_highest_weighted_known_title_determines_top_match(spark, four_movies):
    assert jobs.movies_for_titles(
        spark, four_movies, {"B": 1, "C": 5, "Z": 9}
    ).toPandas().movie_id.tolist() == [4, 1]
    with pytest.raises(LookupError, match="none of the titles"):
        jobs.movies_for_titles(spark, four_movies, {"Z": 1})


def test_low_rated_movie_can_be_top_match_and_overlap_is_published(
    spark, four_movies, tmp_path
):
    jobs.taste_profile_recommendations(spark, four_movies, str(tmp_path))
    assert_rows(
        JobOutputs(spark, str(tmp_path)).read("top_match_overlap"), [(9, 4, 3, 1, 2)]
    )


def test_genre_map_matches_pca_projection_of_tfidf_vectors(spark, odd_data):
    coordinates_pdf = (
        jobs.genre_map_2d(spark, odd_data).toPandas().set_index("movie_id")
    )
    vectors_pdf = (
        run_sql(sql.GENRE_TFIDF, odd_data)
        .to_pandas()
        .pivot(index="movie_id", columns="term", values="weight")
    )
    assert (
        len(coordinates_pdf) == len(run_sql("FROM movies", odd_data)) > len(vectors_pdf)
    )
    expected = project_onto_principal_axes(
        vectors_pdf.reindex(coordinates_pdf.index).fillna(0).to_numpy()
    )
    assert coordinates_pdf.to_numpy() == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("in_a_row", [3, 4096], ids=["wide", "long"])
def test_nearest_neighbours_are_exact_with_popular_features_long_vectors_and_many_shards(
    spark, monkeypatch, in_a_row
):
    monkeypatch.setattr(cosine, "MOST_ENTRIES_IN_A_ROW", in_a_row)
    monkeypatch.setattr(cosine, "MOST_ENTRIES", 12)
    monkeypatch.setattr(cosine, "MOST_POPULAR_ENTRIES", 3)
    monkeypatch.setattr(audiences, "PRODUCTS_PER_TASK", (100, 1000))
    monkeypatch.setattr(audiences, "PRODUCTS_AT_ONCE", 50)
    rng = np.random.default_rng(3)
    density = np.outer(
        np.r_[9, 9, np.ones(88)], np.r_[0.6, 0.4, 0.3, 0.3, np.full(46, 0.04)]
    )
    matrix = rng.integers(1, 4, density.shape) * (rng.random(density.shape) < density)
    matrix = matrix[matrix.any(axis=1)]

    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    shared_counts = np.sign(matrix) @ np.sign(matrix).T
    expected = [
        (
            row,
            rank,
            neighbour,
            similarities[row, neighbour],
            shared_counts[row, neighbour],
        )
        for row in range(len(matrix))
        for rank, neighbour in enumerate(top_k_indices(similarities[row], 5), 1)
    ]
    entries_df = table(
        spark,
        "id long, feature long, value double",
        zip(*matrix.nonzero(), matrix[matrix > 0]),
    )
    assert_rows(
        cosine.find_nearest_neighbours(entries_df, 5, fill=True, popular_above=15),
        expected,
    )


def test_approximate_neighbours_are_near_optimal_and_report_exact_similarities(
    spark, medium_data
):
    approx_pdf = jobs.user_neighbours_approx(
        spark, medium_data, champions=31
    ).toPandas()
    exact_pdf = run_sql(sql.SIMILAR_USERS, medium_data).to_pandas()
    similarity_ratios = (
        approx_pdf.groupby("user_id").similarity.sum()
        / exact_pdf.groupby("user_id").similarity.sum()
    ).fillna(0)
    assert (
        0.85 <= similarity_ratios.mean() < 0.999 and similarity_ratios.max() <= 1 + 1e-9
    )
    merged_pdf = approx_pdf.merge(exact_pdf, on=["user_id", "neighbour_id"])
    assert merged_pdf.similarity_x.to_numpy() == pytest.approx(
        merged_pdf.similarity_y.to_numpy()
    )


def test_single_title_lookup_matches_batch_results(spark, odd_data):
    similar_titles = as_tuples(run_sql(sql.SIMILAR_TITLES, odd_data))
    title = max(row[0] for row in similar_titles)
    assert_rows(
        jobs.titles_rated_like(spark, odd_data, title),
        [row[1:] for row in similar_titles if row[0] == title],
    )
    with pytest.raises(LookupError, match="no ratings"):
        jobs.titles_rated_like(spark, odd_data, "Z")


def test_high_activity_neighbour_lookup_preserves_recommendations(
    spark, odd_data, monkeypatch
):
    monkeypatch.setattr(neighbourhood, "PROLIFIC_ABOVE", 3)
    assert_matches_sql(
        jobs.user_based_recommendations(spark, odd_data),
        sql.USER_BASED_RECOMMENDATIONS,
        odd_data,
    )


def test_dense_index_is_contiguous_and_reversible(
    spark, odd_data, tmp_path, many_partitions
):
    indexed_pdf = jobs.rating_dense_index(spark, odd_data, str(tmp_path)).toPandas()
    for entity in ("user", "movie"):
        ids = (
            JobOutputs(spark, str(tmp_path))
            .read(f"{entity}_index")
            .toPandas()
            .set_index(f"{entity}_index")[f"{entity}_id"]
        )
        assert sorted(ids.index) == list(range(ids.nunique()))
        assert (
            indexed_pdf[f"{entity}_index"].map(ids).equals(indexed_pdf[f"{entity}_id"])
        )
    assert_rows(
        run_sql(VALID_RATINGS_SQL, odd_data),
        indexed_pdf.iloc[:, :3].itertuples(index=False),
    )


def test_two_pass_biases_match_manual_calculation_without_broadcast(
    spark, tmp_path, large_tables
):
    # The global mean is 4. User 1 rates 20 movies a 5 and user 2 rates 20 others a 3, so the biases are symmetric.
    ratings = [
        (1 + movie_id // 20, movie_id, 5.0 - 2 * (movie_id // 20), None)
        for movie_id in range(40)
    ]
    movie_bias = (1 - 20 * (1 - 1 / 11) / 30) / 11
    user_bias = 20 * (1 - movie_bias) / 30
    biases_df = jobs.rating_bias_baseline(
        spark, write_input_tables(tmp_path, ratings=ratings), passes=2
    ).where("id IN (1, 2, 39)")
    expected_movie_rows = [
        ("movie", movie_id, 1, bias, 4.0)
        for movie_id, bias in [(1, movie_bias), (2, movie_bias), (39, -movie_bias)]
    ]
    assert_rows(
        biases_df,
        [
            ("user", 1, 20, user_bias, 4.0),
            ("user", 2, 20, -user_bias, 4.0),
            *expected_movie_rows,
        ],
    )


def test_models_beat_mean_baseline_on_held_out_ratings(spark, medium_data):
    errors_pdf = (
        jobs.rating_model_holdout(spark, medium_data)
        .toPandas()
        .set_index(["model", "passes"])
    )
    mean_metrics, bias_metrics, factor_metrics = (
        errors_pdf.loc[key] for key in [("mean", 0), ("bias", 15), ("factors", 20)]
    )
    assert (
        len(errors_pdf) == 6
        and (errors_pdf.test_rmse.drop(("mean", 0)) < mean_metrics.test_rmse).all()
    )
    assert (
        factor_metrics.train_rmse < bias_metrics.train_rmse
        and factor_metrics.test_rmse <= 1.05 * bias_metrics.test_rmse
    )


def test_grid_completion_imputes_only_missing_ratings(spark, small_data):
    grid_pdf = jobs.rating_grid_completion(spark, small_data).toPandas()
    ratings_pdf = run_sql(VALID_RATINGS_SQL, small_data).to_pandas()
    most_rated_ids = ratings_pdf.groupby("movie_id").size().nlargest(5).index
    known_pdf = ratings_pdf[ratings_pdf.movie_id.isin(most_rated_ids)].pivot_table(
        "rating", "user_id", "movie_id"
    )
    assert grid_pdf.pivot(
        index="user_id", columns="movie_id", values="known_rating"
    ).equals(known_pdf[known_pdf.count(axis=1).isin([2, 3])])
    assert grid_pdf.completed_rating.between(0.5, 5).all()
    assert grid_pdf.known_rating.fillna(grid_pdf.completed_rating).equals(
        grid_pdf.completed_rating
    )


def make_dense_entries(spark):
    """Return (id, feature, value) rows for 300 dense vectors that share the same 40 features."""
    value = pmod(xxhash64("id"), lit(1000)) + 1.0
    entries_df = spark.range(12_000).select(
        col("id") % 300, floor(col("id") / 300), value
    )
    return materialize(entries_df.toDF("id", "feature", "value"))


def test_posting_lists_are_not_replicated_per_search_task(spark, monkeypatch):
    entries_df = make_dense_entries(spark)
    shuffle_sizes = []
    for num_tasks in (1, 6):
        monkeypatch.setattr(
            audiences, "PRODUCTS_PER_TASK", (3_600_000 // num_tasks,) * 2
        )
        shuffle_sizes.append(
            measure_shuffle_writes(
                spark,
                lambda: cosine.find_nearest_neighbours(
                    entries_df, 1, popular_above=300
                ).collect(),
            )[1]
        )
    assert shuffle_sizes[1] < 2 * shuffle_sizes[0]


def test_neighbour_ratings_are_not_shuffled_as_individual_rows(
    spark, large_tables, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 100_000)
    ratings_df = make_dense_entries(spark).select(
        "id", col("id") * 40 + col("feature"), "value"
    )
    titles_df = spark.range(12_000).select(
        col("id").alias("title_no"), col("id").cast("string").alias("title")
    )
    matrix = neighbourhood.RatingMatrix(
        ratings_df.toDF("user_id", "title_no", "rating"), titles_df, 12_000
    )
    pairs = [
        (user, (user + offset) % 300, 0.5)
        for user in range(300)
        for offset in range(1, 31)
    ]
    neighbours_df = table(
        spark, "user_id long, neighbour_id long, similarity double", pairs
    )
    monkeypatch.setattr(neighbourhood, "similar_users", lambda *_, **__: neighbours_df)
    shuffled_row_count, _ = measure_shuffle_writes(
        spark, lambda: neighbourhood.recommend_from_neighbours(matrix).collect()
    )
    assert shuffled_row_count < 30 * 12_000 / 2


def test_champion_list_candidate_pairs_are_not_shuffled(
    spark, large_tables, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 100_000)
    entries_df = make_dense_entries(spark)
    shuffled_row_count, _ = measure_shuffle_writes(
        spark, lambda: cosine.find_approximate_neighbours(entries_df, 5, 40).collect()
    )
    assert shuffled_row_count < 40 * 12_000 / 2


def test_approximate_neighbours_match_reference_with_long_vectors_and_multiple_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(cosine, "MOST_ENTRIES", 8)
    monkeypatch.setattr(audiences, "ENTRIES_PER_BLOCK", 150)
    rng = np.random.default_rng(9)
    matrix = rng.integers(1, 4, (60, 20)) * (rng.random((60, 20)) < 0.3)
    matrix = matrix[matrix.any(axis=1)]
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    champion_mask = np.column_stack(
        [
            np.isin(range(len(unit_vectors)), top_k_indices(weights, 6))
            for weights in unit_vectors.T
        ]
    )
    partial_scores = (
        unit_vectors
        @ (unit_vectors * champion_mask).T
        * (1 - np.eye(len(unit_vectors)))
    )
    similarities = unit_vectors @ unit_vectors.T
    expected = []
    for row, scores in enumerate(partial_scores):
        candidates = np.sort(
            [
                candidate
                for candidate in top_k_indices(scores, 6)
                if scores[candidate] > 0
            ]
        )
        top_neighbours = candidates[top_k_indices(similarities[row, candidates], 3)]
        expected += [
            (row, rank, neighbour, similarities[row, neighbour])
            for rank, neighbour in enumerate(top_neighbours, 1)
        ]
    entries_df = table(
        spark,
        "id long, feature long, value double",
        zip(*matrix.nonzero(), matrix[matrix > 0]),
    )
    assert_rows(
        cosine.find_approximate_neighbours(entries_df, 3, 6).drop("shared"), expected
    )


def test_candidates_for_popular_titles_are_pruned_to_top_k(spark, monkeypatch):
    rng, captured_dfs = np.random.default_rng(12), []
    ratings = rng.integers(1, 6, (300, 2500)) * (rng.random((300, 2500)) < 0.02)
    ratings[:4] = rng.integers(1, 6, (4, 2500))

    def spy_on_best_partners(*args, **kwargs):
        captured_dfs.extend(result := audiences.best_partners(*args, **kwargs))
        return result

    monkeypatch.setattr(cosine, "best_partners", spy_on_best_partners)
    monkeypatch.setattr(audiences, "ENTRIES_PER_BLOCK", 2000)
    rows = [
        (title, user, float(ratings[title, user]))
        for title, user in np.argwhere(ratings).tolist()
    ]
    neighbours_df = cosine.find_nearest_neighbours(
        materialize(table(spark, "id long, feature long, value double", rows)), 2
    )
    unit_vectors = ratings / np.linalg.norm(ratings, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(300)
    top_neighbours = np.argsort(-similarities.round(9), kind="stable")[:, :2]
    expected = [
        (title, position + 1, neighbour, similarities[title, neighbour])
        for (title, position), neighbour in np.ndenumerate(top_neighbours)
    ]
    assert_rows(neighbours_df.drop("shared"), expected)
    _, unpruned_df = captured_dfs
    assert unpruned_df.count() == 0
