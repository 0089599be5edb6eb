"""DuckDB reference queries for the recommender jobs, using brute-force pairwise comparison."""

_GENRE_CTES = r"""
WITH genre_sets AS (
    SELECT movie_id, title,
           list_sort(list_distinct([piece FOR piece IN regexp_split_to_array(coalesce(genres, ''), '[|\s\pZ]')
                                    IF piece NOT IN ('', '(no', 'genres', 'listed)')])) AS genre_set
    FROM movies
),
terms AS (
    SELECT movie_id, term, count(*) AS times,
           ln((1 + (SELECT count(*) FROM movies)) / (1 + count(*) OVER (PARTITION BY term))) + 1 AS idf
    FROM (SELECT movie_id, unnest(regexp_extract_all(lower(genres), '[\pL\pN_]{2,}')) AS term FROM movies)
    WHERE term <> 'no' GROUP BY movie_id, term
),
weights AS (
    SELECT movie_id, term, idf, times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY movie_id)) AS weight
    FROM terms
)"""

_SIMILAR_MOVIE_CTES = f"""{_GENRE_CTES},
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_id, sum(a.weight * b.weight) AS cosine
    FROM weights a JOIN weights b USING (term) GROUP BY ALL
),
lists AS (
    SELECT a.movie_id, (row_number() OVER closest)::INT AS rank, b.movie_id AS similar_id,
           coalesce(cosine, 0) AS similarity
    FROM movies a JOIN movies b ON a.movie_id <> b.movie_id
    LEFT JOIN cosines ON cosines.movie_id = a.movie_id AND cosines.similar_id = b.movie_id
    WINDOW closest AS (PARTITION BY a.movie_id ORDER BY round(coalesce(cosine, 0), 9) DESC, b.movie_id)
    QUALIFY rank <= 10
)"""

GENRE_TFIDF = f"{_GENRE_CTES} SELECT * FROM weights"

GENRE_SETS = f"""{_GENRE_CTES}
SELECT movie_id, genre_set, count(*) OVER (PARTITION BY genre_set) - 1 AS twins,
       CASE WHEN list_has_all(genre_set, ['Comedy', 'Drama']) THEN 'Comedy + Drama'
            WHEN 'Comedy' IN genre_set THEN 'Comedy' WHEN 'Drama' IN genre_set THEN 'Drama' ELSE 'other' END
                AS highlight
FROM genre_sets"""

SIMILAR_MOVIES = f"""{_SIMILAR_MOVIE_CTES}
SELECT own.movie_id, rank, similar_id, other.title AS similar_title, similarity,
       len(list_intersect(own.genre_set, other.genre_set))::INT AS shared_genres, len(own.genre_set)::INT AS own_genres
FROM lists JOIN genre_sets own USING (movie_id) JOIN genre_sets other ON other.movie_id = similar_id"""

LIST_DIVERSITY = f"""{_SIMILAR_MOVIE_CTES},
inside AS (
    SELECT a.movie_id, avg(coalesce(cosine, 0)) AS mean_cosine
    FROM lists a JOIN lists b ON a.movie_id = b.movie_id AND a.rank < b.rank
    LEFT JOIN cosines ON cosines.movie_id = a.similar_id AND cosines.similar_id = b.similar_id
    GROUP BY a.movie_id
)
SELECT movie_id, count(rank)::INT AS list_size, coalesce(any_value(mean_cosine), 0) AS intra_similarity,
       (count(*) FILTER (similarity >= 0.9995))::INT AS ties
FROM movies LEFT JOIN lists USING (movie_id) LEFT JOIN inside USING (movie_id) GROUP BY movie_id"""

TASTE_PROFILE_RECOMMENDATIONS = f"""{_GENRE_CTES},
liked AS (
    SELECT user_id, movie_id, avg(rating) AS liking FROM ratings JOIN movies USING (movie_id)
    WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL HAVING liking >= 4
),
profiles AS (
    SELECT user_id, term, blend / sqrt(sum(blend ** 2) OVER (PARTITION BY user_id)) AS taste
    FROM (SELECT user_id, term, sum(liking * weight) AS blend FROM liked JOIN weights USING (movie_id) GROUP BY ALL)
),
cosines AS (
    SELECT user_id, movie_id, sum(taste * weight) AS cosine FROM profiles JOIN weights USING (term) GROUP BY ALL
),
offers AS (
    SELECT user_id, count(*) AS favourites, unnest((SELECT list(movie_id) FROM movies)) AS movie_id
    FROM liked GROUP BY user_id
)
SELECT user_id, (row_number() OVER closest)::INT AS rank, movie_id, coalesce(cosine, 0) AS similarity, favourites
FROM offers ANTI JOIN liked USING (user_id, movie_id) LEFT JOIN cosines USING (user_id, movie_id)
WINDOW closest AS (PARTITION BY user_id ORDER BY round(coalesce(cosine, 0), 9) DESC, movie_id)
QUALIFY rank <= 10"""

_RATING_MATRIX_CTES = """
WITH cells AS (
    SELECT user_id, title, avg(rating) AS rating, count(*) AS n_ratings
    FROM ratings JOIN movies USING (movie_id) WHERE ratings.rating BETWEEN 0.5 AND 5 GROUP BY user_id, title
)"""


def _build_cosine_ctes(entity: str, feature: str) -> str:
    """Build the ``cosines`` CTE for entity pairs that share a feature and the ``ranked`` CTE for all pairs."""
    return f"""{_RATING_MATRIX_CTES},
units AS (
    SELECT {entity} AS id, {feature}, rating / sqrt(sum(rating ** 2) OVER (PARTITION BY {entity})) AS weight FROM cells
),
cosines AS (
    SELECT a.id, b.id AS other, sum(a.weight * b.weight) AS cosine, count(*) AS shared
    FROM units a JOIN units b USING ({feature}) WHERE a.id <> b.id GROUP BY ALL
),
ids AS (SELECT DISTINCT id FROM units),
ranked AS (
    SELECT a.id, b.id AS other, coalesce(cosine, 0) AS similarity, shared,
           (row_number() OVER (PARTITION BY a.id ORDER BY round(similarity, 9) DESC, b.id))::INT AS rank
    FROM ids a JOIN ids b ON a.id <> b.id LEFT JOIN cosines ON cosines.id = a.id AND cosines.other = b.id
)"""


TITLE_RATINGS = f"{_RATING_MATRIX_CTES} SELECT * FROM cells"

TOP_RATED = f"""{_RATING_MATRIX_CTES}
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(rating, 9) DESC, title))::INT AS rank, title,
       rating
FROM cells QUALIFY rank <= 10"""

SIMILAR_USERS = f"""{_build_cosine_ctes("user_id", "title")}
SELECT id AS user_id, rank, other AS neighbour_id, similarity, shared AS common_titles
FROM ranked WHERE rank <= 30 AND shared > 0"""

SIMILAR_TITLES = f"""{_build_cosine_ctes("title", "user_id")}
SELECT id AS title, rank, other AS similar_title, similarity FROM ranked WHERE rank <= 10"""

USER_BASED_RECOMMENDATIONS = f"""{_build_cosine_ctes("user_id", "title")},
candidates AS (
    SELECT id AS user_id, title, sum(similarity * rating) / sum(similarity) AS score, count(*)::INT AS raters
    FROM ranked JOIN cells ON cells.user_id = other WHERE rank <= 30
    GROUP BY id, title HAVING raters >= 5 AND sum(similarity) > 0
)
SELECT user_id, (row_number() OVER best)::INT AS rank, title, score, raters
FROM candidates ANTI JOIN cells USING (user_id, title)
WINDOW best AS (PARTITION BY user_id ORDER BY round(score, 9) DESC, raters DESC, title)
QUALIFY rank <= 10"""


def _build_bias_iteration_ctes(number: int) -> str:
    return f"""
movies_{number} AS MATERIALIZED (
    SELECT movie_id, count(*) AS n_ratings, sum(rating - mean_rating - users.bias) / (count(*) + 10) AS bias
    FROM given JOIN users_{number - 1} users USING (user_id) GROUP BY movie_id
),
users_{number} AS MATERIALIZED (
    SELECT user_id, count(*) AS n_ratings, sum(rating - mean_rating - liked.bias) / (count(*) + 10) AS bias
    FROM given JOIN movies_{number} liked USING (movie_id) GROUP BY user_id
)"""


_BIAS_CTES = f"""
WITH given AS MATERIALIZED (SELECT *, avg(rating) OVER () AS mean_rating FROM ratings WHERE rating BETWEEN 0.5 AND 5),
users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM given),{",".join(map(_build_bias_iteration_ctes, range(1, 16)))}"""

RATING_BIASES = f"""{_BIAS_CTES}
SELECT *, (SELECT any_value(mean_rating) FROM given) AS mean_rating
FROM (SELECT 'user' AS kind, user_id AS id, n_ratings, bias FROM users_15 UNION ALL SELECT 'movie', * FROM movies_15)"""

BASELINE_RECOMMENDATIONS = f"""{_BIAS_CTES},
offers AS (SELECT user_id, bias AS generosity, unnest((SELECT list(movie_id) FROM movies_15)) AS movie_id FROM users_15)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY round(bias, 9) DESC, movie_id))::INT AS rank,
       movie_id,
       least(5, greatest(0.5, (SELECT any_value(mean_rating) FROM given) + generosity + bias)) AS predicted_rating
FROM offers ANTI JOIN given USING (user_id, movie_id) JOIN movies_15 USING (movie_id) QUALIFY rank <= 10"""
