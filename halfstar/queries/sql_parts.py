"""SQL fragments and common table expressions (CTEs) shared by the DuckDB reference queries.

They implement the model naively, with one row per rating and shrinkage value, and deliberately use
none of the optimizations in the Spark code.
"""

VALID_RATING_FILTER = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)"
)
UTC_DAY = "CASE WHEN ts BETWEEN 0 AND 253402300799 THEN DATE '1970-01-01' + (ts // 86400)::INT END"
DISTINCT_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"
VALID_EVENTS = f"(SELECT DISTINCT * FROM rating_feed WHERE {VALID_RATING_FILTER})"
RMSE = "sqrt(avg((rating - prediction) ^ 2))"
N_MISSING = "count(*) FILTER (fallback)"

UNREGULARIZED_GRID = "[0]"
REGULARIZED_GRID = "[5]"
COMPARISON_GRID = "[0, 5]"
FULL_GRID = "[quarters / 4 FOR quarters IN range(41)]"


def with_genres(table: str) -> str:
    """Return a subquery selecting the valid rows of a rating table with their genres."""
    return f"(SELECT r.*, genres FROM {table} r LEFT JOIN movies USING (movie_id) WHERE {VALID_RATING_FILTER})"


def with_null_genres(table: str) -> str:
    """Return a subquery selecting the valid rows of a rating table with a null `genres` column."""
    return (
        f"(SELECT *, NULL::VARCHAR AS genres FROM {table} WHERE {VALID_RATING_FILTER})"
    )


TRAIN = with_genres("ratings")
TUNING = with_genres("tuning_ratings")
HOLDOUT = with_genres("holdout_ratings")


def fitted(lams: str, train: str = TRAIN) -> str:
    """Return the CTEs `mean`, `movie_fit`, `user_fit` and `genre_fit` for each `lam` in `lams`."""
    grid = "SELECT lam, lam AS lam_movie, lam AS lam_user, lam AS lam_genre"
    return fitted_on_grid(f"{grid} FROM unnest({lams}::DOUBLE[]) AS lams(lam)", train)


def fitted_on_grid(grid: str, train: str = TRAIN) -> str:
    """Like `fitted`, but `grid` sets each effect's shrinkage and `lam` is only the grid row key."""
    return f"""
    mean AS (SELECT avg(rating) AS mu, count(*) AS n_train FROM {train}),
    grid AS ({grid}),
    train AS (SELECT *, rating - mu AS y FROM {train}, mean, grid),
    movie_fit AS (
        SELECT lam, movie_id, count(*) AS n_movie, sum(y) / (count(*) + lam_movie) AS b_movie
        FROM train GROUP BY lam, lam_movie, movie_id
    ),
    user_fit AS (
        SELECT lam, user_id, count(*) AS n_user, sum(y - b_movie) / (count(*) + lam_user) AS b_user
        FROM train JOIN movie_fit USING (lam, movie_id) GROUP BY lam, lam_user, user_id
    ),
    genre_fit AS (
        SELECT lam, genres, count(*) AS n_genre,
               sum(y - b_movie - b_user) / (count(*) + lam_genre) AS b_genre
        FROM train JOIN movie_fit USING (lam, movie_id) JOIN user_fit USING (lam, user_id)
        GROUP BY lam, lam_genre, genres
    )"""


def predicted(table: str) -> str:
    """Return a subquery adding the effects, `prediction` and `fallback` to `table` for each `lam`.

    Requires the CTEs defined by `fitted`.
    """
    return f"""(
        SELECT r.*, n_movie, b_movie, n_user, b_user, n_genre, b_genre,
               coalesce(mu + b_movie + b_user + b_genre, mu) AS prediction,
               b_movie + b_user + b_genre IS NULL AS fallback
        FROM (SELECT * FROM {table}, mean, grid) r
        LEFT JOIN movie_fit m ON m.lam = r.lam AND m.movie_id = r.movie_id
        LEFT JOIN user_fit u ON u.lam = r.lam AND u.user_id = r.user_id
        LEFT JOIN genre_fit g ON g.lam = r.lam AND g.genres IS NOT DISTINCT FROM r.genres
    )"""


# Defines the CTEs from `fitted`, plus the tuning `curve` and `best`, its lowest-RMSE row.
TUNED_MODEL_CTES = f"""{fitted(FULL_GRID)},
    curve AS (SELECT lam, {RMSE} AS rmse FROM {predicted(TUNING)} GROUP BY lam),
    best AS (SELECT * FROM curve ORDER BY rmse, lam LIMIT 1)"""

# Defines `rating_fields`: each rating line with its trimmed fields `f` and any rejection `reason`.
RATING_FIELDS_CTE = r"""
    rating_fields AS (
        SELECT *, CASE
            WHEN len(f) <> 4 THEN 'fields'
            WHEN NOT regexp_full_match(f[1], '-?[0-9]{1,18}') THEN 'user_id'
            WHEN NOT regexp_full_match(f[2], '-?[0-9]{1,18}') THEN 'movie_id'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]{1,18}(\.[0-9]+)?') THEN 'rating'
        END AS reason
        FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(line, '::')] AS f FROM rating_lines)
    )"""
