"""DuckDB reference queries for the ``rating_files`` plans."""

from tastegraph.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    HISTORY_LINES_CTE,
    RATING_LINES_CTE,
    build_cosine_ctes,
    build_recommendations_query,
    scores,
    weights,
)

FILE_RECOMMENDER_CTE = (
    f"{RATING_LINES_CTE}, {weights('file_ratings')}, scores AS ({scores('highest')})"
)

_ARCHIVE_WEIGHTS_CTE = f"{HISTORY_LINES_CTE}, lines AS (SELECT line_id AS user_id, movie_id FROM archive), {weights('lines')}"

EXPORTED_RATINGS = rf"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, movie_id, rating, concat_ws(',', user_id, movie_id, rating) AS line FROM latest
WHERE movie_id <> '' AND movie_id = trim(movie_id, ' ') AND NOT regexp_matches(movie_id, '[,:=\t\n\r]')
"""

VALIDATED_RATING_LINES = f"""
WITH {RATING_LINES_CTE}
SELECT line, status, if(status = 'ok', user_id, NULL) AS user_id, if(status = 'ok', movie_id, NULL) AS movie_id,
    if(status = 'ok', rating, NULL) AS rating
FROM judged_ratings
"""

HISTORY_ENTRIES = (
    f"WITH {HISTORY_LINES_CTE} SELECT user_id, position, movie_id, rating FROM archive"
)

USER_HISTORIES = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, count(*) AS entry_count, list(struct_pack(movie_id, rating) ORDER BY movie_id, rating) AS entries
FROM file_ratings GROUP BY user_id
"""

ARCHIVE_COUNTS = (
    f"WITH {_ARCHIVE_WEIGHTS_CTE} SELECT movie_a, movie_b, pair_count FROM weights"
)

ARCHIVE_WEIGHTS = (
    f"WITH {_ARCHIVE_WEIGHTS_CTE} SELECT movie_a, movie_b, weight FROM weights"
)

PARTIAL_SCORES = f"""
WITH {_ARCHIVE_WEIGHTS_CTE}, {RATING_LINES_CTE}
SELECT user_id, movie_a AS movie_id, movie_b AS rated_movie_id, weight * rating AS partial_score
FROM highest JOIN weights ON movie_b = highest.movie_id
"""

SUMMED_SCORES = f"WITH {_ARCHIVE_WEIGHTS_CTE}, {RATING_LINES_CTE} {scores('highest')}"

FILE_SCORES = f"WITH {FILE_RECOMMENDER_CTE} SELECT * FROM scores"

FILE_TOP_THREE = f"WITH {FILE_RECOMMENDER_CTE} FROM ({build_recommendations_query('FROM scores', 'highest')}) WHERE position <= 3"

MEAN_FILLED_COSINE_SCORES = f"""
WITH {RATING_LINES_CTE}, {build_cosine_ctes("highest")}
{scores("highest", "cosine_weights", fill="avg(rating) OVER (PARTITION BY user_id)")}
"""
