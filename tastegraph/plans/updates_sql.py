"""DuckDB reference queries for the ``updates`` plans, computed over the full input."""

from tastegraph.plans.inputs_sql import (
    CRAWL_CTE,
    CURRENT_RATINGS_CTE,
    HISTORY_LINES_CTE,
    LATEST_FETCHES_CTE,
    RATING_LINES_CTE,
    TELEPORT_UPDATE_EXPR,
    build_graph_ctes,
    build_recommendations_query,
    scores,
    walk,
    weights,
)

_OLD_AND_NEW_MODELS_CTE = f"""{CURRENT_RATINGS_CTE},
earlier AS (
    SELECT user_id, movie_id, arg_max(rating, rating_id) AS rating FROM used
    WHERE received_at < TIMESTAMPTZ '2025-12-01 00:00:00+00' GROUP BY 1, 2
),
{weights("earlier", "old_weights")}, {weights("latest")}"""

RECRAWLED_GRAPH_CTE = f"""{CRAWL_CTE}, {LATEST_FETCHES_CTE},
recrawled AS (
    SELECT src, dst FROM crawl ANTI JOIN fetches ON page = src UNION ALL SELECT page, unnest(dsts) FROM fetches
),
{build_graph_ctes("recrawled", "new_")}"""

UPSERTED_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, movie_id, arg_max(rating, rating_id) AS rating, max(rating_id) AS rating_id,
    min(received_at) AS first_received_at, count(DISTINCT rating_id) AS versions
FROM used GROUP BY user_id, movie_id
"""

MERGED_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}, {RATING_LINES_CTE}, {HISTORY_LINES_CTE},
offered AS (
    SELECT user_id, movie_id, rating, 'log' AS source, 1 AS preference FROM latest
    UNION ALL SELECT *, 'file', 2 FROM highest
    UNION ALL SELECT user_id, movie_id, max(rating), 'archive', 3 FROM archive GROUP BY 1, 2
)
SELECT user_id, movie_id, arg_min(rating, preference) AS rating, arg_min(source, preference) AS source,
    count(*)::INT AS source_count
FROM offered GROUP BY user_id, movie_id
"""

UPDATED_MODEL = f"""
WITH {_OLD_AND_NEW_MODELS_CTE}
SELECT movie_a, movie_b, coalesce(old_weights.pair_count, 0) AS old_count, weights.pair_count, weights.weight
FROM weights LEFT JOIN old_weights USING (movie_a, movie_b)
"""

RECOMMENDATION_CHANGES = f"""
WITH {_OLD_AND_NEW_MODELS_CTE},
was AS (FROM ({build_recommendations_query(scores("earlier", "old_weights"), "earlier")}) WHERE position <= 3),
now AS (FROM ({build_recommendations_query(scores("latest"), "latest")}) WHERE position <= 3)
SELECT user_id, position, was.movie_id AS old_movie_id, now.movie_id AS new_movie_id,
    CASE WHEN was.movie_id IS NULL THEN 'insert' WHEN now.movie_id IS NULL THEN 'delete' ELSE 'update' END AS action
FROM was FULL JOIN now USING (user_id, position) WHERE was.movie_id IS DISTINCT FROM now.movie_id
"""

MERGED_ADJACENCY = f"""
WITH {CRAWL_CTE}, {LATEST_FETCHES_CTE}, lists AS (SELECT src AS page, list(dst) AS dsts FROM crawl GROUP BY src)
SELECT page, list_sort(coalesce(fetches.dsts, lists.dsts)) AS dsts, fetch_id,
    CASE WHEN fetch_id IS NULL THEN 'kept' WHEN lists.dsts IS NULL THEN 'added' ELSE 'replaced' END AS action
FROM lists FULL JOIN fetches USING (page)
"""

OLD_AND_NEW_RANKS = f"""
WITH RECURSIVE {RECRAWLED_GRAPH_CTE}, {build_graph_ctes("crawl")}, {walk(TELEPORT_UPDATE_EXPR)},
warm AS (
    SELECT 0 AS lane, 0.2 AS beta, page, even AS e,
        coalesce(ranked.page_rank, even) / sum(coalesce(ranked.page_rank, even)) OVER () AS page_rank
    FROM new_pages LEFT JOIN ranked USING (page)
),
{walk(TELEPORT_UPDATE_EXPR, "FROM warm", steps=10, prefix="new_")}
SELECT page, ranked.page_rank AS old_rank, new_ranked.page_rank AS new_rank
FROM ranked FULL JOIN new_ranked USING (page)
"""
