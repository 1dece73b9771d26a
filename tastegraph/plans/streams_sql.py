"""DuckDB reference queries for the final output of the ``streams`` plans, computed over the full input."""

from tastegraph.plans.inputs_sql import (
    CRAWL_CTE,
    CURRENT_RATINGS_CTE,
    LATEST_FETCHES_CTE,
    RATING_LINES_CTE,
    TELEPORT_UPDATE_EXPR,
    walk,
    weights,
)
from tastegraph.plans.recommendations_sql import RECOMMENDATIONS_CTE
from tastegraph.plans.updates_sql import RECRAWLED_GRAPH_CTE

VALID_RATING_LINES = f"WITH {RATING_LINES_CTE} SELECT * FROM file_ratings"

CURRENT_HISTORIES = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, list(struct_pack(movie_id, rating) ORDER BY movie_id) AS entries, count(*) AS entry_count,
    avg(rating) AS mean_rating
FROM latest GROUP BY user_id
"""

COOCCURRENCE_COUNTS = f"WITH {CURRENT_RATINGS_CTE}, {weights('latest')} SELECT movie_a, movie_b, pair_count FROM weights"

DAILY_ACTIVITY = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, movie_id, count(*) AS rating_count,
    avg(rating) AS mean_rating
FROM (SELECT DISTINCT * FROM used) WHERE epoch_us(received_at) - epoch_us(rated_at) <= 86400000000 GROUP BY 1, 2
"""

RESPONSE_LISTS = f"""
WITH {RECOMMENDATIONS_CTE}, asked AS (SELECT DISTINCT request_id, user_id, coalesce(k, 3) AS k FROM rec_requests)
SELECT request_id, asked.user_id, coalesce(list(movie_id ORDER BY position) FILTER (position <= k), []) AS movie_ids
FROM asked LEFT JOIN offers USING (user_id) GROUP BY 1, 2
"""

PAGE_STATES = f"""
WITH {CRAWL_CTE},
ends AS (
    SELECT src AS page, dst AS target, NULL AS origin, seen_at FROM crawl
    UNION ALL SELECT dst, NULL, src, seen_at FROM crawl
)
SELECT page, count(DISTINCT target) AS out_pages, count(DISTINCT origin) AS in_pages,
    CASE WHEN out_pages = 0 THEN 'dead_end' WHEN bool_and(target = page) THEN 'self_trap' ELSE 'ok' END AS state,
    min(seen_at) AS first_seen_at
FROM ends GROUP BY page
"""

FETCHED_TRANSITION_PROBABILITIES = f"""
WITH {LATEST_FETCHES_CTE}
SELECT page AS src, dst, count(*) / any_value(n) AS prob, fetch_id
FROM (SELECT page, fetch_id, len(dsts) AS n, unnest(dsts) AS dst FROM fetches) GROUP BY page, dst, fetch_id
"""

STEADY_STATE_RECRAWLED_RANKS = f"""
WITH RECURSIVE {RECRAWLED_GRAPH_CTE},
first AS (SELECT 0 AS lane, 0.2 AS beta, page, even AS e, even AS page_rank FROM new_pages),
{walk(TELEPORT_UPDATE_EXPR, "FROM first", steps=100, prefix="new_")}
SELECT page, page_rank FROM new_ranked
"""
