"""DuckDB reference queries for the ``similarities`` plans, including ground truth for the approximate ones."""

from tastegraph.plans.inputs_sql import CURRENT_RATINGS_CTE, build_cosine_ctes

_COSINES_CTE = f"{CURRENT_RATINGS_CTE}, {build_cosine_ctes('latest')}, everybody AS (SELECT count(DISTINCT user_id) AS n FROM latest)"

_CORRELATION_EXPR = "(n * coalesce(dot, 0) - a.s * b.s) / nullif(sqrt((n * a.q - a.s * a.s) * (n * b.q - b.s * b.s)), 0)"

COSINES = f"WITH {_COSINES_CTE} SELECT * FROM cosines"

COVARIANCES = f"""
WITH {_COSINES_CTE}
SELECT movie_a, movie_b, (dot - a.s * b.s / n) / nullif(n - 1, 0) AS covariance, {_CORRELATION_EXPR} AS correlation
FROM dots JOIN moments a ON a.movie_id = movie_a JOIN moments b ON b.movie_id = movie_b, everybody
"""

ANCHOR_CORRELATIONS = f"""
WITH {_COSINES_CTE}, a AS (FROM moments, everybody ORDER BY raters DESC, movie_id LIMIT 1)
SELECT b.movie_id, a.movie_id AS anchor_id, coalesce(co_raters, 0) AS co_raters, {_CORRELATION_EXPR} AS correlation
FROM a JOIN moments b ON true LEFT JOIN dots ON movie_a = a.movie_id AND movie_b = b.movie_id
"""

MOST_SIMILAR_MOVIES = f"""
WITH {_COSINES_CTE}
SELECT movie_a AS movie_id,
    row_number() OVER (PARTITION BY movie_a ORDER BY round(similarity, 9) DESC, movie_b)::INT AS position,
    movie_b AS neighbour_id, title AS neighbour_title, similarity
FROM cosines LEFT JOIN movies ON movies.movie_id = movie_b
WHERE movie_a <> movie_b AND similarity > 0 QUALIFY position <= 10
"""

DIRECTIONAL_COUNTS = f"""
WITH {CURRENT_RATINGS_CTE},
firsts AS (SELECT user_id, movie_id, min(rated_at) AS t FROM used WHERE rated_at IS NOT NULL GROUP BY 1, 2),
counts AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS pair_count
    FROM firsts a JOIN firsts b USING (user_id) WHERE a.t < b.t GROUP BY 1, 2
)
SELECT c.*, coalesce(back.pair_count, 0) AS reverse_count,
    c.pair_count / sum(c.pair_count) OVER (PARTITION BY c.movie_a) AS weight
FROM counts c LEFT JOIN counts back ON back.movie_a = c.movie_b AND back.movie_b = c.movie_a
"""

FREQUENT_PAIRS = f"""
WITH {_COSINES_CTE}
SELECT movie_a, movie_b, co_raters AS pair_count FROM dots WHERE movie_a < movie_b
QUALIFY 10000 * co_raters >= sum(co_raters) OVER ()
"""

EXACT_JACCARD_SIMILARITIES = f"""
WITH {_COSINES_CTE}
SELECT movie_a, movie_b, co_raters / (a.raters + b.raters - co_raters) AS overlap
FROM dots JOIN moments a ON a.movie_id = movie_a JOIN moments b ON b.movie_id = movie_b WHERE movie_a < movie_b
"""

EXACT_COUNTS_AND_SAMPLING_VARIANCE = f"""
WITH {CURRENT_RATINGS_CTE}, cells AS (SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS n FROM latest)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS pair_count,
    sum(greatest(a.n * (a.n - 1) / 2450, 1) - 1) AS variance
FROM cells a JOIN cells b USING (user_id) WHERE a.movie_id < b.movie_id GROUP BY 1, 2
"""

MONTHLY_DRIFT = f"""
WITH {CURRENT_RATINGS_CTE},
dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month FROM used),
months AS (SELECT month AS month_start, row_number() OVER (ORDER BY month) AS turn FROM dated GROUP BY month),
known AS (SELECT DISTINCT month_start, turn, user_id, movie_id FROM dated JOIN months ON month <= month_start),
models AS MATERIALIZED (
    SELECT month_start, turn, a.movie_id, b.movie_id AS other, count(*) AS pair_count,
        count(*) / sum(count(*)) OVER (PARTITION BY turn, a.movie_id) AS weight
    FROM known a JOIN known b USING (month_start, turn, user_id) GROUP BY 1, 2, 3, 4
)
SELECT m.month_start, m.movie_id, max(m.pair_count) AS raters, count(*) - 1 AS neighbours,
    if(count(earlier.weight) > 0, sum(abs(m.weight - coalesce(earlier.weight, 0))) / 2, NULL) AS drift
FROM models m LEFT JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM models) earlier USING (turn, movie_id, other)
GROUP BY 1, 2
"""
