"""DuckDB reference queries for the ``recommendations`` plans."""

from tastegraph.plans.inputs_sql import (
    CURRENT_RATINGS_CTE,
    HOLDOUT_SPLIT_CTE,
    build_cosine_ctes,
    build_recommendations_query,
    scores,
    weights,
)

_USER_MEAN_EXPR = "avg(rating) OVER (PARTITION BY user_id)"

RECOMMENDATIONS_CTE = f"{CURRENT_RATINGS_CTE}, {weights('latest')}, offers AS ({build_recommendations_query(scores('latest'), 'latest')})"

_ALL_CELLS_CTE = """
all_cells AS (
    FROM (SELECT user_id, avg(rating) AS user_mean FROM latest GROUP BY 1), (SELECT DISTINCT movie_id FROM latest)
)"""

HOLDOUT_FEATURES_CTE = f"""{CURRENT_RATINGS_CTE}, {HOLDOUT_SPLIT_CTE}, {weights("train")},
features AS (
    SELECT held.user_id, held.movie_id, held.rating, user_mean, coalesce(sum(weight * t.rating), 0) AS score,
        coalesce(sum(weight * (t.rating - user_mean)), 0) AS neighbour_offset
    FROM held JOIN (SELECT *, {_USER_MEAN_EXPR} AS user_mean FROM train) t USING (user_id)
    LEFT JOIN weights ON movie_a = held.movie_id AND movie_b = t.movie_id
    GROUP BY 1, 2, 3, 4
)"""

LATEST_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT user_id, movie_id, rating_id, rating, rated_at, count(*) OVER (PARTITION BY user_id, movie_id) AS row_count
FROM used QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_id DESC) = 1
"""

MATRIX_PROFILE = f"""
WITH {CURRENT_RATINGS_CTE}, lengths AS (SELECT count(*) AS n, count(DISTINCT movie_id) AS movies FROM used GROUP BY user_id)
SELECT pow(2, floor(log2(n)))::BIGINT AS length_from, count(*) AS users, sum(n)::BIGINT AS rating_rows,
    sum(movies)::BIGINT AS cells, sum(n * n)::BIGINT AS movie_pairs, sum(n * n) / sum(sum(n * n)) OVER () AS pair_share,
    sum(movies) / (count(*) * (SELECT count(DISTINCT movie_id) FROM used)) AS density
FROM lengths GROUP BY 1
"""

COOCCURRENCE_MODEL = (
    f"WITH {CURRENT_RATINGS_CTE}, {weights('used')} SELECT * FROM weights"
)

ALL_SCORES = f"WITH {CURRENT_RATINGS_CTE}, {weights('used')} {scores('latest')}"

TOP_THREE = f"WITH {RECOMMENDATIONS_CTE} SELECT * FROM offers WHERE position <= 3"

FILLED_RATINGS = f"""
WITH {CURRENT_RATINGS_CTE}, {_ALL_CELLS_CTE}
SELECT user_id, movie_id, rating IS NOT NULL AS observed, coalesce(rating, 0) AS zero_filled,
    coalesce(rating, user_mean) AS mean_filled
FROM all_cells LEFT JOIN latest USING (user_id, movie_id)
"""

MEAN_FILLED_SCORES = f"""
WITH {CURRENT_RATINGS_CTE}, {weights("latest")}, {_ALL_CELLS_CTE}
SELECT user_id, movie_id, coalesce(score, user_mean) AS score
FROM all_cells LEFT JOIN ({scores("latest", fill=_USER_MEAN_EXPR)}) USING (user_id, movie_id)
"""

MEAN_FILLED_TOP_THREE = f"""
WITH {CURRENT_RATINGS_CTE}, {weights("latest")}
SELECT * FROM ({build_recommendations_query(scores("latest", fill=_USER_MEAN_EXPR), "latest")}) WHERE position <= 3
"""

COSINE_TOP_THREE = f"""
WITH {CURRENT_RATINGS_CTE}, {build_cosine_ctes("latest")}
SELECT * FROM ({build_recommendations_query(scores("latest", "cosine_weights"), "latest")}) WHERE position <= 3
"""

PRUNED_TOP_THREE = f"""
WITH {CURRENT_RATINGS_CTE}, {weights("latest")},
pruned AS (
    FROM weights WHERE movie_a <> movie_b
    QUALIFY row_number() OVER (PARTITION BY movie_a ORDER BY pair_count DESC, movie_b) <= 50
)
SELECT * FROM ({build_recommendations_query(scores("latest", "pruned"), "latest")}) WHERE position <= 3
"""

RANDOM_WALK_TOP_THREE = f"""
WITH RECURSIVE {CURRENT_RATINGS_CTE}, {weights("latest")},
starts AS (SELECT user_id, movie_id, 1 / count(*) OVER (PARTITION BY user_id) AS e FROM latest),
walk AS (
    SELECT 0 AS step, user_id, movie_id, e AS score FROM starts
    UNION ALL
    SELECT step + 1, user_id, movie_id, 0.8 * flow + 0.2 * coalesce(e, 0)
    FROM (
        SELECT step, user_id, movie_b AS movie_id, sum(score * weight) AS flow
        FROM walk JOIN weights ON movie_a = movie_id WHERE step < 3 GROUP BY 1, 2, 3
    ) LEFT JOIN starts USING (user_id, movie_id)
)
SELECT * FROM ({build_recommendations_query("FROM walk WHERE step = 3", "latest")}) WHERE position <= 3
"""

EXPLAINED_TOP_THREE = f"""
WITH {RECOMMENDATIONS_CTE}
SELECT offers.*, movie_b AS because_movie_id, rating AS because_rating, weight * rating AS contribution
FROM offers JOIN latest USING (user_id) JOIN weights ON movie_a = offers.movie_id AND movie_b = latest.movie_id
WHERE position <= 3
QUALIFY row_number() OVER (PARTITION BY user_id, position ORDER BY pair_count * rating DESC, movie_b) = 1
"""

RECOMMENDATION_RESPONSES = f"""
WITH {RECOMMENDATIONS_CTE},
asked AS (SELECT DISTINCT request_id, user_id, coalesce(k, 3) AS k FROM rec_requests),
popular AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS position FROM latest GROUP BY 1
)
SELECT request_id, position, user_id, movie_id, score FROM asked JOIN offers USING (user_id) WHERE position <= k
UNION ALL
SELECT request_id, position, user_id, movie_id, NULL FROM asked ANTI JOIN latest USING (user_id)
JOIN popular ON position <= k
"""

COVERAGE = f"""
WITH {RECOMMENDATIONS_CTE},
offered AS (SELECT movie_id, count(*) AS times FROM offers WHERE position <= 3 GROUP BY 1),
rated AS (SELECT movie_id, count(*) AS n FROM latest GROUP BY 1)
SELECT movie_id, movies.movie_id IS NOT NULL AS in_catalogue, coalesce(n, 0) AS raters,
    coalesce(times, 0) AS times_offered, coalesce(times, 0) / sum(times) OVER () AS offer_share
FROM movies FULL JOIN rated USING (movie_id) LEFT JOIN offered USING (movie_id)
"""

SIMILARITY_COMPARISON = f"""
WITH {CURRENT_RATINGS_CTE}, {HOLDOUT_SPLIT_CTE}, {weights("train")}, {build_cosine_ctes("train")},
found AS (
    SELECT 'cooccurrence' AS method, count(*) AS hits
    FROM ({build_recommendations_query(scores("train"), "train")}) JOIN held USING (user_id, movie_id) WHERE position <= 3
    UNION ALL
    SELECT 'cosine', count(*)
    FROM ({build_recommendations_query(scores("train", "cosine_weights"), "train")}) JOIN held USING (user_id, movie_id)
    WHERE position <= 3
)
SELECT method, users, hits, hits / nullif(3 * users, 0) AS precision_at_k, hits / nullif(n, 0) AS recall_at_k
FROM found, (SELECT count(DISTINCT user_id) AS users, count(*) AS n FROM held)
"""

IMPUTATION_COMPARISON = f"""
WITH {HOLDOUT_FEATURES_CTE},
errors AS (
    SELECT 'zero' AS fill, score - rating AS miss FROM features
    UNION ALL SELECT 'mean', user_mean + neighbour_offset - rating FROM features
)
SELECT fill, count(miss) AS held_out, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae, avg(miss) AS mean_error
FROM (VALUES ('zero'), ('mean')) fills(fill) LEFT JOIN errors USING (fill) GROUP BY fill
"""

MONTHLY_HITS = f"""
WITH {CURRENT_RATINGS_CTE},
dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS month FROM used),
train AS MATERIALIZED (
    SELECT month_start, user_id, movie_id, arg_max(rating, rating_id) AS rating
    FROM dated JOIN (SELECT DISTINCT month AS month_start FROM dated) ON month < month_start GROUP BY ALL
),
targets AS (
    FROM (SELECT DISTINCT month AS month_start, user_id, movie_id FROM dated)
    SEMI JOIN train known USING (month_start, user_id) ANTI JOIN train USING (month_start, user_id, movie_id)
),
weights AS MATERIALIZED (
    SELECT month_start, a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS pair_count,
        count(*) / sum(count(*)) OVER (PARTITION BY month_start, a.movie_id) AS weight
    FROM train a JOIN train b USING (month_start, user_id) GROUP BY 1, 2, 3
),
askers AS (SELECT DISTINCT month_start, user_id FROM targets),
scored AS (
    SELECT month_start, 'cooccurrence' AS method, user_id, movie_a AS movie_id, sum(weight * rating) AS score
    FROM askers JOIN train USING (month_start, user_id) JOIN weights USING (month_start)
    WHERE movie_b = train.movie_id GROUP BY 1, 2, 3, 4
    UNION ALL
    SELECT month_start, 'popular', user_id, movie_a, pair_count
    FROM askers JOIN weights USING (month_start) WHERE movie_a = movie_b
),
offers AS (
    FROM scored ANTI JOIN train USING (month_start, user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY month_start, method, user_id ORDER BY round(score, 9) DESC, movie_id) <= 3
)
SELECT month_start, method, count(DISTINCT user_id) AS users, count(*) AS targets, count(score) AS hits,
    hits / (3 * users) AS precision_at_k, hits / count(*) AS recall_at_k
FROM (FROM targets, (VALUES ('cooccurrence'), ('popular')) methods(method))
LEFT JOIN offers USING (month_start, method, user_id, movie_id) GROUP BY 1, 2
"""
