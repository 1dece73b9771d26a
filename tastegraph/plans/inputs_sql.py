"""DuckDB CTEs shared by the other ``_sql`` modules. Source tables are referenced by name."""

CURRENT_RATINGS_CTE = """
used AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)),
latest AS (
    SELECT user_id, movie_id, max(rating_id) AS rating_id, arg_max(rating, rating_id) AS rating
    FROM used GROUP BY user_id, movie_id
)"""

HOLDOUT_SPLIT_CTE = """
split AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating_id DESC)
        <= count(*) OVER (PARTITION BY user_id) // 5 AS is_held
    FROM latest
),
train AS (SELECT * FROM split WHERE NOT is_held),
held AS (SELECT * FROM split WHERE is_held)"""

CRAWL_CTE = "crawl AS (SELECT * FROM links WHERE src <> '' AND dst <> '')"

LATEST_FETCHES_CTE = """
fetches AS (
    SELECT page, fetch_id, [dst FOR dst IN dsts IF dst <> ''] AS dsts FROM recrawls
    WHERE dsts IS NOT NULL AND page <> ''
    QUALIFY row_number() OVER (PARTITION BY page ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""


def weights(ratings_table: str, name: str = "weights") -> str:
    """Build a CTE of co-occurrence counts and row-normalised weights from a self-join on ``user_id``."""
    return f"""
{name} AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS pair_count,
        count(*) / sum(count(*)) OVER (PARTITION BY a.movie_id) AS weight
    FROM {ratings_table} a JOIN {ratings_table} b USING (user_id) GROUP BY a.movie_id, b.movie_id
)"""


def build_cosine_ctes(ratings_table: str) -> str:
    """Build CTEs for per-movie ``moments`` and the ``cosines`` and ``cosine_weights`` of co-rated movie pairs."""
    return f"""
moments AS (SELECT movie_id, count(*) AS raters, sum(rating) AS s, sum(rating * rating) AS q FROM {ratings_table} GROUP BY 1),
dots AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS co_raters, sum(a.rating * b.rating) AS dot
    FROM {ratings_table} a JOIN {ratings_table} b USING (user_id) GROUP BY 1, 2
),
cosines AS (
    SELECT movie_a, movie_b, co_raters, dot / nullif(sqrt(a.q * b.q), 0) AS similarity
    FROM dots JOIN moments a ON a.movie_id = movie_a JOIN moments b ON b.movie_id = movie_b
),
cosine_weights AS (
    SELECT movie_a, movie_b, similarity / sum(similarity) OVER (PARTITION BY movie_a) AS weight
    FROM cosines WHERE similarity > 0
)"""


def scores(ratings_table: str, weights_table: str = "weights", fill: str = "0") -> str:
    """Build a query that multiplies model weights by ratings. ``fill`` is the value imputed for unrated movies."""
    return f"""
    SELECT user_id, movie_a AS movie_id, any_value(fill) + sum(weight * (rating - fill)) AS score
    FROM (SELECT *, {fill} AS fill FROM {ratings_table}) JOIN {weights_table} ON movie_b = movie_id GROUP BY user_id, movie_a"""


def build_recommendations_query(scores_query: str, ratings_table: str) -> str:
    """Build a query that ranks each user's scored movies, excluding those already rated."""
    return f"""
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id)::INT AS position,
        movie_id, score
    FROM ({scores_query}) ANTI JOIN {ratings_table} USING (user_id, movie_id)"""


def build_graph_ctes(edges_table: str, prefix: str = "") -> str:
    """Build the ``pages`` (degrees and uniform probability ``even``) and ``steps`` (transition probabilities) CTEs."""
    return f"""
{prefix}pages AS MATERIALIZED (
    SELECT page, sum(leaves)::BIGINT AS out_degree, sum(1 - leaves)::BIGINT AS in_degree, 1 / count(*) OVER () AS even
    FROM (SELECT src AS page, 1 AS leaves FROM {edges_table} UNION ALL SELECT dst, 0 FROM {edges_table}) GROUP BY page
),
{prefix}steps AS MATERIALIZED (
    SELECT src, dst, count(*) AS link_count, out_degree, count(*) / out_degree AS prob
    FROM {edges_table} JOIN {prefix}pages ON page = src GROUP BY src, dst, out_degree
)"""


PLAIN_UPDATE_EXPR = "flow"
DAMPED_UPDATE_EXPR = "(1 - beta) * flow + beta * page_rank"
TELEPORT_UPDATE_EXPR = "(1 - beta) * (flow + e * sum(if(out_degree = 0, page_rank, 0)) OVER (PARTITION BY lane)) + beta * e"

UNIFORM_INITIAL_RANKS = (
    "SELECT 0 AS lane, 0.2 AS beta, page, even AS e, even AS page_rank FROM pages"
)


def walk(
    update_expr: str,
    start: str = UNIFORM_INITIAL_RANKS,
    steps: int = 30,
    prefix: str = "",
) -> str:
    """Build the PageRank CTEs ``walk`` (ranks at every iteration) and ``ranked`` (final ranks).

    ``start`` is a query that returns the initial ``(lane, beta, page, e, page_rank)`` rows.
    """
    return f"""
{prefix}walk AS (
    SELECT 0 AS step, lane, beta::DOUBLE AS beta, page, out_degree, e::DOUBLE AS e, page_rank::DOUBLE AS page_rank,
        NULL::DOUBLE AS before
    FROM ({start}) JOIN {prefix}pages USING (page)
    UNION ALL
    SELECT step + 1, lane, beta, page, out_degree, e, {update_expr}, page_rank
    FROM (
        SELECT *, coalesce(arriving, 0) AS flow FROM {prefix}walk LEFT JOIN (
            SELECT lane, dst AS page, sum(page_rank * prob) AS arriving
            FROM {prefix}walk JOIN {prefix}steps ON src = page GROUP BY lane, dst
        ) USING (lane, page)
    )
    WHERE step < {steps}
),
{prefix}ranked AS (SELECT lane, page, page_rank FROM {prefix}walk WHERE step = {steps})"""


def _strip(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9))"


def _parse_integer(expr: str) -> str:
    return f"if(regexp_full_match({_strip(expr)}, '[+-]?[0-9]+'), try_cast({_strip(expr)} AS BIGINT), NULL)"


def _parse_decimal(expr: str) -> str:
    is_numeric = rf"regexp_full_match({_strip(expr)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"try_cast({_strip(expr)} AS DOUBLE)"
    return f"if({is_numeric} AND isfinite({value}), {value}, NULL)"


def _parse_movie_id(expr: str) -> str:
    return rf"if(regexp_full_match({_strip(expr)}, '[^:=\t]+'), {_strip(expr)}, NULL)"


RATING_LINES_CTE = f"""
judged_ratings AS (
    SELECT line, {_parse_integer("f[1]")} AS user_id, {_parse_movie_id("f[2]")} AS movie_id, {_parse_decimal("f[3]")} AS rating,
        CASE WHEN len(f) < 3 THEN 'short' WHEN user_id IS NULL THEN 'bad_user' WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL THEN 'bad_rating' ELSE 'ok' END AS status
    FROM (SELECT line, string_split(line, ',') AS f FROM rating_lines)
),
file_ratings AS (SELECT user_id, movie_id, rating FROM judged_ratings WHERE status = 'ok'),
highest AS (SELECT user_id, movie_id, max(rating) AS rating FROM file_ratings GROUP BY 1, 2)"""

HISTORY_LINES_CTE = f"""
history_fields AS (
    SELECT line_id, {_parse_integer("f[1]")} AS user_id,
        [piece FOR piece IN string_split(array_to_string(f[2:], chr(9)), ',') IF {_strip("piece")} <> ''] AS pieces
    FROM (SELECT line_id, string_split({_strip("line")}, chr(9)) AS f FROM history_lines)
),
archive AS (
    SELECT line_id, user_id, position::INT AS position, {_parse_movie_id("f[1]")} AS movie_id, {_parse_decimal("f[2]")} AS rating
    FROM (
        SELECT line_id, user_id, generate_subscripts(pieces, 1) AS position, string_split(unnest(pieces), ':') AS f
        FROM history_fields WHERE user_id IS NOT NULL
    )
    QUALIFY bool_and(len(f) = 2 AND movie_id IS NOT NULL AND rating IS NOT NULL) OVER (PARTITION BY line_id)
)"""

LINK_LINES_CTE = f"""
adjacency AS (
    SELECT trim(f[1], ' ') AS src,
        [trim(piece, ' ') FOR piece IN string_split(coalesce(f[2], ''), ',') IF trim(piece, ' ') <> ''] AS dsts
    FROM (SELECT string_split({_strip("line")}, chr(9)) AS f FROM link_lines WHERE {_strip("line")} <> '')
),
listed AS MATERIALIZED (SELECT src, unnest(dsts) AS dst, 1 / len(dsts) AS prob FROM adjacency WHERE len(dsts) > 0)"""

RANK_LINES_CTE = f"""
judged_ranks AS (
    SELECT line, trim(f[1], ' ') AS page, {_parse_decimal("f[2]")} AS page_rank,
        CASE WHEN len(f) < 2 THEN 'short' WHEN page_rank IS NULL THEN 'bad_rank' ELSE 'ok' END AS status
    FROM (SELECT line, string_split({_strip("line")}, chr(9)) AS f FROM rank_lines)
),
first_ranks AS (SELECT page, max(page_rank) AS page_rank FROM judged_ranks WHERE status = 'ok' GROUP BY page)"""
