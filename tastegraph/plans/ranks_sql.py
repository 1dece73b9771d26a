"""DuckDB reference queries for ``ranks``, including exact values for its approximate queries."""

from tastegraph.plans.inputs_sql import (
    CRAWL_CTE,
    CURRENT_RATINGS_CTE,
    DAMPED_UPDATE_EXPR,
    PLAIN_UPDATE_EXPR,
    TELEPORT_UPDATE_EXPR,
    build_graph_ctes,
    walk,
)
from tastegraph.plans.link_structure_sql import PEELED_PAGES, SPIDER_TRAPS

_GRAPH_CTE = f"{CRAWL_CTE}, {build_graph_ctes('crawl')}"

_ORDER_BY_RANK = "ORDER BY printf('%.8e', page_rank)::DOUBLE DESC, page"

_START_RANKS_CTE = """
given AS (
    SELECT page, max(start_rank) AS weight FROM start_ranks
    WHERE page IS NOT NULL AND isfinite(start_rank) AND start_rank >= 0 GROUP BY page
)"""

TRANSITIONS = f"WITH {_GRAPH_CTE} SELECT * FROM steps"

PLAIN_RANKS = f"""
WITH RECURSIVE {_GRAPH_CTE}, {walk(PLAIN_UPDATE_EXPR)}
SELECT page, page_rank FROM ranked JOIN pages USING (page) WHERE in_degree > 0
"""

DAMPED_RANKS = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_START_RANKS_CTE},
first AS (
    SELECT 0 AS lane, 0.2 AS beta, page, 0 AS e, coalesce(weight, 0) AS page_rank
    FROM pages LEFT JOIN given USING (page)
),
{walk(DAMPED_UPDATE_EXPR, "FROM first")}
SELECT page, coalesce(page_rank, weight * pow(0.2, 30)) AS page_rank
FROM ranked JOIN pages USING (page) FULL JOIN given USING (page) WHERE in_degree > 0 OR weight IS NOT NULL
"""

TELEPORT_RANKS = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_START_RANKS_CTE},
restart AS (
    SELECT page, coalesce(coalesce(weight, 0) / nullif(sum(weight) OVER (), 0), even) AS e
    FROM pages LEFT JOIN given USING (page)
),
{walk(TELEPORT_UPDATE_EXPR, "SELECT 0 AS lane, 0.2 AS beta, page, e, e AS page_rank FROM restart")}
SELECT page, page_rank FROM ranked
"""

CONVERGED_RANKS = f"""
WITH RECURSIVE {_GRAPH_CTE}, {walk(DAMPED_UPDATE_EXPR, steps=40)},
last AS (
    SELECT step, sum(abs(page_rank - before)) AS last_change FROM walk
    GROUP BY step HAVING last_change < 0.01 OR step = 40 ORDER BY step LIMIT 1
)
SELECT page, page_rank, step AS iterations, last_change, last_change < 0.01 AS converged
FROM walk JOIN last USING (step)
"""

TOPIC_RANKS = f"""
WITH RECURSIVE {_GRAPH_CTE},
filed AS (
    SELECT topic, page, 1 / count(*) OVER (PARTITION BY topic) AS share
    FROM (SELECT DISTINCT topic, page FROM topic_pages JOIN pages USING (page))
),
first AS (
    SELECT topic AS lane, 0.2 AS beta, page, coalesce(share, 0) AS e, e AS page_rank
    FROM (FROM pages, (SELECT DISTINCT topic FROM filed)) LEFT JOIN filed USING (topic, page)
),
{walk(TELEPORT_UPDATE_EXPR, "FROM first")}
SELECT lane AS topic, page, page_rank FROM ranked
"""

SITE_RANKS = f"""
WITH RECURSIVE {CRAWL_CTE},
sites AS (SELECT split_part(src, '/', 1) AS src, split_part(dst, '/', 1) AS dst FROM crawl),
between_sites AS (FROM sites WHERE src <> dst),
{build_graph_ctes("between_sites", "linked_")},
steps AS (FROM linked_steps),
pages AS MATERIALIZED (
    SELECT page, coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree,
        1 / count(*) OVER () AS even
    FROM (SELECT src AS page FROM sites UNION SELECT dst FROM sites) LEFT JOIN linked_pages USING (page)
),
{walk(TELEPORT_UPDATE_EXPR)}
SELECT page AS site, page_rank AS site_rank, in_degree AS in_links, out_degree AS out_links
FROM ranked JOIN pages USING (page)
"""

TOP_PAGES_BY_SITE = f"""
WITH RECURSIVE {_GRAPH_CTE}, {walk(TELEPORT_UPDATE_EXPR)}
SELECT site, row_number() OVER (PARTITION BY site {_ORDER_BY_RANK})::INT AS position, page, page_rank,
    sum(page_rank) OVER (PARTITION BY site) AS site_rank
FROM (SELECT split_part(page, '/', 1) AS site, * FROM ranked) QUALIFY position <= 3
"""

RANK_MASS_TRACE = f"""
WITH RECURSIVE {_GRAPH_CTE},
first AS (
    SELECT unnest(['plain', 'damped', 'teleport']) AS lane, 0.2 AS beta, page, even AS e, e AS page_rank FROM pages
),
{walk(f"CASE lane WHEN 'plain' THEN {PLAIN_UPDATE_EXPR} WHEN 'damped' THEN {DAMPED_UPDATE_EXPR} ELSE {TELEPORT_UPDATE_EXPR} END", "FROM first")}
SELECT lane AS variant, step AS iteration, sum(page_rank) AS total_rank,
    sum(if(out_degree = 0, page_rank, 0)) AS dead_end_rank, max(page_rank) AS max_rank,
    sum(abs(page_rank - before)) AS rank_change
FROM walk WHERE step > 0 GROUP BY lane, step
"""

TOP_PAGES_BY_BETA = f"""
WITH RECURSIVE {_GRAPH_CTE},
first AS (SELECT unnest([10, 20, 30, 50]) AS lane, page, even AS e, e AS page_rank FROM pages),
{walk(TELEPORT_UPDATE_EXPR, "SELECT *, lane / 100 AS beta FROM first")},
leaders AS (
    SELECT lane AS beta_percent, row_number() OVER (PARTITION BY lane {_ORDER_BY_RANK})::INT AS position, page, page_rank
    FROM ranked QUALIFY position <= 100
)
SELECT *, max(if(beta_percent = 20, position, NULL)) OVER (PARTITION BY page) AS default_position FROM leaders
"""

GRAPH_VIEW = f"""
WITH RECURSIVE {_GRAPH_CTE}, {walk(TELEPORT_UPDATE_EXPR)},
shown AS (
    SELECT row_number() OVER ({_ORDER_BY_RANK})::INT AS position, page, page_rank, in_degree
    FROM ranked JOIN pages USING (page) QUALIFY position <= 100
),
among AS (SELECT src AS page, list(dst ORDER BY dst) AS dsts FROM steps JOIN shown ON dst = page GROUP BY src)
SELECT shown.*, coalesce(dsts, []) AS links_to FROM shown LEFT JOIN among USING (page)
"""

MOVIE_RANKS = f"""
WITH RECURSIVE {CURRENT_RATINGS_CTE},
pairs AS (SELECT a.movie_id AS src, b.movie_id AS dst FROM latest a JOIN latest b USING (user_id)),
{build_graph_ctes("pairs")}, {walk(TELEPORT_UPDATE_EXPR)}
SELECT movie_id, page_rank AS movie_rank, count(*) AS raters FROM ranked JOIN latest ON movie_id = page GROUP BY 1, 2
"""

RANKS_AND_DEGREES = f"""
WITH RECURSIVE {_GRAPH_CTE}, {walk(TELEPORT_UPDATE_EXPR)}
SELECT page, page_rank, in_degree, out_degree FROM ranked JOIN pages USING (page)
"""

STEADY_STATE_RANKS = f"WITH RECURSIVE {_GRAPH_CTE}, {walk(TELEPORT_UPDATE_EXPR, steps=100)} SELECT page, page_rank FROM ranked"

TRAPPED_RANK = f"""
SELECT trap_id, trap_size, entry_links, sum(page_rank) AS trapped_rank, avg(page_rank * pages) AS gain
FROM ({SPIDER_TRAPS}) JOIN (SELECT *, count(*) OVER () AS pages FROM ({RANKS_AND_DEGREES})) USING (page) GROUP BY 1, 2, 3
"""

RANKS_WITHOUT_DEAD_ENDS = f"""
WITH RECURSIVE remaining AS MATERIALIZED (
    SELECT src, dst FROM links JOIN ({PEELED_PAGES}) ON page = dst WHERE src <> '' AND removed_in IS NULL
),
{build_graph_ctes("remaining", "left_")},
{walk(DAMPED_UPDATE_EXPR, "SELECT 0 AS lane, 0.2 AS beta, page, 0 AS e, even AS page_rank FROM left_pages", prefix="left_")}
SELECT page, page_rank FROM left_ranked
"""
