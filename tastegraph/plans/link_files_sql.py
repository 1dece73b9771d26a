"""DuckDB reference queries for ``link_files``."""

from tastegraph.plans.inputs_sql import (
    LINK_LINES_CTE,
    RANK_LINES_CTE,
    TELEPORT_UPDATE_EXPR,
    build_graph_ctes,
    walk,
)


def build_file_pagerank_ctes(beta: float | None, rounded: bool, steps: int = 30) -> str:
    """Build the ``walk`` CTE with the PageRank job's ranks at every iteration, undamped if ``beta`` is ``None``."""
    retained_rank_sql = (
        f"UNION ALL SELECT page, {beta}::DOUBLE * page_rank FROM walk"
        if beta is not None
        else ""
    )
    sum_expr = "printf('%.4f', sum(part))::DOUBLE" if rounded else "sum(part)"
    return f"""{LINK_LINES_CTE}, {RANK_LINES_CTE},
walk AS (
    SELECT 0 AS step, page, page_rank FROM first_ranks
    UNION ALL
    SELECT (SELECT max(step) + 1 FROM walk), page, {sum_expr}
    FROM (
        SELECT dst AS page, prob * coalesce(page_rank, 0) * (1 - {beta or 0}::DOUBLE) AS part
        FROM listed LEFT JOIN walk ON page = src {retained_rank_sql}
    )
    WHERE (SELECT max(step) FROM walk) < {steps} GROUP BY page
)"""


EXPORTED_ADJACENCY = r"""
WITH accepted AS (
    SELECT src, dst FROM links
    WHERE src <> '' AND dst <> '' AND src = trim(src, ' ') AND dst = trim(dst, ' ')
        AND NOT regexp_matches(src || dst, '[,\t\n\r]')
)
SELECT page, count(dst) AS out_degree, concat_ws(chr(9), page, string_agg(dst, ',' ORDER BY dst)) AS line
FROM (SELECT src AS page FROM accepted UNION SELECT dst FROM accepted) LEFT JOIN accepted ON src = page GROUP BY page
"""

ADJACENCY = f"WITH {LINK_LINES_CTE} SELECT * FROM adjacency"

VALIDATED_RANK_LINES = f"""
WITH {RANK_LINES_CTE}
SELECT line, status, if(status = 'ok', page, NULL) AS page, if(status = 'ok', page_rank, NULL) AS page_rank
FROM judged_ranks
"""

UNIFORM_RANKS = f"""
WITH {LINK_LINES_CTE}
SELECT page, 1 / count(*) OVER () AS page_rank FROM (SELECT src AS page FROM adjacency UNION SELECT dst FROM listed)
"""

INPUT_VALIDATION_ERRORS = f"""
WITH {LINK_LINES_CTE}, {RANK_LINES_CTE},
in_graph AS (SELECT src AS page FROM adjacency UNION SELECT dst FROM listed),
pages AS (
    SELECT page, page IN (FROM in_graph) AS known,
        (SELECT count(*) FROM adjacency WHERE src = p.page) AS source_lines,
        (SELECT count(*) FROM judged_ranks r WHERE status = 'ok' AND r.page = p.page) AS ranked_lines
    FROM (FROM in_graph UNION SELECT page FROM first_ranks) p
)
SELECT page, 'unranked' AS problem, source_lines, ranked_lines FROM pages WHERE known AND ranked_lines = 0
UNION ALL SELECT page, 'unknown_page', source_lines, ranked_lines FROM pages WHERE NOT known
UNION ALL SELECT page, 'repeated_rank', source_lines, ranked_lines FROM pages WHERE ranked_lines > 1
UNION ALL SELECT page, 'repeated_source', source_lines, ranked_lines FROM pages WHERE source_lines > 1
"""

CONTRIBUTIONS = f"""
WITH {LINK_LINES_CTE}, {RANK_LINES_CTE}
SELECT src, dst, prob, prob * coalesce(page_rank, 0) * 0.8 AS contribution
FROM listed LEFT JOIN first_ranks ON page = src
"""

STEADY_STATE_TELEPORT_RANKS = f"""
WITH RECURSIVE {LINK_LINES_CTE}, {RANK_LINES_CTE}, {build_graph_ctes("listed", "linked_")},
steps AS (FROM linked_steps),
pages AS MATERIALIZED (
    SELECT page, coalesce(out_degree, 0) AS out_degree,
        coalesce(coalesce(page_rank, 0) / sum(page_rank) OVER (), 1 / count(*) OVER ()) AS share
    FROM (SELECT src AS page FROM adjacency UNION SELECT dst FROM listed)
    LEFT JOIN linked_pages USING (page) LEFT JOIN (FROM first_ranks WHERE page_rank > 0) USING (page)
),
{walk(TELEPORT_UPDATE_EXPR, "SELECT 0 AS lane, 0.2 AS beta, page, share AS e, share AS page_rank FROM pages", steps=40)},
last AS (
    SELECT step, sum(abs(page_rank - before)) AS last_change FROM walk
    GROUP BY step HAVING last_change < 0.00001 OR step = 40 ORDER BY step LIMIT 1
)
SELECT page, page_rank, step AS iterations, last_change, last_change < 0.00001 AS converged
FROM walk JOIN last USING (step)
"""

# In the three queries below, summation order can affect rounding ties, so ranks only match within a tolerance.
RANK_SUMS = f"""
WITH {RANK_LINES_CTE}, arriving AS (SELECT dst AS page, sum(contribution) AS total FROM ({CONTRIBUTIONS}) GROUP BY dst)
SELECT page, coalesce(total, 0) AS received, coalesce(0.2 * first_ranks.page_rank, 0) AS retained,
    printf('%.4f', received + retained)::DOUBLE AS page_rank
FROM arriving FULL JOIN first_ranks USING (page)
"""

ROUNDED_PLAIN_RANKS = f"WITH RECURSIVE {build_file_pagerank_ctes(None, rounded=True)} SELECT page, page_rank FROM walk WHERE step = 30"

ROUNDED_DAMPED_RANKS = f"WITH RECURSIVE {build_file_pagerank_ctes(0.2, rounded=True)} SELECT page, page_rank FROM walk WHERE step = 30"
