"""DuckDB reference queries for ``link_structure``, including exact values for its approximate query."""

from tastegraph.plans.inputs_sql import CRAWL_CTE, build_graph_ctes

_GRAPH_CTE = f"{CRAWL_CTE}, {build_graph_ctes('crawl')}"

HAZARDS = f"""
WITH {_GRAPH_CTE}
SELECT page, out_degree, in_degree, out_degree = 0 AS is_dead_end,
    page IN (SELECT src FROM crawl GROUP BY src HAVING bool_and(src = dst)) AS is_self_trap
FROM pages
"""

SPIDER_TRAPS = f"""
WITH RECURSIVE {_GRAPH_CTE},
leaking AS (SELECT page FROM pages WHERE out_degree = 0 UNION SELECT src FROM steps JOIN leaking ON dst = page),
reach AS (
    SELECT page, page AS target FROM pages ANTI JOIN leaking USING (page)
    UNION SELECT page, dst FROM reach JOIN steps ON src = target
),
trapped AS (
    SELECT there.page, min(there.target) AS trap_id, count(*) AS trap_size
    FROM reach there LEFT JOIN reach back ON back.page = there.target AND back.target = there.page
    GROUP BY there.page HAVING count(back.page) = count(*)
),
entries AS (
    SELECT inside.trap_id, count(*) AS n
    FROM steps JOIN trapped inside ON inside.page = dst ANTI JOIN trapped outside ON outside.page = src GROUP BY 1
)
SELECT trapped.*, coalesce(n, 0) AS entry_links FROM trapped LEFT JOIN entries USING (trap_id)
"""

PEELED_PAGES = f"""
WITH RECURSIVE {_GRAPH_CTE},
present AS (
    SELECT 1 AS wave, page, true AS shrank FROM pages
    UNION ALL
    SELECT wave + 1, page, count(*) OVER () < (SELECT count(*) FROM present) FROM present
    WHERE shrank AND page IN (SELECT src FROM steps JOIN present ON dst = page)
),
fates AS (SELECT page, if(bool_and(shrank), max(wave), NULL) AS removed_in FROM present GROUP BY page),
staying AS (SELECT src AS page, count(*) AS n FROM steps JOIN fates ON dst = page WHERE removed_in IS NULL GROUP BY 1)
SELECT page, removed_in, coalesce(n, 0) AS links_left FROM fates LEFT JOIN staying USING (page)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTE},
touching AS (SELECT src, dst FROM steps UNION SELECT dst, src FROM steps UNION SELECT page, page FROM pages),
labels AS (
    SELECT page, page AS label, true AS changed FROM pages
    UNION ALL
    SELECT dst, min(label), min(label) < min(label) FILTER (src = dst) FROM labels JOIN touching ON src = page
    WHERE (SELECT bool_or(changed) FROM labels) GROUP BY dst
)
SELECT page, min(label) AS component_id, count(*) OVER (PARTITION BY min(label)) AS component_size
FROM labels GROUP BY page
"""

DEPTHS = f"""
WITH RECURSIVE {_GRAPH_CTE},
reached AS (
    SELECT DISTINCT topic, page, 0 AS hops, true AS is_new FROM topic_pages JOIN pages USING (page)
    UNION ALL
    SELECT topic, page, min(hops), bool_and(is_new) FROM (
        SELECT topic, page, hops, false AS is_new FROM reached
        UNION ALL SELECT topic, dst, hops + 1, true FROM reached JOIN steps ON src = page
    )
    WHERE (SELECT bool_or(is_new) FROM reached) GROUP BY topic, page
)
SELECT topic, page, min(hops) AS hops FROM reached GROUP BY topic, page
"""

RELATED_PAGES = f"""
WITH {_GRAPH_CTE}, cited AS (SELECT src, dst, count(*) OVER (PARTITION BY dst) AS sources FROM steps),
pairs AS (
    SELECT a.dst AS page, b.dst AS related_page, count(*) AS shared_sources,
        count(*) / sqrt(any_value(a.sources * b.sources)) AS similarity
    FROM cited a JOIN cited b USING (src) WHERE a.dst <> b.dst GROUP BY 1, 2
)
SELECT page, row_number() OVER (PARTITION BY page ORDER BY round(similarity, 9) DESC, related_page)::INT AS position,
    related_page, shared_sources, similarity
FROM pairs QUALIFY position <= 5
"""

EXACT_SUPPORTERS = f"""
WITH RECURSIVE {_GRAPH_CTE},
reach AS (
    SELECT page AS supporter, page, 0 AS hops FROM pages
    UNION SELECT supporter, dst, hops + 1 FROM reach JOIN steps ON src = page WHERE hops < 3
)
SELECT page, count(*) FILTER (hops = 1 AND supporter <> page) AS direct_supporters,
    count(DISTINCT supporter) AS supporters
FROM reach GROUP BY page
"""

BOWTIE = f"""
WITH RECURSIVE {_GRAPH_CTE},
busiest AS (SELECT page FROM pages ORDER BY least(in_degree, out_degree) DESC, page LIMIT 1),
onward AS (FROM busiest UNION SELECT dst FROM steps JOIN onward ON src = page),
backward AS (FROM busiest UNION SELECT src FROM steps JOIN backward ON dst = page),
central AS MATERIALIZED (FROM onward INTERSECT FROM backward),
outer_steps AS MATERIALIZED (FROM steps WHERE dst NOT IN (FROM central)),
reach AS (
    SELECT page, page AS target FROM pages ANTI JOIN central USING (page)
    UNION SELECT page, dst FROM reach JOIN outer_steps ON src = target
),
grouped AS MATERIALIZED (
    SELECT page, min(page) OVER () AS group_id, count(*) OVER () AS group_size FROM central
    UNION ALL
    SELECT there.page, min(there.target), count(*)
    FROM reach there JOIN reach back ON back.page = there.target AND back.target = there.page GROUP BY there.page
),
core AS (SELECT group_id AS page FROM grouped ORDER BY group_size DESC, group_id LIMIT 1),
fed AS (FROM core UNION SELECT dst FROM steps JOIN fed ON src = page),
feeding AS (FROM core UNION SELECT src FROM steps JOIN feeding ON dst = page),
touching AS MATERIALIZED (SELECT src, dst FROM steps UNION ALL SELECT dst, src FROM steps),
attached AS (FROM core UNION SELECT dst FROM touching JOIN attached ON src = page)
SELECT *, CASE WHEN group_id IN (FROM core) THEN 'core' WHEN page IN (FROM feeding) THEN 'in'
    WHEN page IN (FROM fed) THEN 'out' WHEN page IN (FROM attached) THEN 'tendril' ELSE 'island' END AS region
FROM grouped
"""


def _build_hits_iteration_ctes(step: int) -> str:
    normalised_score = "sum(value) / sum(sum(value)) OVER () AS value"
    return f"""
authorities{step} AS MATERIALIZED (SELECT dst, {normalised_score} FROM steps JOIN hubs{step - 1} USING (src) GROUP BY dst),
hubs{step} AS MATERIALIZED (SELECT src, {normalised_score} FROM steps JOIN authorities{step} USING (dst) GROUP BY src)"""


HUBS_AND_AUTHORITIES = f"""
WITH {_GRAPH_CTE}, hubs0 AS (SELECT page AS src, even AS value FROM pages), {",".join(map(_build_hits_iteration_ctes, range(1, 31)))}
SELECT page, coalesce(hubs30.value, 0) AS hub, coalesce(authorities30.value, 0) AS authority
FROM pages LEFT JOIN hubs30 ON src = page LEFT JOIN authorities30 ON dst = page
"""
