"""Brute-force DuckDB equivalents of the ``queries`` expressible in plain SQL. Tables are referenced by name."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"


def _ngrams_sql(table: str, key: str, words_expr: str, width: int) -> str:
    """Build a query for the n-gram (``phrase``) of up to ``width`` words at each position (``place``) of each text."""
    return f"""
    SELECT {key}, place,
        list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM (
        SELECT {key}, {words_expr} AS words FROM {table}
    ))"""


def _connected_components_sql(table: str, key: str) -> str:
    """Build the ``components`` CTE, mapping each id to the lowest id reachable through the symmetric ``links``."""
    return f"""
reach AS (SELECT {key}, {key} AS other FROM {table} UNION SELECT {key}, b FROM reach JOIN links ON a = other),
components AS (SELECT {key}, min(other) AS component_id FROM reach GROUP BY {key})"""


BENCHMARK_OVERLAP = f"""
WITH windows AS MATERIALIZED (
    SELECT item_id, phrase FROM ({_ngrams_sql("benchmark", "item_id", _PLAIN_WORDS, 10)})
    WHERE len(phrase) = 10 OR place = 1
),
passages AS (
    SELECT doc_id, place, size, phrase[:size] AS phrase FROM ({_ngrams_sql("documents", "doc_id", _PLAIN_WORDS, 10)})
    JOIN (SELECT DISTINCT len(phrase) AS size FROM windows) ON size <= len(phrase)
),
docs AS (SELECT doc_id, len({_PLAIN_WORDS}) AS n_words FROM documents),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

JACCARD_CLASSES = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT doc_id, phrase, count(*) OVER (PARTITION BY doc_id) AS size
    FROM ({_ngrams_sql("documents", "doc_id", _SPACED_WORDS, 5)})
    WHERE len(phrase) = 5 OR place = 1 GROUP BY doc_id, phrase
),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM shingles x JOIN shingles y USING (phrase)
    GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
),
{_connected_components_sql("documents", "doc_id")}
SELECT doc_id, count(phrase) AS n_shingles, component_id
FROM components LEFT JOIN shingles USING (doc_id) GROUP BY doc_id, component_id
"""

VECTOR_CLASSES = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON len(x.vector) = len(y.vector)
    WHERE a <> b AND list_cosine_similarity(x.vector, y.vector) >= 0.95
),
{_connected_components_sql("embeddings", "vec_id")}
SELECT vec_id, count(b) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links ON a = vec_id GROUP BY vec_id, component_id
"""

BM25_TOP_MATCHES = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_PLAIN_WORDS}) AS term FROM documents) GROUP BY ALL
),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM counts),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, docs
),
norms AS (SELECT doc_id, 75 + 25 * sum(tf) * docs // terms AS norm FROM counts, corpus GROUP BY doc_id, docs, terms),
items AS (SELECT item_id, max(text) AS text FROM benchmark WHERE item_id IS NOT NULL GROUP BY item_id),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 12 * norm)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_PLAIN_WORDS}) AS term FROM items)
    JOIN counts USING (term) JOIN weights USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
