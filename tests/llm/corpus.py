"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tastegraph.sources.tables import create_small_dataframe
from tests.support import get_data_dir

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = "size count score rank before bucket block original copies print_low row lines runs n_words taken".split()
CONFLICTING_COLUMNS += ["strength", "turn", "draw", "meta.url", "a `b` c"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "?!",
    "one",
    "ÉCOLE Straße 東京 😀 a b c\x1fd\x0be\x00f",
    "x" * 70_000,
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def make_random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    placeholder = lit("extra")
    new_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns(
        dict.fromkeys(new_columns, placeholder)
        | {"component_id": create_map(placeholder, placeholder)}
    )


def table(
    spark: SparkSession,
    rows: Sequence[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, schema).repartition(3)
    )


def add_duplicate_and_null_ids(rows: list[tuple]) -> list[tuple]:
    """Append an exact duplicate, a duplicate ID with all other fields null, and a row with a null ID."""
    return [
        *rows,
        rows[-1],
        (rows[-2][0], *[None] * (len(rows[0]) - 1)),
        (None, *rows[-1][1:]),
    ]


def sample(name: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{get_data_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def run_corpus_sql(sql: str) -> list[tuple]:
    """Run a DuckDB query over the sample corpus and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{get_data_dir('sf0.01')}/{name}.parquet'"
            )
        return sorted(conn.sql(sql).fetchall())


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
