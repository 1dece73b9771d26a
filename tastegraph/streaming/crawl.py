"""Streaming jobs for crawl data: individual links, and page fetches that replace all of a page's outgoing links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tastegraph.incremental.crawl import AdjacencyTable, RankedCrawl
from tastegraph.incremental.versioned import VersionedTable, aggregate_by_key
from tastegraph.operators.graph import explode_link_endpoints, filter_valid_links
from tastegraph.streaming.batches import (
    commit_batch_summaries,
    for_each_batch,
    aggregate_with_new_key_flag,
)


def open_hazards_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of each page's distinct neighbour counts, self-link count, ``state`` and first-seen time.

    The state (``dead_end``, ``self_trap`` or ``ok``) is recomputed whenever a batch updates the page.
    """
    out_pages = F.sum("out_pages")
    self_links = F.sum("self_links")
    aggregates = {
        "out_pages": out_pages,
        "in_pages": F.sum("in_pages"),
        "self_links": self_links,
        "state": when(out_pages == 0, "dead_end")
        .when(out_pages == self_links, "self_trap")
        .otherwise("ok"),
        "first_seen_at": F.min("first_seen_at"),
    }
    schema = "page string, out_pages bigint, in_pages bigint, self_links bigint, state string, first_seen_at timestamp"
    return VersionedTable(spark, path, schema, ["page"], aggregates)


def maintain_hazards(
    links: DataFrame,
    table: VersionedTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update a table opened with ``open_hazards_table``.

    The streaming state holds one key per distinct link rather than a list per page.
    """

    def compute_page_deltas(batch_df: DataFrame) -> DataFrame:
        # Count each link only on its first occurrence, but keep duplicates since they may have an earlier timestamp.
        endpoints = explode_link_endpoints(
            batch_df.withColumn("link_count", col("is_new").cast("bigint")),
            "first_seen_at",
        )
        renamed = endpoints.withColumnsRenamed(
            {"out_degree": "out_pages", "in_degree": "in_pages"}
        )
        return aggregate_by_key(renamed, table.key, table.fold)

    distinct_links = aggregate_with_new_key_flag(
        filter_valid_links(links),
        ["src", "dst"],
        F.min("seen_at").alias("first_seen_at"),
    )
    return commit_batch_summaries(
        distinct_links, compute_page_deltas, table, checkpoint_dir, interval
    )


def merge_fetch_stream(
    recrawls: DataFrame,
    graph: AdjacencyTable | RankedCrawl,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each batch of fetches into a stored graph. A ``RankedCrawl`` also publishes updated ranks per batch."""
    return for_each_batch(recrawls, graph.merge, checkpoint_dir, interval)
