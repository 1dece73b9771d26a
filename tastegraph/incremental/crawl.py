"""A persisted link graph and its PageRank scores, updated incrementally from recrawls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from tastegraph.incremental.versioned import VersionedTable, aggregate_by_key
from tastegraph.operators.graph import Graph, filter_valid_links
from tastegraph.operators.groups import collect_sorted_lists
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.pagerank import pagerank_teleport
from tastegraph.operators.rank_push import (
    apply_link_changes,
    ranks_to_masses,
    push_residuals,
)
from tastegraph.operators.rank_steps import DEFAULT_BETA
from tastegraph.sources.scratch import Stored, materialize

CRAWL_BATCH = "crawl"

# If at most this fraction of pages was fetched, first try a local rank update starting from those pages.
SMALL_UPDATE_FRACTION = 0.005

# A full PageRank run tightens the tolerance by this factor, leaving error budget for later incremental updates.
HEADROOM = 8


def _latest_fetch_aggs() -> dict[str, Column]:
    """Return aggregates that select a page's latest fetch. Initial crawl rows have no fetch time and sort as oldest."""
    return {
        name: max_by(name, struct("fetched_at", "fetch_id"))
        for name in ("dsts", "fetched_at", "fetch_id")
    }


def get_latest_fetches(recrawls: DataFrame) -> DataFrame:
    """Return ``(page, dsts, fetched_at, fetch_id)`` for each page's latest successful fetch, with sorted valid links."""
    successful_fetches = recrawls.filter(isnotnull("dsts") & (col("page") != ""))
    latest = aggregate_by_key(successful_fetches, ["page"], _latest_fetch_aggs())
    return latest.withColumn(
        "dsts", sort_array(F.filter("dsts", lambda dst: dst != ""))
    )


def explode_fetched_links(fetches: DataFrame) -> DataFrame:
    """Return one ``(src, dst)`` row per link in each fetch."""
    return fetches.select(col("page").alias("src"), explode("dsts").alias("dst"))


def compute_transition_probabilities(fetches: DataFrame) -> DataFrame:
    """Return ``(src, dst, prob, fetch_id)`` for each distinct link. Expects one fetch per page."""
    exploded = fetches.select(
        "page",
        "fetch_id",
        size("dsts").alias("out_degree"),
        explode("dsts").alias("dst"),
    )
    links = exploded.groupBy("page", "dst", "fetch_id").agg(
        (count("*") / F.max("out_degree")).alias("prob")
    )
    return links.select(col("page").alias("src"), "dst", "prob", "fetch_id")


def apply_fetches(pages: DataFrame, links: DataFrame, fetches: DataFrame) -> Graph:
    """Build a graph from indexed pages and links, replacing the out-links of every fetched page."""
    latest = materialize(fetches.select("page", "dsts")).frame
    return Graph.patched(
        pages, links, latest.select("page"), explode_fetched_links(latest)
    )


class AdjacencyTable:
    """Stores one adjacency list per page, keeping the latest fetch regardless of batch merge order."""

    SCHEMA = "page string, dsts array<string>, fetched_at timestamp, fetch_id bigint, in_crawl boolean"

    def __init__(self, spark: SparkSession, path: str):
        merge_aggs = {**_latest_fetch_aggs(), "in_crawl": bool_or("in_crawl")}
        self.table = VersionedTable(spark, path, self.SCHEMA, ["page"], fold=merge_aggs)

    def load_crawl(self, links: DataFrame) -> bool:
        """Initialize the table from the ``(src, dst)`` rows of a full crawl."""
        adjacency_lists = collect_sorted_lists(
            filter_valid_links(links), ["src"], col("dst"), "dsts"
        ).withColumnRenamed("src", "page")
        crawl_metadata = {
            "fetched_at": lit(None),
            "fetch_id": lit(None),
            "in_crawl": lit(True),
        }
        return self.table.commit(
            CRAWL_BATCH, adjacency_lists.withColumns(crawl_metadata)
        )

    def merge(self, batch_id: str, recrawls: DataFrame) -> bool:
        """Upsert a batch of fetches, ignoring failed ones (null ``dsts``)."""
        return self.table.commit(
            batch_id, get_latest_fetches(recrawls).withColumn("in_crawl", lit(False))
        )

    def read(self) -> DataFrame:
        """Return ``(page, dsts, fetch_id, action)``, marking each page's links as ``kept``, ``replaced`` or ``added``."""
        action = (
            when(isnull("fetch_id"), "kept")
            .when(col("in_crawl"), "replaced")
            .otherwise("added")
        )
        return self.table.read().select(
            "page", "dsts", "fetch_id", action.alias("action")
        )


class RankedCrawl:
    """Stores a graph as the initial crawl's indexed links plus later fetches, along with its published rank vector.

    With ``expire``, vectors published by this instance are deleted once they are superseded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: float = 0.001,
        expire: bool = False,
    ):
        pages = "id bigint, page string, out_degree bigint, in_degree bigint"
        self.pages = VersionedTable(spark, f"{path}/pages", pages)
        self.links = VersionedTable(
            spark, f"{path}/links", "src bigint, dst bigint, link_count bigint"
        )
        self.fetches = AdjacencyTable(spark, f"{path}/fetches")
        ranks_schema = "page string, page_rank double, mass double, residual double"
        self.ranks = VersionedTable(spark, f"{path}/ranks", ranks_schema, expire=expire)
        self.tolerance = tolerance

    def load_crawl(self, links: DataFrame) -> bool:
        """Initialize the graph from the ``(src, dst)`` rows of a full crawl. Its page ids are assigned only once."""
        if self.links.batches():
            return False
        graph = Graph.of(filter_valid_links(links))
        # Overwrite any pages left by an interrupted attempt, since their ids may differ.
        self.pages.commit(
            f"{CRAWL_BATCH}-{len(self.pages.batches())}", graph.pages, replace=True
        )
        return self.links.commit(CRAWL_BATCH, graph.links)

    def merge(self, batch_id: str, recrawls: DataFrame) -> None:
        """Merge fetches, iterate from the previous ranks until within tolerance, and publish the full vector.

        Small batches only push residuals around the fetched pages. Large batches iterate over the whole graph.
        """
        self.fetches.merge(batch_id, recrawls)
        if batch_id in (published_batches := self.ranks.batches()):
            return
        graph = apply_fetches(self.pages.read(), self.links.read(), self.fetches.read())
        ranks = None
        fetched_pages = materialize(
            self.fetches.table.read_batch(batch_id).select("page")
        )
        is_next_batch = bool(published_batches) and self.fetches.table.batches()[
            -2:
        ] == [published_batches[-1], batch_id]
        if (
            is_next_batch
            and fetched_pages.rows <= SMALL_UPDATE_FRACTION * graph.pages.rows
            and self._has_masses()
        ):
            masses = apply_link_changes(
                graph,
                self.ranks.read(),
                self._changes(fetched_pages, batch_id),
                DEFAULT_BETA,
            )
            ranks = push_residuals(graph, masses, self.tolerance, DEFAULT_BETA)
        vector = self.ranks.read().select("page", "page_rank")
        tolerance = self.tolerance
        while ranks is None:
            tolerance /= HEADROOM
            vector = pagerank_teleport(
                graph, previous=vector, tolerance=tolerance, ahead=True
            )
            ranks = push_residuals(
                graph,
                ranks_to_masses(graph, vector, DEFAULT_BETA),
                self.tolerance,
                DEFAULT_BETA,
            )
        self.ranks.commit(batch_id, ranks, replace=True)

    def _has_masses(self) -> bool:
        return self.ranks.read().filter(isnull("mass")).isEmpty()

    def _changes(self, fetched_pages: Stored, batch_id: str) -> DataFrame:
        """Return ``(src, dst, prob)`` deltas for fetched pages: positive for current links, negative for pre-batch links."""
        current, previous = (
            self.fetches.table.read(only=fetched_pages, before=before)
            for before in (None, batch_id)
        )
        pages = self.pages.read()
        newly_fetched = fetched_pages.frame.join(previous, "page", "left_anti")
        sources = lookup_join(
            pages, newly_fetched, ["page"], "left_semi"
        ).withColumnRenamed("id", "src")
        prob = col("link_count") / col("out_degree")
        links_by_id = (
            lookup_join(self.links.read(), sources, ["src"])
            .select("page", "dst", prob)
            .toDF("src", "id", "prob")
        )
        crawl_links = lookup_join(pages, links_by_id, ["id"]).select(
            "src", "page", "prob"
        )
        retracted_links = (
            compute_transition_probabilities(previous)
            .drop("fetch_id")
            .union(crawl_links)
            .withColumn("prob", -col("prob"))
        )
        return (
            compute_transition_probabilities(current)
            .drop("fetch_id")
            .union(retracted_links)
        )
