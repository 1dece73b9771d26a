"""Link graph construction from crawl records, and degree-based metrics."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    stack,
    when,
    xxhash64,
)

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.functions.text import site_of
from tastegraph.operators.joins import fits_broadcast, lookup_join
from tastegraph.operators.propagation import GraphShape
from tastegraph.session import task_count, task_rows
from tastegraph.sources.scratch import Stored, materialize

# Sentinel ids reserved for graph algorithms; never assigned to a page.
RESERVED_ID = -1
MIN_ID_SENTINEL = -(2**63)

ID_BITS = 63

# Size of a link row: two ids and a count, 8 bytes each.
LINK_BYTES = 24

# Row count multiplier for sizing tasks that sort links, which keeps the sort from spilling.
SORTING_COST = 2


def filter_valid_links(df: DataFrame) -> DataFrame:
    """Drop rows with a null or empty ``src`` or ``dst``. Duplicates and self-links are kept."""
    return df.filter((col("src") != "") & (col("dst") != ""))


def counted(links: DataFrame) -> DataFrame:
    """Select ``(src, dst, link_count)``, defaulting ``link_count`` to 1 if the column is missing."""
    count = col("link_count") if "link_count" in links.columns else lit(1)
    return links.select("src", "dst", count.cast("bigint").alias("link_count"))


def count_links(links: DataFrame) -> DataFrame:
    """Return one row per distinct link, with its total ``link_count``."""
    return (
        counted(links)
        .groupBy("src", "dst")
        .agg(F.sum("link_count").alias("link_count"))
    )


def with_pages(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add possibly isolated pages as self-links with a ``link_count`` of 0."""
    return counted(links).union(pages.select("page", "page", lit(0)))


def site_links(links: DataFrame) -> DataFrame:
    """Map page links to site links. Intra-site links get a count of 0, so they only register the site as a node."""
    sites = counted(links).withColumns({"src": site_of("src"), "dst": site_of("dst")})
    return sites.withColumn(
        "link_count", when(col("src") != col("dst"), col("link_count")).otherwise(0)
    )


def explode_link_endpoints(links: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode each ``(src, dst, link_count)`` into one row per endpoint ``page``, with its degree contributions."""
    count = col("link_count")
    zero = lit(0).cast("bigint")
    self_link_count = when(col("src") == col("dst"), count).otherwise(zero)
    endpoints = stack(
        lit(2), "src", count, zero, self_link_count, "dst", zero, count, zero
    )
    return links.select(
        endpoints.alias("page", "out_degree", "in_degree", "self_links"),
        *passthrough_columns,
    )


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return ``(page, out_degree, in_degree, self_links)`` for every page that appears in a link."""
    sums = (
        F.sum(name).alias(name) for name in ("out_degree", "in_degree", "self_links")
    )
    return explode_link_endpoints(counted(links)).groupBy("page").agg(*sums)


def is_dead_end() -> Column:
    """Return a predicate on ``compute_degrees`` rows matching pages with no out-links."""
    return col("out_degree") == 0


def is_self_trap() -> Column:
    """Return a predicate on ``compute_degrees`` rows matching pages that have out-links, but only to themselves."""
    return ~is_dead_end() & (col("out_degree") == col("self_links"))


def graph_hazards(links: DataFrame) -> DataFrame:
    """Return page degrees, flagging pages that leak rank (``is_dead_end``) or accumulate it (``is_self_trap``)."""
    flags = {"is_dead_end": is_dead_end(), "is_self_trap": is_self_trap()}
    return compute_degrees(links).withColumns(flags).drop("self_links")


def transition_matrix(links: DataFrame) -> DataFrame:
    """Return the random surfer's transition probabilities as ``(src, dst, link_count, out_degree, prob)``."""
    link_counts = materialize(count_links(links))
    out_degrees = link_counts.derive(
        link_counts.frame.groupBy("src").agg(F.sum("link_count").alias("out_degree"))
    )
    return lookup_join(link_counts.frame, out_degrees, ["src"]).withColumn(
        "prob", col("link_count") / col("out_degree")
    )


def _hash_page_id(name: str, id_bits: int = ID_BITS) -> Column:
    page_bits = id_bits - id_bits // 3
    site_hash = pmod(
        xxhash64(site_of(col(name).cast("string"))), lit(2 ** (id_bits - page_bits))
    )
    return shiftleft(site_hash, page_bits) + shiftrightunsigned(
        xxhash64(name), 64 - page_bits
    )


def _map_links_to_ids(
    links: DataFrame, id_overrides: Stored | None, id_bits: int = ID_BITS
) -> DataFrame:
    """Replace page names with hashed ids, except for pages listed in the ``(page, id)`` table ``id_overrides``."""
    ids = {endpoint: _hash_page_id(endpoint, id_bits) for endpoint in ("src", "dst")}
    if id_overrides and id_overrides.rows:
        for endpoint in ids:
            links = lookup_join(
                links,
                id_overrides.renamed(endpoint, f"{endpoint}_id"),
                [endpoint],
                "left",
            )
            ids[endpoint] = coalesce(f"{endpoint}_id", ids[endpoint])
    return links.withColumns(ids)


def _materialize_pages_with_stats(pages: DataFrame) -> Stored:
    return materialize(
        pages.select("id", "page", "out_degree", "in_degree"),
        clashes=count_if(col("id") < 0),
        dead_ends=count_if(is_dead_end()),
        widest=F.max("out_degree"),
    )


def _materialize_distinct_links(
    links: DataFrame, pages: Stored, observation: Observation
) -> Stored:
    """Aggregate duplicate links between page ids and materialize the result, sorted by id for large graphs.

    Hashed ids compress only where they repeat, as they do when a site's links are clustered. If a page has more links
    than fit in a task, they may all be duplicates, so links are aggregated before the shuffle and left unsorted.

    The partition count is derived from the ``rows`` metric of ``observation``. Sorting a range partition makes
    duplicates adjacent, so they are counted in a streaming pass; hash aggregation would use several times the memory.
    """
    spark = links.sparkSession
    if task_count(spark, pages.rows) == 1 or (pages.totals["widest"] or 0) > task_rows(
        spark
    ):
        return materialize(count_links(links))
    partitioned = counted(links).repartitionByRange(
        task_count(spark, SORTING_COST * observation.get["rows"]), "src", "dst"
    )
    link_window = Window.partitionBy("src", "dst").orderBy("dst")
    total = F.sum("link_count").over(
        link_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    summed = partitioned.withColumns(
        {"link_count": total, "copy": row_number().over(link_window)}
    )
    return materialize(
        summed.filter(col("copy") == 1).drop("copy").sortWithinPartitions("src", "dst")
    )


@dataclass(frozen=True)
class Graph:
    """A link graph with integer page ids, so that iterative algorithms shuffle 8-byte ids instead of page names.

    ``pages`` has ``id``, ``page``, ``out_degree`` and ``in_degree``. ``links`` has one row per distinct link, with
    ``src`` and ``dst`` as ids and a positive ``link_count``.
    """

    pages: Stored
    links: Stored

    @classmethod
    def of(cls, links: DataFrame, id_bits: int = ID_BITS) -> "Graph":
        """Build a graph from ``(src, dst)`` rows with an optional ``link_count``.

        A page's id is a hash of its name, so links are mapped to ids without a join. Pages with a hash collision, which
        is rare, get unique negative ids. The top third of the bits hash only the site, which keeps a site's pages, and
        therefore most links, within a narrow id range.
        """
        links = counted(links)
        observation = Observation()
        id_overrides = None
        hashed = compute_degrees(
            links.observe(observation, F.count("*").alias("rows"))
        ).withColumn("id", _hash_page_id("page", id_bits))
        pages = _materialize_pages_with_stats(hashed.sortWithinPartitions("id"))
        if pages.frame.select("id").distinct().count() < pages.rows:
            has_collision = F.count("*").over(Window.partitionBy("id")) > 1
            page_id = when(
                has_collision, RESERVED_ID - 1 - monotonically_increasing_id()
            ).otherwise(col("id"))
            pages = _materialize_pages_with_stats(pages.frame.withColumn("id", page_id))
            id_overrides = materialize(
                pages.frame.filter(col("id") < 0).select("page", "id")
            )
        id_links = _map_links_to_ids(
            links.filter(col("link_count") > 0), id_overrides, id_bits
        )
        return cls(pages, _materialize_distinct_links(id_links, pages, observation))

    @classmethod
    def patched(
        cls,
        pages: DataFrame,
        links: DataFrame,
        sources: DataFrame,
        new_links: DataFrame,
    ) -> "Graph":
        """Incrementally update a graph's pages and links, replacing all out-links of ``sources`` with ``new_links``.

        Existing pages keep their ids, new pages get negative ids, and pages left without links are dropped. Only the
        changes are mapped to ids and aggregated. If they can be broadcast, other links are neither shuffled nor copied.
        Each page name is looked up once, and ``new_links`` is joined only to pages whose id differs from their hash.
        """
        new_links = counted(new_links).dropna(subset=["src", "dst"])
        endpoints = explode_link_endpoints(new_links).select(
            "page", lit(False).alias("is_source")
        )
        page_names = endpoints.union(sources.select("page", lit(True)))
        page_names = page_names.groupBy("page").agg(
            bool_or("is_source").alias("is_source")
        )
        min_id = min(pages.agg(F.min("id")).first()[0] or 0, RESERVED_ID)
        page_id = coalesce("id", min_id - 1 - monotonically_increasing_id())
        with_ids = page_names.join(pages.select("page", "id"), "page", "left")
        needs_override = ~col("id").eqNullSafe(_hash_page_id("page"))
        affected = materialize(
            with_ids.filter(col("is_source") | needs_override).withColumn("id", page_id)
        ).frame
        new_pages = affected.filter(col("id") < min_id).select("page", "id")
        added = materialize(
            count_links(
                _map_links_to_ids(
                    new_links,
                    materialize(affected.filter(needs_override).select("page", "id")),
                )
            )
        )

        source_ids = materialize(
            affected.filter("is_source").select(col("id").alias("src"))
        )
        removed = lookup_join(links, source_ids, ["src"], "left_semi").withColumn(
            "link_count", -col("link_count")
        )
        deltas = (
            compute_degrees(added.frame.unionByName(removed))
            .drop("self_links")
            .toDF("id", "out_change", "in_change")
        )
        updated_pages = pages.unionByName(new_pages, allowMissingColumns=True).join(
            deltas, "id", "left"
        )
        updated_pages = updated_pages.withColumns(
            {
                f"{direction}_degree": coalesce_zero(f"{direction}_degree")
                + coalesce_zero(f"{direction}_change")
                for direction in ("out", "in")
            }
        )
        linked_pages = updated_pages.filter(col("out_degree") + col("in_degree") > 0)
        updated_links = lookup_join(
            links, source_ids, ["src"], "left_anti"
        ).unionByName(added.frame)
        if not fits_broadcast(source_ids):
            return cls(
                _materialize_pages_with_stats(linked_pages), materialize(updated_links)
            )
        max_rows = links.count() + added.rows
        return cls(
            _materialize_pages_with_stats(linked_pages),
            Stored(updated_links, max_rows, max_rows * LINK_BYTES, is_derived=True),
        )

    def with_only(self, links: DataFrame) -> "Graph":
        """Return the subgraph induced by a subset of this graph's links, preserving page ids."""
        subgraph_links = materialize(links)
        degrees = compute_degrees(subgraph_links.frame).withColumnRenamed("page", "id")
        return Graph(
            _materialize_pages_with_stats(
                degrees.join(self.pages.frame.select("id", "page"), "id")
            ),
            subgraph_links,
        )

    def without_names(self) -> "Graph":
        """Return the graph with the ``page`` column pruned, for computations that only need ids."""
        return Graph(self.pages.select("id", "out_degree", "in_degree"), self.links)

    @property
    def shape(self) -> GraphShape:
        """Upper bounds on the link count and per-page fan-out, used by ``propagation``."""
        return GraphShape(
            self.links.rows, min(self.pages.totals["widest"] or 0, self.pages.rows)
        )

    @property
    def even_share(self) -> float:
        """Uniform probability per page: 1 divided by the page count."""
        return 1 / max(self.pages.rows, 1)

    def transitions(self) -> DataFrame:
        """Return the transition probabilities between page ids as ``(src, dst, prob)``."""
        with_degrees = lookup_join(
            self.links.frame,
            self.pages.select(col("id").alias("src"), "out_degree"),
            ["src"],
        )
        return with_degrees.select(
            "src", "dst", (col("link_count") / col("out_degree")).alias("prob")
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace ``page`` with ``id``, dropping rows for unknown pages."""
        return lookup_join(df, self.pages.select("page", "id"), ["page"]).drop("page")

    def name_groups(self, labels: DataFrame, prefix: str) -> DataFrame:
        """Map ``(id, label)`` to ``page``, ``label``, ``<prefix>_id`` (the group's minimum page) and ``<prefix>_size``."""
        members = self.pages.frame.join(labels, "id").select("page", "label")
        groups = members.groupBy("label").agg(
            F.min("page").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
        )
        return lookup_join(members, groups, ["label"])
