"""Item similarity on the link graph, treating each source as a user and the pages it links to as that user's movies.

A site map with n links generates n^2 page pairs, nearly all too weakly related to matter. Pairs are therefore not
enumerated for high-degree sources (*hubs*). Of the pages that share just one hub with a page, only those with the
fewest sources can reach its top k. Pages that share several are found by a top-k similarity join (Xiao, Wang, Lin and
Shang, 2009): each page probes its hubs in ascending degree order and prunes candidates whose upper bound is below its
current k-th similarity, a threshold that rises as the search proceeds.
Pairs from non-hub sources are counted within tasks, and only top-k candidates are emitted as rows.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tastegraph.functions import parcels
from tastegraph.functions.numbers import (
    ORDER_DIGITS,
    desc_by_rounded_score,
    hash_bucket,
    coalesce_zero,
)
from tastegraph.functions.related_kernels import (
    CANDIDATES_SCHEMA,
    COUNT_COLUMNS,
    contenders,
    route_links_to_blocks,
)
from tastegraph.operators.cooccurrence import (
    PAIR_KEY,
    alias_pair_side,
    item_pairs,
    mirror,
    nearest_neighbours,
)
from tastegraph.operators.graph import Graph
from tastegraph.operators.groups import running_totals, top_k
from tastegraph.operators.joins import lookup_join, lookup_join_with_counts, tiled_join
from tastegraph.session import task_count, task_rows
from tastegraph.sources.scratch import Stored, materialize

HUB_DEGREE = 128

# Number of 64-bit words in a page's hub bitmask. A bit set for only one of two pages implies a hub they do not share.
BITMASK_WORDS = 4

# Before a large search, top-k lists are seeded from each page's first SEED_HUBS hubs.
# Each pass extends the range of probed hubs by PASS_GROWTH_FACTOR.
SEED_HUBS = 2
PASS_GROWTH_FACTOR = 8

PAIR_COUNT_COLUMNS = (*PAIR_KEY, "shared_sources", "sources_product")


def related_pages(
    links: DataFrame, k: int = 5, hub_degree: int = HUB_DEGREE
) -> DataFrame:
    """Return each page's ``k`` nearest neighbours by cosine similarity, ``shared_sources / sqrt(sources_a * sources_b)``.

    A source with more than ``hub_degree`` links is a hub. This only affects performance; the result is always exact.
    """
    graph = Graph.of(links.select("src", "dst"))
    links = graph.links.frame.select("src", "dst")
    page_names = graph.pages.frame.select("id", "page")
    hub_candidates = (
        graph.pages.frame.filter(col("out_degree") > hub_degree)
        .select("id", "page")
        .toDF("src", "user_id")
    )
    degrees = (
        lookup_join(links, hub_candidates, ["src"])
        .groupBy("src", "user_id")
        .agg(count("*").alias("width"))
    )
    bit_index = (monotonically_increasing_id() + 37 * spark_partition_id()) % (
        64 * BITMASK_WORDS
    )
    hubs = degrees.filter(col("width") > hub_degree).withColumn(
        "mark", bit_index.cast("int")
    )
    annotated_links = lookup_join(links, hubs, ["src"], "left")

    # Assign ids in page name order so that they can replace the names as tie-breakers.
    counts = annotated_links.groupBy("dst").agg(
        count("*").alias("sources"), count("width").alias("hubs")
    )
    by_name = counts.join(page_names.toDF("dst", "page"), "dst").orderBy("page")
    numbered = by_name.withColumn("movie_id", monotonically_increasing_id())
    pages = materialize(
        numbered, sources=F.max("sources"), hubs=F.max("hubs"), members=F.sum("hubs")
    )
    page_stats = pages.select("dst", "sources", "hubs", "movie_id")
    cells = materialize(
        lookup_join_with_counts(
            annotated_links, page_stats, "dst", col("sources")
        ).drop("dst")
    )

    max_sources = pages.totals["sources"] or 1
    dense_threshold = task_rows(links.sparkSession) / max(hub_degree, 1)
    estimated_pairs = (
        graph.pages.frame.agg(
            F.sum(F.pow(least("out_degree", lit(hub_degree)), 2))
        ).first()[0]
        or 0
    )
    candidates = _non_hub_candidates(cells, estimated_pairs, dense_threshold, k)
    is_final = (col("hubs_a") == 0) & (col("sources_a") <= dense_threshold)
    partial_counts = candidates.filter(~is_final).select(*COUNT_COLUMNS)
    if max_sources > dense_threshold:
        partial_counts = partial_counts.union(
            _dense_page_pair_counts(cells, dense_threshold)
        )

    hub_join = _HubJoin(
        cells.derive(cells.frame.drop("src")),
        k,
        max_sources,
        _num_member_partitions(pages),
    )
    pair_counts = _count_shared_hubs(
        _distinct_pairs(partial_counts).frame, hub_join.members
    )
    neighbours = hub_join.merged(
        hub_join.closest(pair_counts), hub_join.through_one_hub()
    )
    if hub_join.members.totals["overlapping"] ** 2 > task_rows(links.sparkSession):
        neighbours = hub_join.contested(neighbours, hub_join.seeds(neighbours))
    for hub_range in _hub_ranges_per_pass(pages.totals["hubs"] or 0):
        neighbours = hub_join.contested(
            neighbours, hub_join.challengers(neighbours, hub_range)
        )
    final_neighbours = candidates.filter(is_final).select(
        *PAIR_KEY, "position", "ordinary", col("ordinary") / sqrt(_sources_product())
    )
    neighbours = neighbours.select(
        *PAIR_KEY, "position", "shared_sources", "similarity"
    ).union(final_neighbours)
    name_lookup = pages.select("movie_id", "page")
    neighbours = lookup_join(
        neighbours, name_lookup.renamed("movie_b", "related_page"), ["movie_b"]
    )
    neighbours = lookup_join_with_counts(
        neighbours.drop("movie_b"),
        name_lookup.renamed("movie_a", "page"),
        "movie_a",
        lit(k),
    )
    return neighbours.select(
        "page", "position", "related_page", "shared_sources", "similarity"
    )


def _num_member_partitions(pages: Stored) -> int:
    """Return the number of range partitions for sorting hub links: 1, unless a skewed page exceeds one task's share."""
    num_members = pages.totals["members"] or 0
    max_hubs = pages.totals["hubs"] or 0
    num_tasks = task_count(pages.frame.sparkSession, num_members)
    return num_tasks if max_hubs > num_members / num_tasks else 1


def _hub_ranges_per_pass(max_hubs: int) -> Iterator[range]:
    """Yield the hub indices each page probes per pass, in ascending degree order. The largest hub is never needed."""
    hub_range = range(PASS_GROWTH_FACTOR)
    while hub_range.start < max_hubs - 1:
        yield hub_range
        hub_range = range(hub_range.stop, hub_range.stop * PASS_GROWTH_FACTOR)


def _sources_product() -> Column:
    return (col("sources_a").cast("double") * col("sources_b")).alias("sources_product")


def _quantize_similarity(similarity: Column) -> Column:
    return rint(similarity * 10.0**ORDER_DIGITS)


def _distinct_pairs(terms: DataFrame) -> Stored:
    """Sum the non-hub source count (``ordinary``) per pair and identify the pages with ``fewer`` and ``more`` hubs."""
    side_structs = [
        struct(col(f"hubs_{side}").alias("hubs"), col(f"movie_{side}").alias("movie"))
        for side in "ab"
    ]
    derived_cols = (
        least(*side_structs).alias("fewer"),
        greatest(*side_structs)["movie"].alias("more"),
        _sources_product(),
    )
    count_exprs = [
        F.max(name).alias(name)
        for name in ("hubs_a", "hubs_b", "sources_a", "sources_b")
    ]
    pairs = terms.groupBy(*PAIR_KEY).agg(
        F.sum("ordinary").alias("ordinary"), *count_exprs
    )
    return materialize(pairs.select(*PAIR_KEY, "ordinary", *derived_cols))


def _count_shared_hubs(pairs: DataFrame, members: Stored) -> DataFrame:
    """Return ``PAIR_COUNT_COLUMNS`` for each pair, looking up shared hubs from the page that has fewer hubs."""
    probes = pairs.filter(col("fewer.hubs") > 0).select(
        *PAIR_KEY, col("fewer.movie").alias("movie_id"), "more"
    )
    probe_hubs = tiled_join(
        probes, members.frame.select("user_id", "movie_id"), ["movie_id"]
    )
    hub_lookup = members.select("user_id", col("movie_id").alias("more"))
    shared_hubs = lookup_join(probe_hubs, hub_lookup, ["user_id", "more"], "left_semi")
    pair_counts = pairs.join(
        shared_hubs.groupBy(*PAIR_KEY).count(), list(PAIR_KEY), "left"
    )
    return pair_counts.select(
        *PAIR_KEY,
        (col("ordinary") + coalesce_zero("count")).alias("shared_sources"),
        "sources_product",
    )


def _non_hub_links(cells: Stored) -> DataFrame:
    return cells.frame.filter(isnull("width")).select(
        "src", "movie_id", "sources", "hubs"
    )


def _non_hub_candidates(
    cells: Stored, terms: float, crowded: float, k: int
) -> DataFrame:
    """Return top-k candidate pairs that share a non-hub source, unless both pages have over ``crowded`` sources."""
    spark = cells.frame.sparkSession
    num_partitions = task_count(spark, 2 * cells.rows)
    num_blocks = task_count(spark, terms)
    partitioned_links = (
        _non_hub_links(cells)
        .withColumn("sender", hash_bucket(num_partitions, "src"))
        .repartitionById(num_partitions, "sender")
    )
    routed_links = partitioned_links.groupBy("sender").applyInArrow(
        lambda group: route_links_to_blocks(group, num_blocks, crowded), parcels.SCHEMA
    )
    by_block = routed_links.repartitionById(num_blocks, "block").groupBy("block")
    candidates = by_block.applyInArrow(
        lambda group: contenders(group, num_blocks, crowded, k, ORDER_DIGITS),
        CANDIDATES_SCHEMA,
    )
    return materialize(candidates).frame


def _dense_page_pair_counts(cells: Stored, crowded: float) -> DataFrame:
    """Return ``COUNT_COLUMNS`` for pairs of pages that both have over ``crowded`` sources.

    Each shared non-hub source produces one row in each direction, with a count of 1.
    """
    links = (
        _non_hub_links(cells)
        .filter(col("sources") > crowded)
        .withColumnRenamed("src", "user_id")
    )
    partial_counts = (
        item_pairs(cells.derive(links), diagonal=False)
        .withColumn("ordinary", lit(1))
        .select(*COUNT_COLUMNS)
    )
    return mirror(partial_counts, {"sources_a": "sources_b", "hubs_a": "hubs_b"})


class _HubJoin:
    """Top-k similarity join over hub ``members``. Only those in ``front`` can enter a top-k list through a given hub.

    A member's ``rest`` counts the current hub and the page's larger hubs. It bounds the overlap with any page first
    matched in this hub. Members of the same larger hubs have equal overlap with such a page, so all but the ``k + 1``
    with the fewest sources are pruned. A running hash identifies each page's larger hubs, to avoid storing a list.
    """

    def __init__(self, cells: Stored, k: int, max_sources: int, num_partitions: int):
        hub_bit = call_function("shiftleft", lit(1).cast("bigint"), col("mark"))
        word_masks = (
            when(floor(col("mark") / 64) == word, hub_bit).otherwise(0)
            for word in range(BITMASK_WORDS)
        )
        # Above this count, one more source may not change the rounded similarity, so prune only among equal counts.
        precision_limit = (10**ORDER_DIGITS / 4 / max_sources**0.5) ** (2 / 3)
        pruning_group = when(col("sources") > precision_limit, col("sources"))
        running_aggs = {
            "rest": (F.sum, lit(1)),
            "wider_hubs": (bit_xor, xxhash64("user_id")),
            **{f"marks{word}": (bit_or, mask) for word, mask in enumerate(word_masks)},
        }
        members = cells.frame.filter(isnotnull("width")).withColumn(
            "league", pruning_group
        )
        members = running_totals(
            members,
            ["movie_id"],
            [desc("width"), "user_id"],
            running_aggs,
            num_partitions,
        )
        self.k = k
        self.members = materialize(members, overlapping=count_if(col("rest") > 1))
        self.front = materialize(self._fewest_sources(self.members.frame, "wider_hubs"))

    def _fewest_sources(self, members: DataFrame, *extra_keys: str) -> DataFrame:
        return top_k(
            members,
            ["user_id", "league", *extra_keys],
            ["sources", "movie_id"],
            self.k + 1,
        ).drop("position")

    def closest(self, pair_counts: DataFrame) -> DataFrame:
        """Return each page's top-k neighbours from distinct pairs with ``PAIR_COUNT_COLUMNS``."""
        similarity = col("shared_sources") / sqrt(col("sources_product"))
        return nearest_neighbours(
            pair_counts.withColumn("similarity", similarity),
            desc_by_rounded_score("similarity"),
            self.k,
        )

    def merged(self, neighbours: DataFrame, pair_counts: DataFrame) -> DataFrame:
        """Merge ``pair_counts`` into the top-k lists. If a pair has two counts, the higher one is correct."""
        by_pair = (
            neighbours.select(*PAIR_COUNT_COLUMNS)
            .union(pair_counts.select(*PAIR_COUNT_COLUMNS))
            .groupBy(*PAIR_KEY, "sources_product")
        )
        return materialize(
            self.closest(by_pair.agg(F.max("shared_sources").alias("shared_sources")))
        ).frame

    def contested(self, neighbours: DataFrame, candidates: DataFrame) -> DataFrame:
        """Count the shared hubs of the candidate pairs and merge them into the top-k lists."""
        pairs = _distinct_pairs(candidates)
        return (
            self.merged(neighbours, _count_shared_hubs(pairs.frame, self.members))
            if pairs.rows
            else neighbours
        )

    def through_one_hub(self) -> DataFrame:
        """Return ``PAIR_COUNT_COLUMNS`` for pairs that can reach the top k with one hub as their only shared source.

        The reported count of 1 is a lower bound.
        """
        top_members = materialize(self._fewest_sources(self.front.frame)).frame
        pairs = tiled_join(
            alias_pair_side(self.members.frame, "a"),
            alias_pair_side(top_members, "b"),
            ["user_id"],
        )
        shared_sources = lit(1).cast("bigint").alias("shared_sources")
        return pairs.filter(col("movie_a") != col("movie_b")).select(
            *PAIR_KEY, shared_sources, _sources_product()
        )

    def meetings(
        self, neighbours: DataFrame, hub_range: range, targets: DataFrame
    ) -> DataFrame:
        """Join each page, in its hubs in ``hub_range``, to the targets whose bucket can reach its k-th similarity.

        A bucket groups targets with similar counts of sources and larger hubs. Only pairs sharing several hubs matter.
        """
        kth_neighbours = neighbours.filter(col("position") == self.k)
        thresholds = kth_neighbours.select(
            "movie_a",
            _quantize_similarity(col("similarity")).alias("bar"),
            col("movie_b").alias("holder"),
        )
        should_probe = (col("rest") > 1) & (col("hubs") - col("rest")).between(
            hub_range.start, hub_range.stop - 1
        )
        probe_members = (
            alias_pair_side(self.members.frame.filter(should_probe), "a")
            .join(thresholds, "movie_a", "left")
            .fillna(-1, ["bar"])
        )

        bucket_id = floor(2 * log2("rest")) * 256 + floor(4 * log2("sources"))
        targets = targets.filter(col("rest") > 1).withColumn("kind", bucket_id)
        bucket_stats = targets.groupBy("user_id", "kind").agg(
            F.max("rest").alias("rest"), F.min("sources").alias("sources")
        )
        buckets_by_hub = bucket_stats.groupBy("user_id").agg(
            collect_list(struct("kind", "rest", "sources")).alias("kinds")
        )

        def can_reach_threshold(bucket: Column) -> Column:
            max_overlap = least("rest_a", bucket.rest)
            product = col("sources_a").cast("double") * greatest(
                bucket.sources, max_overlap
            )
            return _quantize_similarity(max_overlap / sqrt(product)) >= col("bar")

        probe_buckets = lookup_join(
            probe_members, buckets_by_hub, ["user_id"]
        ).withColumn("kinds", F.filter("kinds", can_reach_threshold)["kind"])
        probes = (
            materialize(probe_buckets)
            .frame.withColumn("kind_b", explode("kinds"))
            .drop("kinds")
        )
        return tiled_join(probes, alias_pair_side(targets, "b"), ["user_id", "kind_b"])

    def challengers(
        self, neighbours: DataFrame, hub_range: range, targets: DataFrame | None = None
    ) -> DataFrame:
        """Return pairs from ``meetings`` whose upper ``bound`` reaches the top k. The rest are pruned in the join."""
        mask_pairs = [
            (col(f"marks{word}_a"), col(f"marks{word}_b"))
            for word in range(BITMASK_WORDS)
        ]
        only_a = sum(bit_count(a.bitwiseAND(bitwise_not(b))) for a, b in mask_pairs)
        only_b = sum(bit_count(b.bitwiseAND(bitwise_not(a))) for a, b in mask_pairs)
        max_overlap = least(col("rest_a") - only_a, col("rest_b") - only_b)
        pairs = self.meetings(
            neighbours, hub_range, self.front.frame if targets is None else targets
        )
        pairs = pairs.filter((max_overlap > 1) & (col("movie_a") != col("movie_b")))
        pairs = pairs.withColumns(
            {
                "bound": _quantize_similarity(max_overlap / sqrt(_sources_product())),
                "ordinary": lit(0),
            }
        )
        wins_tie = (col("bound") == col("bar")) & (col("movie_b") <= col("holder"))
        return pairs.filter((col("bound") > col("bar")) | wins_tie)

    def seeds(self, neighbours: DataFrame) -> DataFrame:
        """Return a few likely neighbours per page from a bounded join, to raise its threshold before the full search."""
        priority_order = desc(col("rest") / sqrt("sources"))
        targets = materialize(
            top_k(
                self.front.frame, ["user_id"], [priority_order, "movie_id"], HUB_DEGREE
            )
        ).frame
        candidates = self.challengers(neighbours, range(SEED_HUBS), targets)
        return top_k(
            candidates, ["movie_a"], [desc("bound"), "movie_b"], SEED_HUBS * self.k
        )
