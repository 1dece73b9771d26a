"""Where rank can and cannot flow: islands, traps, dead ends and reach. No result is cut off at any depth."""

import itertools
import math
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    shiftrightunsigned,
    stack,
    struct,
    when,
    xxhash64,
)

from tastegraph.functions import label_kernels, parcels
from tastegraph.functions.label_kernels import PropagationDirection
from tastegraph.functions.numbers import coalesce_zero
from tastegraph.operators.graph import MIN_ID_SENTINEL, Graph, is_dead_end
from tastegraph.operators.joins import (
    lookup_join,
    lookup_join_with_counts,
    refine_size_bounds,
)
from tastegraph.operators.link_blocks import (
    compute_block_bounds,
    link_blocks,
    should_use_blocks,
)
from tastegraph.operators.pagerank import get_topic_seed_pages
from tastegraph.operators.propagation import GraphShape, propagation
from tastegraph.sources.scratch import Stored, materialize

# Looking at a result takes a job of its own, so several hops are made between two looks.
HOPS_PER_CHECK = 4
HOPS_PER_POINTER_JUMP = 3

# Trimming a graph goes on while a pass removes at least this share of its links.
MIN_TRIM_FRACTION = 0.2

# Labels that still move after so many looks at the blocks are on long paths, which jumps cross faster.
MOST_BLOCK_CHECKS = 8

ALONG = PropagationDirection(True, False)
AGAINST = PropagationDirection(False, True)
EITHER_WAY = PropagationDirection(True, True)


def _reverse_edges(links: DataFrame) -> DataFrame:
    return links.select("dst", "src").toDF("src", "dst")


def _propagate_min_labels(
    links: DataFrame, labels: DataFrame, shape: GraphShape | None = None
) -> Stored:
    """Give each ``(id, label)`` the lowest label of all ids from which links lead to it.

    A label is the id of a page upstream, so that page's own label can be taken over as well. Because ids are in no
    relation to the links, these jumps cross a long path in a logarithmic number of passes.
    """
    lowest, nothing = F.min("label"), lit(None)
    kept = "id", "label", col("label").alias("before")
    outcome = lowest.alias("label"), (lowest < F.max("before")).alias("changed")

    def spread(state: DataFrame, *further: DataFrame) -> DataFrame:
        passed = flow.send(state.filter("changed")).select("dst", "label", nothing)
        return (
            reduce(DataFrame.union, (passed, *further), state.select(*kept))
            .groupBy("id")
            .agg(*outcome)
        )

    current = labels.withColumn("changed", lit(True))
    jumps = []
    with propagation(links, shape) as flow:
        while True:
            current = spread(current, *jumps)
            for _ in range(HOPS_PER_POINTER_JUMP - 1):
                current = spread(flow.settle(current))
            saved = flow.materialize(current, changes=count_if("changed"))
            if not saved.totals["changes"]:
                return saved.select("id", "label")
            current = saved.frame
            pointers = current.select("id", col("label").alias("via"))
            onward = saved.select(col("id").alias("via"), "label")
            jumps = [
                lookup_join(pointers, onward, ["via"]).select("id", "label", nothing)
            ]


def _propagate_labels_in_blocks(
    links: DataFrame,
    pages: DataFrame,
    shape: GraphShape,
    ways: Mapping[str, PropagationDirection],
    start: Callable,
) -> tuple[Stored, bool]:
    """``(id, <way>...)``: the lowest labels to arrive within a bounded number of steps, and whether they are final."""
    step = partial(label_kernels.step, ways=ways, start=start)
    inbox = None
    with link_blocks(links, pages, shape) as blocks:
        for _ in range(MOST_BLOCK_CHECKS):
            for _ in range(HOPS_PER_CHECK):
                inbox = blocks.step(step, inbox)
            reports = (
                inbox.values().filter(lambda row: row["name"] == "changes").collect()
            )
            if is_final := not any(
                parcels.deserialize_columns(report["data"])["count"][0]
                for report in reports
            ):
                break
        schema = ", ".join(f"{name} bigint" for name in ("id", *ways))
        return blocks.materialize(label_kernels.labels_so_far, inbox, schema), is_final


def _lowest(
    links: DataFrame, labels: DataFrame, shape: GraphShape, **ways: PropagationDirection
) -> Stored:
    """``(id, <way>...)``: for each of the ways, the lowest of the ``(id, label)`` that can get to a page that way."""
    starts = dict.fromkeys(ways, labels)
    if should_use_blocks(links.sparkSession, shape):
        found, is_final = _propagate_labels_in_blocks(
            links, labels, shape, ways, label_kernels.given_labels
        )
        if is_final:
            return found
        starts = {
            name: found.frame.select("id", col(name).alias("label")) for name in ways
        }
    directed = {
        ALONG: links,
        AGAINST: _reverse_edges(links),
        EITHER_WAY: links.union(_reverse_edges(links)),
    }
    first, *others = (
        _propagate_min_labels(
            directed[way], starts[name], shape if way == ALONG else None
        ).renamed("id", name)
        for name, way in ways.items()
    )
    return reduce(
        lambda both, other: materialize(both.frame.join(other.frame, "id")),
        others,
        first,
    )


def find_connected_components(graph: Graph) -> DataFrame:
    """``(page, component_id, component_size)``: the islands of the graph when direction is ignored."""
    links = graph.links.frame.select("src", "dst")
    labels = _lowest(
        links,
        graph.pages.frame.select("id", col("id").alias("label")),
        graph.shape,
        label=EITHER_WAY,
    )
    return graph.name_groups(labels.frame, "component").drop("label")


def _join_endpoint_labels(links: DataFrame, labels: Stored) -> DataFrame:
    """Add ``src_label`` and ``dst_label``, null for a page without one."""
    for end in ("src", "dst"):
        links = lookup_join(links, labels.renamed(end, f"{end}_label"), [end], "left")
    return links


def find_spider_traps(graph: Graph) -> DataFrame:
    """``(page, trap_id, trap_size, entry_links)`` for groups that all reach each other and that no link leaves.

    Every page is first labelled with the lowest id that it can reach. A trap's pages all get the trap's own lowest id.
    They are then told from the pages that merely lead there by being reachable from that id in turn.
    """
    links = graph.links.frame.select("src", "dst")
    # Dead ends outbid every id, which rules out most of a web graph in the first few passes.
    first = graph.pages.frame.select(
        "id", when(is_dead_end(), MIN_ID_SENTINEL).otherwise(col("id")).alias("label")
    )
    ahead = _lowest(links, first, graph.shape, label=AGAINST)
    sealed = ahead.derive(ahead.frame.filter(col("label") != MIN_ID_SENTINEL))

    inside = materialize(
        _join_endpoint_labels(links, sealed)
        .filter(col("src_label") == col("dst_label"))
        .select("src", "dst")
    )
    afresh = sealed.frame.withColumn("label", col("id"))
    behind = _propagate_min_labels(
        inside.frame, afresh, GraphShape(inside.rows, inside.rows)
    )
    circles = materialize(sealed.frame.join(behind.frame, ["id", "label"]))

    crossing = _join_endpoint_labels(links, circles).filter(
        ~col("src_label").eqNullSafe(col("dst_label"))
    )
    ends = crossing.select(
        stack(lit(2), "src_label", lit(True), "dst_label", lit(False)).alias(
            "label", "out"
        )
    )
    borders = ends.groupBy("label").agg(
        bool_or("out").alias("leaks"), count_if(~col("out")).alias("entry_links")
    )
    groups = lookup_join(
        graph.name_groups(circles.frame, "trap"), borders, ["label"], "left"
    )
    return groups.filter(~col("leaks").eqNullSafe(True)).select(
        "page", "trap_id", "trap_size", coalesce_zero("entry_links")
    )


def _propagate_labels_bidirectionally(
    links: DataFrame, labels: DataFrame, shape: GraphShape
) -> Stored:
    """``(id, label)``, where a label is the lowest one ``upstream`` and the lowest one ``downstream``."""
    both = _lowest(links, labels, shape, upstream=ALONG, downstream=AGAINST)
    return both.select("id", struct("upstream", "downstream").alias("label"))


def _trim_acyclic_edges(links: DataFrame) -> Stored:
    """Drop links that lie on no cycle because nothing leads to them or on from them, while that removes many."""
    left = materialize(links)
    while left.rows:
        inner = materialize(
            left.frame.select("src").intersect(left.frame.select("dst"))
        )
        from_inner = lookup_join(left.frame, inner, ["src"], "left_semi")
        before = left.rows
        left = materialize(
            lookup_join(from_inner, inner.renamed("dst"), ["dst"], "left_semi")
        )
        if left.rows > before * (1 - MIN_TRIM_FRACTION):
            break
    return left.select("src", "dst")


def _find_strongly_connected_components(
    links: DataFrame, reach: Stored, widest: int
) -> DataFrame:
    """``(id, label)`` for at least the pages that share a strongly connected group, from ``_lowest_both_ways``.

    A page whose two labels agree is in the group of that label's page. All pages of a group have the same two labels,
    so only links between such pages stay for the next pass. With ids in random order, few passes are needed.
    """
    is_settled = col("label.upstream") == col("label.downstream")
    groups = []
    while True:
        groups.append(
            reach.frame.filter(is_settled).select(
                "id", col("label.upstream").alias("label")
            )
        )
        unsettled = refine_size_bounds(reach.derive(reach.frame.filter(~is_settled)))
        leaving = materialize(
            lookup_join(links, unsettled.renamed("src", "src_label"), ["src"])
        ).frame
        inside = lookup_join(leaving, unsettled.renamed("dst", "dst_label"), ["dst"])
        left = _trim_acyclic_edges(
            inside.filter(col("src_label") == col("dst_label")).select("src", "dst")
        )
        if not left.rows:
            return reduce(DataFrame.union, groups)
        links = left.frame
        ids = links.select(explode(array("src", "dst")).alias("id")).distinct()
        reach = _propagate_labels_bidirectionally(
            links, ids.withColumn("label", col("id")), GraphShape(left.rows, widest)
        )


def classify_bowtie_regions(graph: Graph) -> DataFrame:
    """``(page, group_id, group_size, region)``: where rank circulates, and how each page lies to the largest group.

    A group is all pages that reach each other. The largest, or of equals the one with the lowest page, is the
    ``core``. Other pages lead ``in`` to it, lie on the way ``out`` of it, hang on it as a ``tendril`` if direction is
    ignored, or are on an ``island`` (Broder et al., 2000).

    The search begins at the best connected page. That is nearly always in the core, and the first pass then gives the
    ways in and out as well.
    """
    pages = graph.pages.frame
    links = graph.links.frame.select("src", "dst").filter(col("src") != col("dst"))

    def marked(rows: DataFrame, is_marked: Column) -> DataFrame:
        return rows.select(
            "id", when(is_marked, MIN_ID_SENTINEL).otherwise(col("id")).alias("label")
        )

    busiest = pages.agg(
        max_by("page", struct(least("in_degree", "out_degree"), "page"))
    ).first()[0]
    reach = _propagate_labels_bidirectionally(
        links, marked(pages, col("page") == busiest), graph.shape
    )
    circulating = _find_strongly_connected_components(links, reach, graph.shape.widest)
    labels = pages.join(circulating, "id", "left").select("id", coalesce("label", "id"))
    first = F.min(struct(-col("group_size"), "group_id", "label"))
    named = graph.name_groups(labels.toDF("id", "label"), "group")
    groups = materialize(named, core=first["group_id"], core_label=first["label"])
    if groups.totals["core_label"] != MIN_ID_SENTINEL:
        reach = _propagate_labels_bidirectionally(
            links, marked(pages, col("page") == groups.totals["core"]), graph.shape
        )

    is_fed, feeds = (
        col(f"label.{way}") == MIN_ID_SENTINEL for way in ("upstream", "downstream")
    )
    loose = reach.derive(
        reach.frame.filter(~is_fed & ~feeds).select(col("id").alias("dst"))
    )
    ties = materialize(
        lookup_join(links.union(_reverse_edges(links)), loose, ["dst"], "left_semi")
    ).frame
    ends = ties.select(explode(array("src", "dst")).alias("id")).distinct()
    tied = materialize(lookup_join(reach.frame, ends, ["id"], "left_semi")).frame
    attached = _propagate_min_labels(ties, marked(tied, is_fed | feeds)).frame.toDF(
        "id", "attached_to"
    )
    region = when(is_fed & feeds, "core").when(feeds, "in").when(is_fed, "out")
    region = region.when(col("attached_to") == MIN_ID_SENTINEL, "tendril").otherwise(
        "island"
    )
    regions = (
        pages.join(reach.frame, "id")
        .join(attached, "id", "left")
        .select("page", region.alias("region"))
    )
    return groups.frame.join(regions, "page").select(
        "page", "group_id", "group_size", "region"
    )


def _build_path_columns(dst: Column | None, length: Column | float) -> list[Column]:
    return [lit(dst).cast("bigint").alias("dst"), lit(length).alias("length")]


def _reduce_edges_for_peeling(graph: Graph) -> DataFrame:
    """Links that peel like all of them, but are far fewer where most pages lead to a short cycle.

    Those pages stay whatever else they link to. So their links go, and one that others lead to links to itself instead.
    """
    links = graph.links.frame.select("src", "dst")
    if not should_use_blocks(links.sparkSession, graph.shape):
        return links
    ids = graph.pages.frame.select("id")
    ways = {"label": AGAINST}
    labels, _ = _propagate_labels_in_blocks(
        links, ids, graph.shape, ways, label_kernels.short_cycle_labels
    )
    undecided = labels.frame.filter(col("label") > 0).select("id")
    linking = undecided.join(graph.pages.frame.filter(is_dead_end()), "id", "left_anti")
    left = materialize(
        lookup_join(links, linking.toDF("src"), ["src"], "left_semi")
    ).frame
    staying = (
        left.select(col("dst").alias("id"))
        .distinct()
        .join(undecided, "id", "left_anti")
    )
    return materialize(left.union(staying.select("id", "id"))).frame


def _compute_removal_rounds(graph: Graph) -> Stored:
    """``(id, removed_in)``: for pages that reach no cycle, the number of pages on their longest path.

    The work is done on paths ``(src, dst, length)``, where a null ``dst`` means that the path has ended, and an
    infinite length that it never will. Each pass splices out the pages that have at most one open path, so a chain
    halves every time instead of losing one page.
    """
    links = _reduce_edges_for_peeling(graph)
    on_short_cycle = (
        links.join(_reverse_edges(links), ["src", "dst"], "left_semi")
        .select("src")
        .distinct()
    )
    dead_ends = graph.pages.frame.filter(is_dead_end()).select(
        "id", *_build_path_columns(None, 1.0)
    )
    ended = materialize(
        on_short_cycle.select("src", *_build_path_columns(None, math.inf)).union(
            dead_ends
        )
    ).frame
    paths = links.select("src", *_build_path_columns(col("dst"), 1.0)).union(ended)

    is_known = (col("open") == 0) | col("ended").eqNullSafe(math.inf)
    is_removed = isnull("next") & (col("ended") < math.inf)
    waves = []
    while True:
        summary = paths.groupBy(col("src").alias("id")).agg(
            count("dst").alias("open"),
            F.max(when(isnull("dst"), col("length"))).alias("ended"),
            F.max("dst").alias("next"),
            max_by("length", "dst").alias("onward"),
        )
        still_open = (
            when(~is_known, col(name)).alias(name) for name in ("next", "onward")
        )
        simple = summary.filter(is_known | (col("open") == 1)).select(
            "id", "ended", *still_open
        )
        simple = materialize(simple, removed=count_if(is_removed))
        waves.append(
            simple.frame.filter(is_removed).select(
                "id", col("ended").cast("int").alias("removed_in")
            )
        )
        if not simple.totals["removed"]:
            return materialize(reduce(DataFrame.union, waves).distinct())
        paths = materialize(_contract_paths(paths, simple)).frame


def _contract_paths(paths: DataFrame, simple: Stored) -> DataFrame:
    """Extend the paths that lead to a simple page through it.

    A simple page has the length of its longest ``ended`` path and, unless its fate is known, one open path to ``next``
    of length ``onward``.
    """
    known = simple.frame.filter(isnull("next")).select(
        col("id").alias("src"), *_build_path_columns(None, col("ended"))
    )
    unknown = lookup_join(
        paths, simple.derive(known.select("src")), ["src"], "left_anti"
    )
    met = lookup_join(
        unknown, simple.renamed("dst", "ended", "next", "onward"), ["dst"], "left"
    )
    unchanged = when(isnull("ended") & isnull("next"), col("length"))
    options = array(
        struct(*_build_path_columns(col("dst"), unchanged)),
        struct(*_build_path_columns(None, col("length") + col("ended"))),
        struct(*_build_path_columns(col("next"), col("length") + col("onward"))),
    )
    extended = met.select("src", inline(options)).filter(isnotnull("length"))
    # A known page stays for one more pass if paths have just been extended up to it.
    needed = lookup_join(
        known, simple.select(col("next").alias("src")), ["src"], "left_semi"
    )
    return (
        extended.union(needed)
        .groupBy("src", "dst")
        .agg(F.max("length").alias("length"))
    )


def peel_dead_ends(graph: Graph, by_name: bool = True) -> tuple[DataFrame, DataFrame]:
    """Remove dead ends, then the pages that this turns into dead ends, and so on until none is left.

    Returns ``(page, removed_in, links_left)``, with a null ``removed_in`` for pages that stay, and the remaining links
    ``(src, dst, link_count)``, over which no rank leaks. Their ends are given ``by_name``, or else by id.
    """
    removed = _compute_removal_rounds(graph)
    remaining = lookup_join(
        graph.links.frame, removed.select(col("id").alias("dst")), ["dst"], "left_anti"
    )
    left = remaining.groupBy(col("src").alias("id")).agg(count("*").alias("links_left"))
    pages = graph.pages.frame.join(removed.frame, "id", "left").join(left, "id", "left")
    for end, degree in (("dst", "in_degree"), ("src", "out_degree")) if by_name else ():
        names = graph.pages.select(col("id").alias(end), "page", degree)
        remaining = (
            lookup_join_with_counts(remaining, names, end, col(degree))
            .drop(end)
            .withColumnRenamed("page", end)
        )
    return pages.select(
        "page", "removed_in", coalesce_zero("links_left")
    ), remaining.select("src", "dst", "link_count")


def _expand_frontier(
    reached: DataFrame, links: DataFrame, shape: GraphShape, checks: int
) -> tuple[DataFrame, bool]:
    """Search on from the rows of ``(topic, id, hops, is_new)`` that are new, and tell whether some still are."""
    nearest = F.min("hops").alias("hops"), bool_and("is_new").alias("is_new")

    def hop(known: DataFrame) -> DataFrame:
        arrived = flow.send(known.filter("is_new")).select(
            "topic", "dst", col("hops") + 1, "is_new"
        )
        return (
            known.withColumn("is_new", lit(False))
            .union(arrived)
            .groupBy("topic", "id")
            .agg(*nearest)
        )

    with propagation(links, shape) as flow:
        for _ in range(checks):
            for _ in range(HOPS_PER_CHECK - 1):
                reached = flow.settle(hop(reached))
            reached, found = flow.checkpoint(hop(reached), new=count_if("is_new"))
            if not found["new"]:
                return reached, False
    return reached, True


def compute_link_depth(graph: Graph, topic_pages: DataFrame) -> DataFrame:
    """``(topic, page, hops)``: the fewest links from one of the topic's pages, for all pages that can be reached.

    A search of the web finds most pages in a few hops and then has a long, thin tail. So at doubling intervals the
    pages that all topics have reached are put aside, with the links into them, and the tail runs on what is left.
    """
    starts = get_topic_seed_pages(graph, topic_pages).frame
    topics = starts.select("topic").distinct().count()
    reached = starts.select(
        "topic", "id", lit(0).alias("hops"), lit(True).alias("is_new")
    )
    links = graph.links.select("src", "dst")
    put_aside = []
    for phase in itertools.count(1):
        reached, goes_on = _expand_frontier(
            reached,
            links.frame,
            GraphShape(links.rows, graph.shape.widest),
            checks=2**phase,
        )
        if not goes_on:
            break
        done = materialize(
            reached.filter(~col("is_new"))
            .groupBy("id")
            .count()
            .filter(col("count") == topics)
        )
        put_aside.append(
            lookup_join(reached, done, ["id"], "left_semi").select(*reached.columns)
        )
        reached = lookup_join(reached, done, ["id"], "left_anti").select(
            *reached.columns
        )
        links = materialize(
            lookup_join(links.frame, done.renamed("dst", "count"), ["dst"], "left_anti")
        )
    depths = reduce(DataFrame.union, put_aside, reached)
    return lookup_join(depths, graph.pages.select("id", "page"), ["id"]).select(
        "topic", "page", "hops"
    )


def estimate_page_supporters(
    graph: Graph, hops: int = 3, precision: int = 10
) -> DataFrame:
    """``(page, direct_supporters, supporters)``: who links to a page, and about how many reach it within ``hops``.

    Each page holds a HyperLogLog sketch of its supporters, itself included, and merges those of the pages linking to
    it (Boldi, Rosa and Vigna, 2011). The standard error is ``1.04 / sqrt(2 ** precision)``, about 3% by default.
    """
    pages = graph.pages.frame
    others = graph.links.frame.select("src", "dst").filter(col("src") != col("dst"))
    links = others.union(pages.select("id", "id"))
    arrival = col("dst").alias("id")
    bounds = (
        compute_block_bounds(others, pages, graph.shape)
        if should_use_blocks(links.sparkSession, graph.shape)
        else None
    )
    tokens = pages.select("id", shiftrightunsigned(xxhash64("page"), 1).alias("token"))
    with propagation(
        links,
        GraphShape(graph.shape.links + graph.pages.rows, graph.shape.widest + 1),
        bounds,
    ) as flow:
        arrived, merged = flow.send(tokens), hll_sketch_agg("token", precision)
        for _ in range(hops - 1):
            sketches = flow.settle(arrived.groupBy(arrival).agg(merged.alias("sketch")))
            arrived, merged = flow.send(sketches), hll_union_agg("sketch")
        estimate = (
            greatest(hll_sketch_estimate(merged), count("*"))
            .cast("double")
            .alias("supporters")
        )
        direct = (count("*") - 1).alias("direct_supporters")
        counts = flow.materialize(arrived.groupBy(arrival).agg(direct, estimate))
    return pages.join(counts.frame, "id").select(
        "page", "direct_supporters", "supporters"
    )
