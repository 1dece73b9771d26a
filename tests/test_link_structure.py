"""Test graph structure operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest

from tastegraph.operators import structure
from tastegraph.operators.graph import Graph
from tastegraph.operators.related import _HubJoin, related_pages
from tastegraph.session import TASK_ROWS_KEY, settings
from tastegraph.sources.tables import create_small_dataframe
from tests.samples import LINKS_SCHEMA, make_skewed_links
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    traffic,
    collect_sorted_rows,
)


def make_chain_links(name: str, length: int) -> list[tuple[str, str]]:
    return [(f"{name}{i:03d}", f"{name}{i + 1:03d}") for i in range(length)]


def make_mixed_topology_links() -> set[tuple[str, str]]:
    """Generate random links plus a long chain, cycles with and without an exit, and a comb graph of dead ends."""
    rng = random.Random(4)
    links = {(f"p{rng.randrange(150)}", f"p{rng.randrange(150)}") for _ in range(170)}
    links |= {
        (f"q{i}", f"q{rng.randrange(60)}")
        for i in range(60)
        for _ in range(rng.choice((1, 1, 1, 2)))
    }
    links |= {
        *make_chain_links("c", 40),
        *make_chain_links("r", 20),
        ("r020", "r000"),
        ("p1", "r005"),
        ("p2", "r005"),
        ("alone", "alone"),
    }
    links |= {
        *make_chain_links("l", 4),
        ("l004", "l000"),
        ("l002", "r000"),
        *make_chain_links("t", 9),
        ("t009", "t009"),
    }
    return links | {
        *make_chain_links("k", 12),
        *((f"k{i:03d}", f"c{3 * i:03d}") for i in range(12)),
    }


LINKS = make_mixed_topology_links()
PAGES = sorted({page for link in LINKS for page in link})


def reference_hop_counts(
    seed_pages: set[str], links: set[tuple[str, str]]
) -> dict[str, int]:
    hops, frontier, distance = {}, seed_pages, 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        frontier, distance = {
            dst for src, dst in links if src in frontier
        } - hops.keys(), distance + 1
    return hops


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of(
        create_small_dataframe(spark, [*LINKS, *make_chain_links("c", 3)], LINKS_SCHEMA)
    )


def test_find_connected_components(graph):
    undirected_links = LINKS | {(dst, src) for src, dst in LINKS}
    components = {
        page: reference_hop_counts({page}, undirected_links) for page in PAGES
    }
    assert collect_sorted_rows(structure.find_connected_components(graph)) == [
        (page, min(members), len(members)) for page, members in components.items()
    ]


def test_find_spider_traps(graph):
    reachable_from = {page: set(reference_hop_counts({page}, LINKS)) for page in PAGES}
    expected = [
        (
            page,
            min(reachable),
            len(reachable),
            sum(src not in reachable and dst in reachable for src, dst in LINKS),
        )
        for page, reachable in reachable_from.items()
        if all(page in reachable_from[other] for other in reachable)
        and any(src == page for src, _ in LINKS)
    ]
    assert {"alone", "r000", "t009"} < {trap_id for _, trap_id, _, _ in expected}
    assert collect_sorted_rows(structure.find_spider_traps(graph)) == expected


def test_classify_bowtie_regions(graph):
    reachable_from = {page: set(reference_hop_counts({page}, LINKS)) for page in PAGES}
    scc_by_page = {
        page: {other for other in reachable_from[page] if page in reachable_from[other]}
        for page in PAGES
    }
    core_page = min(PAGES, key=lambda page: (-len(scc_by_page[page]), page))
    pages_by_region = {
        "core": scc_by_page[core_page],
        "in": {page for page in PAGES if core_page in reachable_from[page]},
        "out": reachable_from[core_page],
        "tendril": reference_hop_counts(
            {core_page}, LINKS | {(dst, src) for src, dst in LINKS}
        ),
        "island": PAGES,
    }
    region_by_page = {
        page: name
        for name, pages in reversed(pages_by_region.items())
        for page in pages
    }
    expected = [
        (page, min(scc), len(scc), region_by_page[page])
        for page, scc in scc_by_page.items()
    ]
    assert collect_sorted_rows(structure.classify_bowtie_regions(graph)) == expected


def test_peel_dead_ends(graph, either_way):
    remaining_links, removal_iteration, iteration = set(LINKS), {}, 1
    while (
        dead_ends := set(PAGES)
        - removal_iteration.keys()
        - {src for src, _ in remaining_links}
    ):
        removal_iteration |= dict.fromkeys(dead_ends, iteration)
        remaining_links, iteration = {
            (src, dst) for src, dst in remaining_links if dst not in dead_ends
        }, iteration + 1
    assert iteration > 40
    pages_df, remaining_links_df = structure.peel_dead_ends(graph)
    assert collect_sorted_rows(pages_df) == [
        (
            page,
            removal_iteration.get(page),
            sum(src == page for src, _ in remaining_links),
        )
        for page in PAGES
    ]
    assert collect_sorted_rows(remaining_links_df.select("src", "dst")) == sorted(
        remaining_links
    )


def test_compute_link_depth(spark, graph):
    seeds_by_topic = {"deep": {"c000"}, "wide": {"p1", "q1", "k000"}}
    topic_pages = [
        (topic, page)
        for topic, pages in seeds_by_topic.items()
        for page in [*pages, *pages, "unknown", None]
    ]
    expected = [
        (topic, *page_and_depth)
        for topic, pages in seeds_by_topic.items()
        for page_and_depth in reference_hop_counts(pages, LINKS).items()
    ]
    depths_df = structure.compute_link_depth(
        graph, create_small_dataframe(spark, topic_pages, "topic string, page string")
    )
    assert collect_sorted_rows(depths_df) == sorted(expected)


def test_supporter_estimates_are_exact_at_low_cardinality(graph):
    reversed_links = {(dst, src) for src, dst in LINKS}
    distances = {
        page: list(reference_hop_counts({page}, reversed_links).values())
        for page in PAGES
    }
    expected = [
        (page, hops.count(1), sum(hop <= 3 for hop in hops))
        for page, hops in distances.items()
    ]
    assert collect_sorted_rows(structure.estimate_page_supporters(graph)) == expected


def reference_bowtie(links: list[tuple[str, str]]) -> list[tuple]:
    sources_by_page = defaultdict(set)
    for src, dst in links:
        sources_by_page[dst].add(src)
    expected = []
    for page, sources in sorted(sources_by_page.items()):
        cocitations = {
            other: len(sources & other_sources)
            for other, other_sources in sources_by_page.items()
            if other != page and sources & other_sources
        }
        similarity = {
            other: count / math.sqrt(len(sources) * len(sources_by_page[other]))
            for other, count in cocitations.items()
        }
        top_pages = sorted(
            cocitations, key=lambda other: (-round(similarity[other], 9), other)
        )[:5]
        expected += [
            (page, i + 1, other, cocitations[other], similarity[other])
            for i, other in enumerate(top_pages)
        ]
    return expected


@pytest.mark.parametrize("hub_degree", [1000, 70, 1])
def test_related_pages_are_independent_of_hub_threshold(spark, hub_degree):
    rng = random.Random(5)
    links = make_skewed_links(seed=5, pages=150)
    dst_pages = sorted({dst for _, dst in links})
    links += [
        (f"map{i}", dst) for i in range(6) for dst in rng.sample(dst_pages, 90 - 12 * i)
    ]
    assert collect_sorted_rows(
        related_pages(
            create_small_dataframe(spark, links, LINKS_SCHEMA), hub_degree=hub_degree
        )
    ) == reference_bowtie(links)


def test_pairs_that_cannot_reach_top_k_are_pruned_before_shuffle(spark):
    rng = random.Random(8)
    adjacency_lists = [
        ["portal", "search", *(f"p{page}" for page in rng.sample(range(600), 60))]
        for _ in range(40)
    ]
    links = [
        (f"source{i}", dst) for i, dsts in enumerate(adjacency_lists) for dst in dsts
    ]
    with settings(spark, {TASK_ROWS_KEY: 2_000_000}), traffic(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            related_pages(
                create_small_dataframe(spark, links, LINKS_SCHEMA), hub_degree=100_000
            )
        )
    assert (
        actual == reference_bowtie(links)
        and 0 < shuffle_metrics["rows"] < 40 * 60 * 60 / 4
    )


def test_large_sitemap_does_not_cause_join_explosion(spark):
    """A naive self-join would produce ten billion pairs."""
    links_df = spark.range(100_000).selectExpr(
        "'map' AS src", "format_string('p%06d', id) AS dst"
    )
    related_df = related_pages(links_df, k=2)
    assert related_df.count() == 200_000
    first_and_last_df = related_df.filter("page IN ('p000000', 'p099999')").select(
        "page", "position", "related_page"
    )
    assert [
        related_page for _, _, related_page in collect_sorted_rows(first_and_last_df)
    ] == ["p000001", "p000002", "p000000", "p000001"]


def test_many_sitemaps_do_not_cause_join_explosion(spark):
    """A naive self-join would produce 200 million pairs."""
    links_df = spark.range(200_000).selectExpr(
        "string(id div 1000) AS src", "format_string('p%06d', id) AS dst"
    )
    related_page_expr = "format_string('p%06d', if(id % 1000 = 0, id + 1, id - id % 1000)) AS related_page"
    expected_df = spark.range(200_000).selectExpr(
        "format_string('p%06d', id) AS page", related_page_expr
    )
    assert_same_rows(
        related_pages(links_df, k=1).select(*expected_df.columns), expected_df
    )


@pytest.mark.parametrize(
    "overlap, most_met", [("at random", 1.2), ("along a line", 0.75)]
)
def test_hub_join_prunes_candidate_pairs_for_overlapping_sitemaps(
    spark, monkeypatch, overlap, most_met
):
    rng = random.Random(6)
    pages = [f"p{i:03d}" for i in range(900)]
    row_counts = defaultdict(int)
    sitemaps = [
        (
            rng.sample(pages, 200)
            if overlap == "at random"
            else pages[offset : offset + 200]
        )
        for offset in range(0, 700, 10)
    ]
    links = [(f"map{i}", dst) for i, dsts in enumerate(sitemaps) for dst in dsts]

    def make_row_count_spy(name: str):
        def spy(*args, original_method=getattr(_HubJoin, name)):
            row_counts[name] += (df := original_method(*args)).count()
            return df

        return spy

    for name in ("meetings", "seeds", "challengers"):
        monkeypatch.setattr(_HubJoin, name, make_row_count_spy(name))
    with settings(spark, LARGE_SCALE_CONF | {TASK_ROWS_KEY: 2_000_000}):
        assert collect_sorted_rows(
            related_pages(create_small_dataframe(spark, links, LINKS_SCHEMA))
        ) == reference_bowtie(links)
    total_pairs = len(sitemaps) * 200**2
    assert (
        row_counts["meetings"] < most_met * total_pairs
        and row_counts["challengers"] < 0.2 * total_pairs
    )
