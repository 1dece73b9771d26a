"""Test that multi-task graph operators match single-task results without shuffling one row per link each iteration."""

import random

import numpy as np
import pytest

from tastegraph.incremental.crawl import apply_fetches
from tastegraph.operators import (
    authorities,
    pagerank,
    rank_push,
    rank_reports,
    structure,
)
from tastegraph.operators.graph import Graph
from tastegraph.session import TASK_ROWS_KEY, settings
from tastegraph.sources.tables import create_small_dataframe
from tests.samples import LINKS_SCHEMA, RANKS_SCHEMA
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    traffic,
    collect_sorted_rows,
)

THREE_TASKS_CONF = {TASK_ROWS_KEY: 72_000}


def make_web_links() -> list[tuple[str, str]]:
    """Generate mostly intra-site links with dead ends, duplicates, a portal, a spider trap, a disconnected pair and a chain."""
    rng = random.Random(3)
    links = [
        ("trap/a", "trap/b"),
        ("trap/b", "trap/a"),
        ("s1/1", "trap/a"),
        ("far/a", "far/b"),
    ]
    for site in range(20):
        for page in range(16):
            dst_sites = [
                site if rng.random() < 0.7 else rng.randrange(20) for _ in range(9)
            ]
            links += [
                (f"s{site}/{page}", dst)
                for dst in [
                    "portal",
                    *(f"s{dst_site}/{rng.randrange(20)}" for dst_site in dst_sites),
                ]
            ]
    return [
        *links,
        ("s2/2", "c0"),
        ("entry", "s3/3"),
        *((f"c{i}", f"c{i + 1}") for i in range(6)),
    ]


LINKS = make_web_links()


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of(create_small_dataframe(spark, LINKS, LINKS_SCHEMA))


def assert_same_result_with_less_shuffle(
    spark, operator, shuffle_row_limit: float = len(LINKS)
) -> None:
    with settings(spark, THREE_TASKS_CONF), traffic(spark) as shuffle_metrics:
        actual = operator().toArrow()
    assert_same_rows(actual, operator())
    assert 0 < shuffle_metrics["rows"] < shuffle_row_limit


def test_pagerank_with_teleport_weights(spark, graph):
    weights_df = create_small_dataframe(
        spark,
        [("s0/0", 1.0), ("entry", 3.0), ("portal", 0.5), ("unknown", 9.0)],
        RANKS_SCHEMA,
    )
    assert_same_result_with_less_shuffle(
        spark, lambda: pagerank.pagerank_teleport(graph, weights_df, iterations=3)
    )


def test_additional_iterations_do_not_reshuffle_links(spark, graph):
    def count_shuffled_rows(iterations: int) -> int:
        with settings(spark, THREE_TASKS_CONF), traffic(spark) as shuffle_metrics:
            pagerank.pagerank_teleport(graph, iterations=iterations)
        return shuffle_metrics["rows"]

    assert 0 < count_shuffled_rows(2) - count_shuffled_rows(1) <= 2 * 3 * 3


def test_plain_and_damped_pagerank_retain_expected_pages(spark):
    links_df = create_small_dataframe(
        spark, [*LINKS, ("zero", "entry"), ("unranked", "entry")], LINKS_SCHEMA
    )
    initial_ranks_df = create_small_dataframe(
        spark, [("zero", 0.0), ("outside", 5.0), ("far/a", 1.0)], RANKS_SCHEMA
    )
    zero_ranks = dict.fromkeys(["entry", *(dst for _, dst in LINKS)], 0.0)
    with settings(spark, THREE_TASKS_CONF):
        assert collect_as_dict(
            pagerank.pagerank_plain(links_df, initial_ranks_df, 1), "page", "page_rank"
        ) == zero_ranks | {"far/b": 1.0}
        damped_ranks = collect_as_dict(
            pagerank.pagerank_damped(links_df, initial_ranks_df, 1), "page", "page_rank"
        )
    assert damped_ranks == pytest.approx(
        zero_ranks | {"zero": 0.0, "outside": 1.0, "far/a": 0.2, "far/b": 0.8}
    )


def test_residuals_are_computed_without_scanning_links(spark, graph, monkeypatch):
    monkeypatch.setattr(rank_push, "messages", None)
    with settings(spark, THREE_TASKS_CONF):
        ranks_df = pagerank.pagerank_teleport(graph, tolerance=0.5, ahead=True)
    masses = rank_push.ranks_to_masses(graph, ranks_df, 0.2).frame.toArrow()
    mass, residual, out_degree = (
        collect_as_dict(masses, "page", column)
        for column in ("mass", "residual", "out_degree")
    )
    for src, dst in LINKS:
        residual[dst] -= 0.8 * mass[src] / out_degree[src]
    np.testing.assert_allclose([mass[page] + residual[page] for page in mass], 1)


def test_pagerank_warm_start_on_updated_graph(spark, graph):
    fetches_df = create_small_dataframe(
        spark,
        [("s0/0", ["new", "new", "s5/5"]), ("far/a", [])],
        "page string, dsts array<string>",
    )
    updated_graph = apply_fetches(graph.pages.frame, graph.links.frame, fetches_df)
    previous_ranks_df = create_small_dataframe(
        spark, [("s0/0", 0.5), ("far/a", 0.5)], RANKS_SCHEMA
    )
    assert_same_result_with_less_shuffle(
        spark,
        lambda: pagerank.pagerank_teleport(
            updated_graph, previous=previous_ranks_df, iterations=2
        ),
    )


def test_beta_sweep(spark, graph):
    assert_same_result_with_less_shuffle(
        spark, lambda: rank_reports.beta_sweep(graph, k=5, iterations=2)
    )


def test_topic_pagerank(spark, graph):
    topic_pages_df = create_small_dataframe(
        spark,
        [("x", "s0/0"), ("x", "portal"), ("y", "c0")],
        "topic string, page string",
    )
    assert_same_result_with_less_shuffle(
        spark, lambda: pagerank.topic_pagerank(graph, topic_pages_df, 2)
    )


def test_top_pages_per_site(spark, graph):
    def compute_top_pages():
        return rank_reports.top_pages_per_site(
            pagerank.pagerank_teleport(graph, iterations=1)
        )

    assert_same_result_with_less_shuffle(spark, compute_top_pages)


def test_graph_view_of_top_pages(spark, graph):
    def build_view():
        return rank_reports.graph_view(
            graph, pagerank.pagerank_teleport(graph, iterations=1), 10
        )

    assert_same_result_with_less_shuffle(spark, build_view)


def test_rank_quantiles(spark, graph):
    def compute_quantiles():
        return rank_reports.rank_quantiles(
            pagerank.pagerank_teleport(graph, iterations=1)
        )

    assert_same_result_with_less_shuffle(spark, compute_quantiles)


def test_pagerank_converged(spark, graph):
    assert_same_result_with_less_shuffle(
        spark, lambda: pagerank.pagerank_converged(graph, tolerance=0.25)
    )


def test_rank_mass_trace(spark, graph):
    assert_same_result_with_less_shuffle(
        spark, lambda: rank_reports.rank_mass_trace(graph, 2)
    )


def test_hubs_and_authorities(spark, graph):
    assert_same_result_with_less_shuffle(
        spark, lambda: authorities.hubs_and_authorities(graph, 2)
    )


def test_find_spider_traps(spark, graph):
    assert_same_result_with_less_shuffle(
        spark, lambda: structure.find_spider_traps(graph)
    )


def test_label_propagation_converges_after_block_check_limit(spark, graph, monkeypatch):
    monkeypatch.setattr(structure, "MOST_BLOCK_CHECKS", 1)
    monkeypatch.setattr(structure, "HOPS_PER_CHECK", 1)
    with settings(spark, THREE_TASKS_CONF):
        actual = collect_as_dict(
            structure.find_connected_components(graph), "page", "component_id"
        )
    assert actual == {
        page: "far/a" if page.startswith("far/") else "c0"
        for link in LINKS
        for page in link
    }


def test_classify_bowtie_regions(spark, graph):
    assert_same_result_with_less_shuffle(
        spark, lambda: structure.classify_bowtie_regions(graph), 2 * len(LINKS)
    )


def test_peel_dead_ends(spark, graph):
    assert_same_result_with_less_shuffle(
        spark, lambda: structure.peel_dead_ends(graph)[0]
    )


def test_subgraph_pagerank_reuses_page_ids(spark, graph, monkeypatch):
    expected = pagerank.pagerank_damped(
        create_small_dataframe(spark, LINKS[:3], LINKS_SCHEMA), iterations=2
    ).toArrow()
    trap_page_ids = [
        page_id
        for page_id, page, _, _ in collect_sorted_rows(graph.pages.frame)
        if page.startswith("trap/")
    ]
    monkeypatch.setattr(Graph, "of", None)
    subgraph = graph.with_only(
        graph.links.frame.filter(graph.links.frame.dst.isin(trap_page_ids))
    )
    assert_same_rows(pagerank.pagerank_damped(subgraph, iterations=2), expected)


def test_site_sketches_are_merged_before_shuffle(spark):
    links_df = spark.range(3000).selectExpr(
        "concat(id div 100, '/', id % 10)", "concat(id div 100, '/', id div 10 % 10)"
    )
    intra_site_graph = Graph.of(links_df.toDF("src", "dst"))
    with settings(spark, {TASK_ROWS_KEY: 27_000}), traffic(spark) as shuffle_metrics:
        actual = collect_sorted_rows(
            structure.estimate_page_supporters(intra_site_graph)
        )
    assert len(actual) == 300 and {row[1:] for row in actual} == {(9, 10.0)}
    assert 0 < shuffle_metrics["rows"] < 3000 + 12 * 300
