import numpy as np
import pytest

from tastegraph.operators import pagerank, rank_reports
from tastegraph.operators.graph import (
    Graph,
    graph_hazards,
    transition_matrix,
    filter_valid_links,
)
from tastegraph.sources.tables import create_small_dataframe
from tests import samples
from tests.samples import LINKS_SCHEMA, RANKS_SCHEMA, WEB_GRAPH, to_edge_list
from tests.support import collect_as_dict, collect_sorted_rows


def make_graph(spark, links, **options) -> Graph:
    return Graph.of(create_small_dataframe(spark, links, LINKS_SCHEMA), **options)


def collect_ranks_by_page(ranks_df) -> dict:
    return collect_as_dict(ranks_df, "page", "page_rank")


def dense_pagerank_with_teleport(
    links, steps: int, beta: float = 0.2, restart: dict | None = None
) -> dict:
    """Compute reference PageRank scores by power iteration on a dense matrix."""
    page_index = {
        page: i
        for i, page in enumerate(sorted({page for link in links for page in link}))
    }
    adjacency = np.zeros((len(page_index), len(page_index)))
    for src, dst in links:
        adjacency[page_index[src], page_index[dst]] += 1
    out_degrees = adjacency.sum(axis=1)
    weights = np.array(
        [restart.get(page, 0.0) if restart else 1.0 for page in page_index]
    )
    ranks = teleport_vector = weights / weights.sum()
    for _ in range(steps):
        contributions = ranks / np.maximum(out_degrees, 1) @ adjacency
        ranks = (1 - beta) * (
            contributions + ranks[out_degrees == 0].sum() * teleport_vector
        ) + beta * teleport_vector
    return dict(zip(page_index, ranks))


def test_rounded_iterations_match_worked_example(spark):
    links_df = create_small_dataframe(spark, to_edge_list(WEB_GRAPH), LINKS_SCHEMA)
    ranks_by_step = {}
    pagerank.pagerank_plain(
        links_df,
        iterations=3,
        digits=4,
        on_step=lambda step, ranks_df: ranks_by_step.update({step: ranks_df}),
    )
    assert [collect_ranks_by_page(ranks_by_step[step])["a"] for step in (1, 2, 3)] == [
        0.375,
        0.3125,
        0.3438,
    ]
    damped_ranks_df = pagerank.pagerank_damped(links_df, iterations=5, digits=4)
    assert collect_ranks_by_page(damped_ranks_df) == {"a": 0.3334} | dict.fromkeys(
        "bcd", 0.2222
    )


def test_plain_and_damped_pagerank_retain_expected_pages(spark):
    links_df = create_small_dataframe(
        spark, to_edge_list({"a": "b", "b": "c", "x": "y"}), LINKS_SCHEMA
    )
    rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", float("nan")),
        ("x", -1.0),
        ("outside", 5.0),
        (None, 1.0),
        ("b", None),
    ]
    initial_ranks_df = create_small_dataframe(spark, rows, RANKS_SCHEMA)
    assert collect_ranks_by_page(
        pagerank.pagerank_plain(links_df, initial_ranks_df, 2)
    ) == {"b": 0.0, "c": 2.0, "y": 0.0}
    expected_damped = {"a": 0.08, "b": 0.64, "c": 1.28, "y": 0.0, "outside": 0.2}
    assert collect_ranks_by_page(
        pagerank.pagerank_damped(links_df, initial_ranks_df, 2)
    ) == pytest.approx(expected_damped)


@pytest.mark.parametrize(
    ("web", "shares"),
    [
        (WEB_GRAPH, (27, 19, 19, 19)),
        (WEB_GRAPH | {"c": "c"}, (15, 19, 95, 19)),
        (WEB_GRAPH | {"c": ""}, (15, 19, 19, 19)),
    ],
    ids=["worked example", "trap", "dead end"],
)
def test_pagerank_teleport_converges_within_tolerance(spark, web, shares):
    ranks = collect_ranks_by_page(
        pagerank.pagerank_teleport(make_graph(spark, to_edge_list(web)), tolerance=1e-5)
    )
    assert (
        sum(abs(ranks[page] - share / sum(shares)) for page, share in zip(web, shares))
        <= 1e-5
    )


def test_pagerank_teleport_matches_dense_reference_on_skewed_graph(spark, either_way):
    links = samples.make_skewed_links(seed=2)
    restart = {"hub": 1.0, "s3/p399": 3.0, "s0/p0": 0.5}
    weights_df = create_small_dataframe(
        spark, [*restart.items(), ("unknown", 9.0), ("portal", 0.0)], RANKS_SCHEMA
    )
    ranks_df = pagerank.pagerank_teleport(
        make_graph(spark, links), weights_df, iterations=12, beta=0.3
    )
    assert collect_ranks_by_page(ranks_df) == pytest.approx(
        dense_pagerank_with_teleport(links, 12, 0.3, restart), rel=1e-10
    )


def test_teleport_is_uniform_when_no_known_page_has_positive_weight(spark):
    weights_df = create_small_dataframe(
        spark, [("a", 0.0), ("unknown", 1.0)], RANKS_SCHEMA
    )
    ranks_df = pagerank.pagerank_teleport(
        make_graph(spark, to_edge_list(WEB_GRAPH)), weights_df, iterations=2
    )
    assert collect_ranks_by_page(ranks_df) == pytest.approx(
        dense_pagerank_with_teleport(to_edge_list(WEB_GRAPH), 2)
    )


def test_pages_with_hash_collisions_get_distinct_ids(spark):
    links = samples.make_skewed_links(seed=3, pages=60)
    graph = make_graph(spark, links, id_bits=6)
    assert (
        0
        < graph.pages.totals["clashes"]
        < graph.pages.rows
        == len(collect_as_dict(graph.pages.frame, "id", "page"))
    )
    assert collect_ranks_by_page(
        pagerank.pagerank_teleport(graph, iterations=3)
    ) == pytest.approx(dense_pagerank_with_teleport(links, 3))


def test_topic_pagerank_matches_reference_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "TOPICS_PER_PASS", 2)
    links = to_edge_list(WEB_GRAPH | {"c": "", "e": "a"})
    topic_pages = [
        ("x", "a"),
        ("x", "a"),
        ("x", "e"),
        ("X", "c"),
        ("it's", "b"),
        ("none", "unknown"),
        ("none", None),
    ]
    ranks_df = pagerank.topic_pagerank(
        make_graph(spark, links),
        create_small_dataframe(spark, topic_pages, "topic string, page string"),
        3,
    )
    restart_by_topic = {"x": {"a": 1, "e": 1}, "X": {"c": 1}, "it's": {"b": 1}}
    expected = {
        (topic, page): rank
        for topic, restart in restart_by_topic.items()
        for page, rank in dense_pagerank_with_teleport(
            links, 3, restart=restart
        ).items()
    }
    assert collect_as_dict(ranks_df, ("topic", "page"), "page_rank") == pytest.approx(
        expected
    )


def test_pagerank_stops_at_convergence_or_max_iterations(spark):
    graph = make_graph(spark, to_edge_list(WEB_GRAPH))
    assert collect_sorted_rows(pagerank.pagerank_converged(graph))[0] == (
        "a",
        pytest.approx(0.334),
        3,
        pytest.approx(0.008),
        True,
    )
    unconverged_df = pagerank.pagerank_converged(graph, max_iterations=2)
    assert collect_sorted_rows(unconverged_df)[0] == (
        "a",
        pytest.approx(0.33),
        2,
        pytest.approx(0.04),
        False,
    )


def test_empty_graph_has_no_ranks(spark):
    graph = make_graph(spark, [])
    assert pagerank.pagerank_teleport(graph, tolerance=0.1).isEmpty()
    assert rank_reports.rank_mass_trace(graph).isEmpty()


def test_site_pagerank_includes_sites_with_only_internal_links(spark):
    links_df = create_small_dataframe(
        spark,
        [("a/1", "b"), ("a/2", "b/x/y"), ("a/1", "a/2"), ("A/1", "A/2")],
        LINKS_SCHEMA,
    )
    base_rank = (0.8 * 2 / 3 + 0.2) / 3
    assert collect_sorted_rows(rank_reports.site_pagerank(links_df, iterations=1)) == [
        ("A", pytest.approx(base_rank), 0, 0),
        ("a", pytest.approx(base_rank), 0, 2),
        ("b", pytest.approx(base_rank + 0.8 / 3), 2, 0),
    ]


def test_degrees_dead_ends_traps_and_transition_probabilities(spark):
    rows = [
        ("a", "b"),
        ("a", "b"),
        ("a", "a"),
        ("t", "t"),
        ("t", "t"),
        ("t", ""),
        ("gone", None),
    ]
    links_df = filter_valid_links(create_small_dataframe(spark, rows, LINKS_SCHEMA))
    expected_page_stats = [
        ("a", 3, 1, False, False),
        ("b", 0, 2, True, False),
        ("t", 2, 2, False, True),
    ]
    assert collect_sorted_rows(graph_hazards(links_df)) == expected_page_stats
    assert collect_sorted_rows(transition_matrix(links_df)) == [
        ("a", "a", 1, 3, 1 / 3),
        ("a", "b", 2, 3, 2 / 3),
        ("t", "t", 2, 2, 1.0),
    ]
