import random

import numpy as np

from tastegraph.incremental import crawl
from tastegraph.incremental.crawl import RankedCrawl, apply_fetches
from tastegraph.operators import rank_push
from tastegraph.operators.graph import Graph
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tests.samples import LINKS_SCHEMA, WEB_GRAPH, timestamp_at_day, to_edge_list
from tests.support import collect_as_dict, collect_sorted_rows


def compute_reference_ranks(adjacency: dict[str, list[str]]) -> dict[str, float]:
    pages, endpoint_ids = np.unique(
        [(src, dst) for src, dsts in adjacency.items() for dst in dsts],
        return_inverse=True,
    )
    (src, dst), ranks = endpoint_ids.reshape(-1, 2).T, np.full(
        len(pages), 1 / len(pages)
    )
    for _ in range(150):
        ranks = 0.8 * np.bincount(dst, ranks[src] / np.bincount(src)[src], len(pages))
        ranks += (1 - ranks.sum()) / len(pages)
    return dict(zip(pages, ranks))


def test_patched_graph_reuses_existing_link_files(spark):
    base_graph = Graph.of(
        create_small_dataframe(spark, to_edge_list(WEB_GRAPH), LINKS_SCHEMA)
    )
    fetches = create_small_dataframe(
        spark, [("a", ["e", "e"])], "page string, dsts array<string>"
    )
    graph = apply_fetches(base_graph.pages.frame, base_graph.links.frame, fetches)
    assert set(base_graph.links.frame.inputFiles()) < set(
        graph.links.frame.inputFiles()
    )
    page_by_id = collect_as_dict(graph.pages.frame, "id", "page")
    links = sorted(
        (page_by_id[src], page_by_id[dst], count)
        for src, dst, count in collect_sorted_rows(graph.links.frame)
    )
    assert links == [
        ("a", "e", 2),
        *((src, dst, 1) for src, dst in to_edge_list(WEB_GRAPH) if src != "a"),
    ]
    assert graph.shape.links >= len(links)


def test_small_incremental_update_sends_few_messages_and_stays_within_error_bound(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    graph = RankedCrawl(spark, str(tmp_path))
    message_counts = []
    messages = rank_push.messages
    adjacency = {
        f"p{n}": [f"p{n - n % 20 + rng.randrange(24)}" for _ in range(4)]
        for n in range(6000)
        if n % 3
    }
    adjacency["p1"].append("leaves with its last link")
    graph.load_crawl(
        create_small_dataframe(
            spark,
            [(src, dst) for src, dsts in adjacency.items() for dst in dsts],
            LINKS_SCHEMA,
        )
    )
    graph.merge("start", create_small_dataframe(spark, [], SCHEMAS["recrawls"]))

    def spy_messages(*args):
        message_counts.append((messages_df := messages(*args)).count())
        return messages_df

    monkeypatch.setattr(rank_push, "messages", spy_messages)
    monkeypatch.setattr(crawl, "pagerank_teleport", None)
    for day, fetched in enumerate(
        [{"p1": ["p700", "p700", "new"]}, {"p1": [], "new": ["p2"]}]
    ):
        fetches = [
            (10 * day + index, page, timestamp_at_day(day), dsts)
            for index, (page, dsts) in enumerate(fetched.items())
        ]
        graph.merge(
            f"day {day}", create_small_dataframe(spark, fetches, SCHEMAS["recrawls"])
        )
        actual, expected = collect_as_dict(
            graph.ranks.read(), "page", "page_rank"
        ), compute_reference_ranks(adjacency := adjacency | fetched)
        assert (
            actual.keys() == expected.keys()
            and sum(abs(actual[page] - expected[page]) for page in actual) <= 0.001
        )
    assert 0 < sum(message_counts) < 0.1 * sum(map(len, adjacency.values()))

    mass, residual = (
        collect_as_dict(graph.ranks.read(), "page", column)
        for column in ("mass", "residual")
    )
    for src, dsts in adjacency.items():
        for dst in dsts:
            residual[dst] -= 0.8 * mass[src] / len(dsts)
    np.testing.assert_allclose([mass[page] + residual[page] for page in mass], 1)
