"""Tests that PageRank on a large graph shuffles only cross-block messages, not one value per page in every step."""

import random

import pyarrow.parquet as pq
import pytest

from tastegraph.incremental.crawl import apply_fetches
from tastegraph.operators import pagerank, rank_reports
from tastegraph.operators.block_walk import block_walk, make_lane
from tastegraph.operators.graph import Graph
from tastegraph.operators.link_blocks import STEPS_PER_JOB
from tastegraph.operators.propagation import STEPS_PER_CHECKPOINT
from tastegraph.operators.rank_steps import Damping
from tastegraph.plans.ranks import approx_rank_quantiles
from tastegraph.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, settings
from tastegraph.sources.scratch import materialize
from tastegraph.sources.tables import create_small_dataframe
from tests.samples import LINKS_SCHEMA, RANKS_SCHEMA
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    traffic,
    collect_sorted_rows,
)

THREE_BLOCKS_CONF = {TASK_ROWS_KEY: 900_000}
NO_BROADCAST_CONF = {BROADCAST_BYTES_KEY: 0, "spark.sql.autoBroadcastJoinThreshold": -1}

SITES, PAGES_PER_SITE = 50, 80
PAGES = [f"s{site}/{page}" for site in range(SITES) for page in range(PAGES_PER_SITE)]

# Size of a rank vector with one double per page.
VECTOR_BYTES = 8 * len(PAGES)


def generate_web_graph(num_entry_pages: int) -> list[tuple[str, str]]:
    """Generate eight intra-site links per page, plus one to the first `num_entry_pages` pages of a random site."""
    rng, links = random.Random(5), []
    for page in PAGES:
        links += [
            (page, f"{page.partition('/')[0]}/{rng.randrange(PAGES_PER_SITE)}")
            for _ in range(8)
        ]
        links.append(
            (page, f"s{rng.randrange(SITES)}/{rng.randrange(num_entry_pages)}")
        )
    return links


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of(create_small_dataframe(spark, generate_web_graph(1), LINKS_SCHEMA))


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(7)
    return create_small_dataframe(
        spark, [(page, rng.random()) for page in PAGES], RANKS_SCHEMA
    )


def measure_bytes_transferred(spark, operator) -> int:
    with settings(spark, THREE_BLOCKS_CONF), traffic(spark) as metrics:
        operator().toArrow()
    return metrics["bytes"]


def measure_bytes_per_step(spark, operator) -> float:
    return (
        measure_bytes_transferred(spark, lambda: operator(4))
        - measure_bytes_transferred(spark, lambda: operator(2))
    ) / 2


def test_warm_start_keeps_ranks_local_to_each_block(spark, graph, weights):
    fetches = create_small_dataframe(
        spark, [("s0/0", ["new", "s5/5"])], "page string, dsts array<string>"
    )
    patched = apply_fetches(graph.pages.frame, graph.links.frame, fetches)
    bytes_per_step = measure_bytes_per_step(
        spark,
        lambda steps: pagerank.pagerank_teleport(
            patched, previous=weights, iterations=steps
        ),
    )
    assert 0 < bytes_per_step < VECTOR_BYTES / 3


def test_block_walk_recovers_from_cache_loss_and_unpersists_on_exit(
    spark, graph, weights
):
    def get_cached_rdds() -> dict:
        return dict(spark.sparkContext._jsc.getPersistentRDDs())

    existing_rdds = get_cached_rdds()
    steps = STEPS_PER_CHECKPOINT + STEPS_PER_JOB
    lanes = {pagerank.RANK: make_lane(Damping(0.2))}
    initial_ranks = graph.numbered(weights)
    with settings(spark, THREE_BLOCKS_CONF), block_walk(
        graph, lanes, initial_ranks
    ) as walk:
        state = walk.run(None, steps)
        walk_rdds = [
            rdd
            for rdd_id, rdd in get_cached_rdds().items()
            if rdd_id not in existing_rdds
        ]
        assert len(walk_rdds) == 2
        for rdd in walk_rdds:
            rdd.unpersist(True)
        ranks = graph.pages.frame.join(walk.vector(walk.run(state, 1)), "id").select(
            "page", pagerank.RANK
        )
    assert get_cached_rdds().keys() <= existing_rdds.keys()
    assert_same_rows(ranks, pagerank.pagerank_damped(graph, weights, steps + 1, 0.2))


def test_fetched_links_are_not_shuffled_by_name(spark):
    rng = random.Random(11)
    pages = [rng.randbytes(100).hex() for _ in range(1000)]
    ring = Graph.of(
        create_small_dataframe(
            spark, list(zip(pages, pages[1:] + pages[:1])), LINKS_SCHEMA
        )
    )
    fetch_rows = [(page, ["new", *rng.sample(pages, 500)]) for page in pages[:40]]
    fetches = create_small_dataframe(
        spark, fetch_rows, "page string, dsts array<string>"
    ).coalesce(1)
    with settings(spark, {BROADCAST_BYTES_KEY: 10_000}), traffic(spark) as metrics:
        patched = apply_fetches(ring.pages.frame, ring.links.frame, fetches)
    assert (patched.pages.rows, patched.links.frame.count()) == (1001, 960 + 40 * 501)
    assert (
        0
        < metrics["bytes"]
        < sum(len(dst) for _, dsts in fetch_rows for dst in dsts) / 3
    )


@pytest.mark.parametrize("id_bits", [3, 63])
def test_patched_graph_links_are_independent_of_page_id_assignment(
    spark, either_way, id_bits
):
    base_graph = Graph.of(
        create_small_dataframe(
            spark, ["ab", "bc", "cd", "ef", "ga", "hi"], LINKS_SCHEMA
        ),
        id_bits,
    )
    fetch_rows = [("a", ["c", "c", "n", None]), ("e", []), ("m", ["a"]), ("x", [])]
    fetches = create_small_dataframe(
        spark, fetch_rows, "page string, dsts array<string>"
    )
    patched = apply_fetches(base_graph.pages.frame, base_graph.links.frame, fetches)
    page_by_id = collect_as_dict(patched.pages.frame, "id", "page")
    links = sorted(
        page_by_id[src] + page_by_id[dst] + str(count)
        for src, dst, count in collect_sorted_rows(patched.links.frame)
    )
    assert links == ["ac2", "an1", "bc1", "cd1", "ga1", "hi1", "ma1"]
    degrees = sorted(
        f"{page}{out_degree}{in_degree}"
        for _, page, out_degree, in_degree in collect_sorted_rows(patched.pages.frame)
    )
    assert degrees == ["a32", "b10", "c13", "d01", "g10", "h10", "i01", "m10", "n01"]
    assert {
        page
        for _, page in page_by_id.items()
        - collect_as_dict(base_graph.pages.frame, "id", "page").items()
    } == {"m", "n"}


def test_beta_sweep_shuffle_per_step_is_close_to_single_beta(spark):
    cross_linked_graph = Graph.of(
        create_small_dataframe(spark, generate_web_graph(PAGES_PER_SITE), LINKS_SCHEMA)
    )
    single_beta_bytes = measure_bytes_per_step(
        spark,
        lambda steps: pagerank.pagerank_teleport(cross_linked_graph, iterations=steps),
    )
    assert (
        0
        < measure_bytes_per_step(
            spark,
            lambda steps: rank_reports.beta_sweep(
                cross_linked_graph, k=3, iterations=steps
            ),
        )
        < 1.2 * single_beta_bytes
    )


@pytest.mark.parametrize("steps", [0, 5])
def test_shared_walk_matches_per_beta_ranks(spark, steps):
    dangling_graph = Graph.of(
        create_small_dataframe(
            spark,
            [link for link in generate_web_graph(3) if not link[0].endswith("7")],
            LINKS_SCHEMA,
        )
    )
    betas = {"rarely": 0.1, "often": 0.5}
    with settings(spark, THREE_BLOCKS_CONF):
        actual = pagerank.compute_teleporting_ranks(
            dangling_graph, betas, iterations=steps
        )
    assert_same_rows(
        actual,
        pagerank.compute_teleporting_ranks(dangling_graph, betas, iterations=steps),
    )


def test_topic_pagerank_runs_on_links_clustered_by_site(spark, graph):
    with settings(
        spark,
        {
            TASK_ROWS_KEY: 100_000,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        partitioned_graph = Graph.of(
            create_small_dataframe(spark, generate_web_graph(1), LINKS_SCHEMA)
        )
    files = sorted(partitioned_graph.links.frame.inputFiles())
    stored_links = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1 and stored_links == collect_sorted_rows(graph.links.frame)

    topic_rows = [(f"t{index % 4}", page) for index, page in enumerate(PAGES)]
    page_topics = create_small_dataframe(spark, topic_rows, "topic string, page string")
    assert (
        0
        < measure_bytes_per_step(
            spark,
            lambda steps: pagerank.topic_pagerank(
                partitioned_graph, page_topics, steps
            ),
        )
        < VECTOR_BYTES
    )


def test_shared_initial_and_teleport_vector_is_shuffled_once(spark, graph, weights):
    vector = materialize(graph.numbered(weights))
    betas = {pagerank.RANK: 0.2}
    shared_bytes = measure_bytes_transferred(
        spark,
        lambda: pagerank.compute_teleporting_ranks(graph, betas, vector, iterations=1),
    )
    separate_bytes = measure_bytes_transferred(
        spark,
        lambda: pagerank.compute_teleporting_ranks(
            graph, betas, vector, vector.frame.select("*"), 1
        ),
    )
    assert shared_bytes < separate_bytes - VECTOR_BYTES


def test_top_pages_per_site_avoids_shuffling_rank_vector_per_step(spark, graph):
    def get_top_pages(steps: int):
        return rank_reports.top_pages_per_site(
            pagerank.pagerank_teleport(graph, iterations=steps)
        )

    assert 0 < measure_bytes_per_step(spark, get_top_pages) < VECTOR_BYTES / 3


def test_graph_view_avoids_shuffling_rank_vector_per_step(spark, graph):
    def build_view(steps: int):
        return rank_reports.graph_view(
            graph, pagerank.pagerank_teleport(graph, iterations=steps), 10
        )

    assert 0 < measure_bytes_per_step(spark, build_view) < VECTOR_BYTES / 3


def test_rank_quantiles_avoid_shuffling_rank_vector_per_step(spark, graph):
    def compute_quantiles(steps: int):
        return rank_reports.rank_quantiles(
            pagerank.pagerank_teleport(graph, iterations=steps), error=0.01
        )

    assert 0 < measure_bytes_per_step(spark, compute_quantiles) < VECTOR_BYTES / 3


def test_top_pages_per_site_avoids_shuffling_every_page_when_broadcast_is_disabled(
    spark, graph
):
    def get_top_pages():
        return rank_reports.top_pages_per_site(
            pagerank.pagerank_teleport(graph, iterations=2)
        ).toArrow()

    with settings(spark, THREE_BLOCKS_CONF | NO_BROADCAST_CONF), traffic(
        spark
    ) as metrics:
        actual = get_top_pages()
    assert_same_rows(actual, get_top_pages())
    assert 0 < metrics["rows"] < len(PAGES) / 4


@pytest.mark.parametrize(("steps", "ahead"), [(0, False), (2, True)])
def test_block_partitioning_preserves_page_names_and_degrees(spark, steps, ahead):
    edge_case_links = [
        ("s0/0", "資料/é "),
        ("s1/1", "long/" + "x" * 2000),
        ("s2/2", None),
    ]
    crawl_graph = Graph.of(
        create_small_dataframe(
            spark, generate_web_graph(1) + edge_case_links, LINKS_SCHEMA
        )
    )
    with settings(spark, THREE_BLOCKS_CONF):
        ranked = pagerank.pagerank_teleport(crawl_graph, iterations=steps, ahead=ahead)
    assert_same_rows(
        ranked, pagerank.pagerank_teleport(crawl_graph, iterations=steps, ahead=ahead)
    )


def test_range_partitioned_links_fit_task_limit_and_preserve_graph_view(spark, graph):
    with settings(spark, {TASK_ROWS_KEY: 6000, "spark.sql.shuffle.partitions": 2}):
        partitioned_graph = Graph.of(
            create_small_dataframe(spark, generate_web_graph(1), LINKS_SCHEMA)
        )
    assert (
        max(
            len(pq.read_table(file))
            for file in partitioned_graph.links.frame.inputFiles()
        )
        <= 6000
    )
    assert_same_rows(partitioned_graph.links.frame, graph.links.frame)
    views = (
        rank_reports.graph_view(g, pagerank.pagerank_teleport(g, iterations=1))
        for g in (partitioned_graph, graph)
    )
    assert_same_rows(*views)


def test_rank_quantiles_shuffle_each_page_name_once(spark, tmp_path):
    rng = random.Random(13)
    pages = [rng.randbytes(500).hex() for _ in range(2000)]
    ring = create_small_dataframe(
        spark, list(zip(pages, pages[1:] + pages[:1])), LINKS_SCHEMA
    )
    ring.coalesce(1).write.parquet(str(tmp_path / "links.parquet"))
    with settings(spark, {TASK_ROWS_KEY: 100_000} | NO_BROADCAST_CONF), traffic(
        spark
    ) as metrics:
        cutoffs = collect_as_dict(
            approx_rank_quantiles(spark, str(tmp_path)),
            ["measure", "permille"],
            "cutoff",
        )
    expected = {"page_rank": 1 / len(pages), "in_degree": 1, "out_degree": 1}
    assert cutoffs == pytest.approx(
        {
            (measure, permille): expected[measure]
            for measure in expected
            for permille in (500, 900, 990, 999)
        }
    )
    assert 0 < metrics["bytes"] < 1.4 * sum(map(len, pages))
