"""PageRank queries and reports for the crawl's link graph."""

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators import graph, pagerank, rank_reports, structure
from tastegraph.operators.cooccurrence import cooccurrence
from tastegraph.operators.pagerank import DEFAULT_ITERATIONS
from tastegraph.operators.rank_steps import DEFAULT_BETA
from tastegraph.operators.ratings import count_raters
from tastegraph.plans import inputs
from tastegraph.sources.scratch import materialize
from tastegraph.sources.tables import read_table

RANK_COLUMNS = ("page", "page_rank")


def _read_start_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "start_ranks").toDF(*RANK_COLUMNS)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transition probability of each link."""
    return graph.transition_matrix(inputs.links(spark, data_dir))


def pagerank_plain(
    spark: SparkSession, data_dir: str, steps: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Run undamped, unrounded PageRank from uniform initial ranks (30 iterations by default)."""
    return pagerank.pagerank_plain(inputs.links(spark, data_dir), iterations=steps)


def pagerank_damped(
    spark: SparkSession,
    data_dir: str,
    steps: int = DEFAULT_ITERATIONS,
    beta: float = DEFAULT_BETA,
) -> DataFrame:
    """Run damped PageRank from ``start_ranks``. Each page retains a fraction ``beta`` of its rank (0.2 by default)."""
    return pagerank.pagerank_damped(
        inputs.links(spark, data_dir), _read_start_ranks(spark, data_dir), steps, beta
    )


def pagerank_teleport(
    spark: SparkSession,
    data_dir: str,
    steps: int = DEFAULT_ITERATIONS,
    beta: float = DEFAULT_BETA,
) -> DataFrame:
    """Run PageRank with ``start_ranks`` as the teleport distribution, which handles dead ends and spider traps."""
    link_graph = inputs.load_graph(spark, data_dir)
    teleport_df = _read_start_ranks(spark, data_dir)
    return pagerank.pagerank_teleport(
        link_graph, teleport_df, iterations=steps, beta=beta
    ).select(*RANK_COLUMNS)


def pagerank_converged(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 0.01,
    steps: int = 40,
    beta: float = DEFAULT_BETA,
) -> DataFrame:
    """Run damped PageRank until convergence, for at most ``steps`` iterations."""
    return pagerank.pagerank_converged(
        inputs.load_graph(spark, data_dir), None, tolerance, steps, beta
    )


def pagerank_without_dead_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove dead ends to conserve rank mass, then run 30 damped PageRank iterations."""
    link_graph = inputs.load_graph(spark, data_dir)
    _, remaining_links_df = structure.peel_dead_ends(link_graph, by_name=False)
    return pagerank.pagerank_damped(link_graph.with_only(remaining_links_df))


def approx_pagerank(
    spark: SparkSession, data_dir: str, tolerance: float = 0.1
) -> DataFrame:
    """Run PageRank with teleportation, stopping once the total error is guaranteed to be within ``tolerance``."""
    return pagerank.pagerank_teleport(
        inputs.load_graph(spark, data_dir), tolerance=tolerance
    ).select(*RANK_COLUMNS)


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank for each topic, teleporting only to that topic's pages."""
    return pagerank.topic_pagerank(
        inputs.load_graph(spark, data_dir), read_table(spark, data_dir, "topic_pages")
    )


def site_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site-level PageRank from cross-site links."""
    return rank_reports.site_pagerank(inputs.links(spark, data_dir))


def top_pages_per_site(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return each site's top ``k`` pages by PageRank."""
    return rank_reports.top_pages_per_site(
        pagerank.pagerank_teleport(inputs.load_graph(spark, data_dir)), k
    )


def rank_mass_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank mass, concentration and change per iteration for the plain, damped and teleport variants."""
    return rank_reports.rank_mass_trace(inputs.load_graph(spark, data_dir))


def beta_sweep(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Compare the top ``k`` pages across teleport probabilities."""
    return rank_reports.beta_sweep(inputs.load_graph(spark, data_dir), k=k)


def rank_graph_view(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the subgraph induced by the top ``k`` pages, for visualisation."""
    link_graph = inputs.load_graph(spark, data_dir)
    return rank_reports.graph_view(
        link_graph, pagerank.pagerank_teleport(link_graph), k
    )


def trapped_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rank each spider trap accumulates despite teleportation, to detect rank inflation."""
    link_graph = inputs.load_graph(spark, data_dir)
    return rank_reports.trapped_rank(
        link_graph,
        pagerank.pagerank_teleport(link_graph),
        structure.find_spider_traps(link_graph),
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of rank and degree without a global sort."""
    return rank_reports.rank_quantiles(
        pagerank.pagerank_teleport(inputs.load_graph(spark, data_dir).without_names())
    )


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the weighted movie co-occurrence graph to produce a non-personalised centrality ranking."""
    user_movie_pairs = inputs.load_cells(spark, data_dir)
    movie_graph = graph.Graph.of(
        materialize(
            cooccurrence(user_movie_pairs).toDF("src", "dst", "link_count")
        ).frame
    )
    ranks_df = (
        pagerank.pagerank_teleport(movie_graph)
        .select(*RANK_COLUMNS)
        .toDF("movie_id", "movie_rank")
    )
    return ranks_df.join(count_raters(user_movie_pairs.frame), "movie_id")
