"""Structural analysis of the crawl's link graph."""

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators import authorities, graph, related, structure
from tastegraph.plans import inputs
from tastegraph.plans.inputs import resolve_output_dir
from tastegraph.sources.scratch import save_table
from tastegraph.sources.tables import read_table


def graph_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's in-degree and out-degree, flagging dead ends and pages that link only to themselves."""
    return graph.graph_hazards(inputs.links(spark, data_dir))


def spider_traps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spider traps of any size: groups of pages that rank can enter but never leave."""
    return structure.find_spider_traps(inputs.load_graph(spark, data_dir))


def dead_end_peeling(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Iteratively remove all dead ends and save the remaining links."""
    pages_df, remaining_links_df = structure.peel_dead_ends(
        inputs.load_graph(spark, data_dir)
    )
    save_table(
        remaining_links_df, f"{resolve_output_dir(spark, out_dir)}/remaining_links"
    )
    return pages_df


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return structure.find_connected_components(inputs.load_graph(spark, data_dir))


def link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count from each topic's seed pages to every reachable page."""
    return structure.compute_link_depth(
        inputs.load_graph(spark, data_dir), read_table(spark, data_dir, "topic_pages")
    )


def related_pages(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each page's top ``k`` related pages by co-citation similarity."""
    return related.related_pages(inputs.links(spark, data_dir), k)


def hubs_and_authorities(
    spark: SparkSession, data_dir: str, steps: int = 30
) -> DataFrame:
    """Compute HITS hub and authority scores for every page."""
    return authorities.hubs_and_authorities(inputs.load_graph(spark, data_dir), steps)


def approx_page_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages can reach each page within three hops."""
    return structure.estimate_page_supporters(inputs.load_graph(spark, data_dir))


def link_bowtie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components and classify each page by bow-tie region."""
    return structure.classify_bowtie_regions(inputs.load_graph(spark, data_dir))
