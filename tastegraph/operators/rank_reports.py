"""Reports built on PageRank. Throughout, ``ranked`` holds a graph's pages with their ``page_rank``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    percentile_approx,
    sort_array,
    struct,
    when,
)

from tastegraph.functions.numbers import coalesce_zero, desc_by_significant_digits
from tastegraph.functions.text import site_of
from tastegraph.operators.block_walk import block_walk, make_lane
from tastegraph.operators.graph import Graph, is_dead_end, site_links
from tastegraph.operators.groups import top_k
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.link_blocks import should_use_blocks
from tastegraph.operators.pagerank import (
    DEFAULT_ITERATIONS,
    RANK,
    pagerank_teleport,
    compute_teleporting_ranks,
)
from tastegraph.operators.propagation import propagation
from tastegraph.operators.rank_steps import DEFAULT_BETA, Damping
from tastegraph.sources.scratch import materialize
from tastegraph.sources.tables import create_small_dataframe

VARIANTS = ("plain", "damped", "teleport")


def top_ranked_pages(
    ranked: DataFrame, k: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` pages, overall or per group, with their ``position``. Break ties by ascending page."""
    return top_k(ranked, group_by, [desc_by_significant_digits(RANK), "page"], k)


def top_pages_per_site(ranked: DataFrame, k: int = 3) -> DataFrame:
    """Return each site's top ``k`` pages with ``site_rank``, the total rank of all the site's pages."""
    pages = ranked.select(site_of("page").alias("site"), "page", RANK)
    site_totals = pages.groupBy("site").agg(F.sum(RANK).alias("site_rank"))
    return (
        top_ranked_pages(pages, k, ["site"])
        .join(site_totals, "site")
        .select("site", "position", "page", RANK, "site_rank")
    )


def site_pagerank(
    links: DataFrame, iterations: int = DEFAULT_ITERATIONS, beta: float = DEFAULT_BETA
) -> DataFrame:
    """Run PageRank with teleportation on cross-site links and return ``(site, site_rank, in_links, out_links)``."""
    ranked = pagerank_teleport(
        Graph.of(site_links(links)), iterations=iterations, beta=beta
    )
    return ranked.select("page", RANK, "in_degree", "out_degree").toDF(
        "site", "site_rank", "in_links", "out_links"
    )


def beta_sweep(
    graph: Graph,
    percents: Sequence[int] = (10, 20, 30, 50),
    default_percent: int = 20,
    k: int = 100,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Return the top ``k`` pages for each restart probability, with their position under the default probability.

    All probabilities are computed in a single run over the links.
    """
    lanes = {f"beta_{percent}": percent for percent in (*percents, default_percent)}
    ranked = compute_teleporting_ranks(
        graph,
        {lane: percent / 100 for lane, percent in lanes.items()},
        iterations=iterations,
    )
    rank_structs = (
        struct(lit(percent).alias("beta_percent"), col(lane).alias(RANK))
        for lane, percent in lanes.items()
    )
    top_pages = materialize(
        top_ranked_pages(
            ranked.select("page", inline(array(*rank_structs))), k, ["beta_percent"]
        )
    ).frame
    baseline = top_pages.filter(col("beta_percent") == default_percent)
    compared = top_pages.join(
        baseline.select("page", col("position").alias("default_position")),
        "page",
        "left",
    )
    requested = compared.filter(col("beta_percent").isin(*percents))
    return requested.select(
        "beta_percent", "position", "page", RANK, "default_position"
    )


def graph_view(graph: Graph, ranked: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` pages for plotting, with ``in_degree`` and ``links_to``, their links to other top pages."""
    top_pages = materialize(top_ranked_pages(ranked, k))
    outgoing = lookup_join(
        graph.links.frame, top_pages.select(col("id").alias("src")), ["src"]
    )
    subgraph_links = lookup_join(
        outgoing, top_pages.select(col("id").alias("dst"), "page"), ["dst"]
    )
    adjacency = subgraph_links.groupBy(col("src").alias("id")).agg(
        sort_array(collect_list("page")).alias("links_to")
    )
    links_to = coalesce("links_to", array()).alias("links_to")
    return top_pages.frame.join(adjacency, "id", "left").select(
        "position", "page", RANK, "in_degree", links_to
    )


def trapped_rank(graph: Graph, ranked: DataFrame, traps: DataFrame) -> DataFrame:
    """Sum ``trapped_rank`` per trap from ``find_spider_traps``. ``gain`` is its ratio to the trap's uniform share."""
    totals = (
        traps.join(ranked, "page")
        .groupBy("trap_id", "trap_size", "entry_links")
        .agg(F.sum(RANK).alias(RANK))
    )
    gain = col(RANK) / (col("trap_size") * graph.even_share)
    return totals.withColumn("gain", gain).withColumnRenamed(RANK, "trapped_rank")


def _trace_measures(variant: str) -> dict[str, Column]:
    return {
        "total_rank": F.sum(variant),
        "dead_end_rank": F.sum(when(is_dead_end(), col(variant)).otherwise(0.0)),
        "max_rank": F.max(variant),
        "rank_change": F.sum(F.abs(col(variant) - col(f"{variant}_before"))),
    }


def rank_mass_trace(
    graph: Graph, iterations: int = DEFAULT_ITERATIONS, beta: float = DEFAULT_BETA
) -> DataFrame:
    """Report ``total_rank``, ``dead_end_rank``, ``max_rank`` and ``rank_change`` per variant and iteration.

    All variants start from 1/N and iterate together. Metrics are collected while each iteration is checkpointed.
    """
    spark = graph.pages.frame.sparkSession
    trace = (
        _trace_with_blocks
        if should_use_blocks(spark, graph.shape)
        else _trace_with_dataframes
    )(graph, iterations, Damping(beta))
    metrics_schema = ", ".join(f"{name} double" for name in _trace_measures("plain"))
    return create_small_dataframe(
        spark, trace, f"variant string, iteration int, {metrics_schema}"
    )


def _trace_with_blocks(graph: Graph, iterations: int, damping: Damping) -> list[tuple]:
    lanes = {
        "plain": make_lane(None),
        "damped": make_lane(damping),
        "teleport": make_lane(damping, teleports=True),
    }
    initial_ranks = graph.pages.frame.select(
        "id", *(lit(graph.even_share).alias(variant) for variant in VARIANTS)
    )
    state, trace = None, []
    with block_walk(
        graph, lanes, initial_ranks, initial_ranks.select("id", "teleport")
    ) as walk:
        for iteration in range(1, iterations + 1):
            state, metrics_by_variant = walk.traced_step(state)
            trace += [
                (variant, iteration, *metrics.values())
                for variant, metrics in metrics_by_variant.items()
            ]
    return trace


def _trace_with_dataframes(
    graph: Graph, iterations: int, damping: Damping
) -> list[tuple]:
    uniform_rank = graph.even_share
    metric_exprs = {
        f"{variant}_{name}": expr
        for variant in VARIANTS
        for name, expr in _trace_measures(variant).items()
    }
    inflow_exprs = [
        F.sum(col("prob") * col(variant)).alias(f"{variant}_flow")
        for variant in VARIANTS
    ]
    previous_ranks = [col(variant).alias(f"{variant}_before") for variant in VARIANTS]
    plain = coalesce_zero("plain_flow").alias("plain")
    damped = (
        damping.sent * coalesce_zero("damped_flow") + damping.kept * col("damped")
    ).alias("damped")
    link_inflow = damping.sent * coalesce_zero("teleport_flow")

    vectors = graph.pages.frame.select(
        "id", "out_degree", *(lit(uniform_rank).alias(variant) for variant in VARIANTS)
    )
    dead_end_rank = graph.pages.totals["dead_ends"] * uniform_rank
    trace = []
    with propagation(graph.transitions(), graph.shape) as propagator:
        for iteration in range(1, iterations + 1) if graph.pages.rows else ():
            inflows = (
                propagator.send(vectors)
                .groupBy(col("dst").alias("id"))
                .agg(*inflow_exprs)
            )
            teleport = (
                link_inflow
                + (damping.sent * dead_end_rank + damping.kept) * uniform_rank
            ).alias("teleport")
            next_vectors = vectors.join(inflows, "id", "left").select(
                "id", "out_degree", *previous_ranks, plain, damped, teleport
            )
            vectors, metrics = propagator.checkpoint(next_vectors, **metric_exprs)
            dead_end_rank = metrics["teleport_dead_end_rank"]
            for variant in VARIANTS:
                trace.append(
                    (
                        variant,
                        iteration,
                        *(
                            metrics[name]
                            for name in metric_exprs
                            if name.startswith(variant)
                        ),
                    )
                )
    return trace


def rank_quantiles(
    ranked: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    error: float = 0.0001,
) -> DataFrame:
    """Return approximate quantiles of rank, in-degree and out-degree as ``(measure, permille, cutoff)``.

    ``error`` bounds the error in each cutoff's position, as a fraction of the page count.
    """
    measures = [RANK, "in_degree", "out_degree"]
    fractions = [permille / 1000 for permille in permilles]
    summary = ranked.agg(
        *(
            percentile_approx(
                col(name).cast("double"), fractions, round(1 / error)
            ).alias(name)
            for name in measures
        )
    )
    zipped_cutoffs = arrays_zip(lit(list(permilles)), "cutoffs")
    by_measure = summary.unpivot([], measures, "measure", "cutoffs")
    return by_measure.select(
        "measure", inline(zipped_cutoffs).alias("permille", "cutoff")
    )
