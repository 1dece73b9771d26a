"""HITS (Kleinberg, 1999): mutually reinforcing hub and authority scores for the pages of a link graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastegraph.functions import hub_kernels
from tastegraph.functions.numbers import coalesce_zero
from tastegraph.operators.graph import Graph
from tastegraph.operators.link_blocks import link_blocks, should_use_blocks
from tastegraph.operators.propagation import Propagation, propagation

# Normalization does not affect convergence, so it only needs to run often enough to prevent overflow. Each step
# grows the scores by a factor smaller than the number of links.
STEPS_PER_NORMALIZATION = 5


def _sum_incoming_scores(links: Propagation, scores: DataFrame) -> DataFrame:
    return (
        links.send(scores)
        .groupBy(col("dst").alias("id"))
        .agg(F.sum("value").alias("value"))
    )


def _normalize_scores(links: Propagation, scores: DataFrame) -> DataFrame:
    checkpointed, totals = links.checkpoint(scores, value=F.sum("value"))
    return checkpointed.withColumn("value", col("value") / lit(totals["value"] or 1.0))


def _run_hits_in_blocks(graph: Graph, links: DataFrame, steps: int) -> DataFrame:
    messages = None
    with link_blocks(links, graph.pages.frame.select("id"), graph.shape) as blocks:
        for _ in range(steps):
            messages = blocks.step(
                hub_kernels.return_authorities,
                blocks.step(hub_kernels.send_hubs, messages),
            )
        scores = blocks.materialize(
            hub_kernels.scores, messages, "id bigint, hub double, authority double"
        ).frame
    hub = col("hub") / (scores.agg(F.sum("hub")).first()[0] or 1.0)
    return graph.pages.frame.join(scores, "id").select(
        "page", hub.alias("hub"), "authority"
    )


def hubs_and_authorities(graph: Graph, steps: int = 30) -> DataFrame:
    """Return ``(page, hub, authority)`` after ``steps`` HITS iterations from uniform hub scores.

    Each score column sums to 1. A step sums hub scores over the distinct links into authority scores, then sums those
    back into hub scores. Pages without in-links have authority 0, and pages without out-links have hub score 0.

    Links are stored once per direction, so each half-step is one shuffle of scores, and high-degree pages are spread
    across all tasks. A graph suited to ``LinkBlocks`` is stored only once, and authority scores are sent back along
    the same routes as the hub scores.
    """
    if steps < 1:
        raise ValueError(f"there must be at least one step, not {steps}")
    links = graph.links.frame.select("src", "dst")
    if should_use_blocks(links.sparkSession, graph.shape):
        return _run_hits_in_blocks(graph, links, steps)
    hubs = graph.pages.frame.select("id", lit(graph.even_share).alias("value"))
    with propagation(links, graph.shape) as forward, propagation(
        links.toDF("dst", "src")
    ) as backward:
        for step in range(1, steps + 1):
            authorities = _sum_incoming_scores(forward, hubs)
            authorities = (
                _normalize_scores(forward, authorities)
                if step == steps
                else forward.settle(authorities)
            )
            hubs = _sum_incoming_scores(backward, authorities)
            should_normalize = step == steps or step % STEPS_PER_NORMALIZATION == 0
            hubs = (
                _normalize_scores(backward, hubs)
                if should_normalize
                else backward.settle(hubs)
            )
    scored = graph.pages.frame.join(hubs.toDF("id", "hub"), "id", "left")
    scored = scored.join(authorities.toDF("id", "authority"), "id", "left")
    return scored.select("page", coalesce_zero("hub"), coalesce_zero("authority"))
