"""Incremental PageRank with teleportation, updated from only the changed pages (Andersen, Chung and Lang, 2006).

With uniform teleportation, the ranks are proportional to the solution of ``mass = 1 + (1 - beta) * inflow``, which
depends on neither the page count nor the dead ends. A page's ``residual`` is the right-hand side minus its current
mass. New links change only the residuals at their endpoints. A push adds a page's residual to its mass and propagates
a damped fraction of it along the page's outgoing links. The remaining residuals bound the rank error.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.operators.graph import Graph, is_dead_end
from tastegraph.operators.joins import lookup_join
from tastegraph.sources.scratch import Stored, materialize

# Each pass pushes the residuals whose magnitude is at least this fraction of the largest.
PUSHED_SHARE = 1 / 32
MAX_PASSES = 24


def _materialize_with_residual_stats(pages: DataFrame) -> Stored:
    abs_residual = F.abs("residual")
    total_mass = F.sum(col("mass") + col("residual"))
    state = pages.select("id", "page", "out_degree", "mass", "residual")
    return materialize(
        state, left=F.sum(abs_residual), largest=F.max(abs_residual), total=total_mass
    )


def messages(graph: Graph, senders: DataFrame, value: str, beta: float) -> DataFrame:
    """Return ``(id, inflow)`` for each outgoing link of ``senders``, with the link's damped share of ``value``."""
    shares = senders.select(
        col("id").alias("src"), try_divide(value, "out_degree").alias("share")
    )
    inflow = (1 - beta) * col("share") * col("link_count")
    return lookup_join(graph.links.frame, shares, ["src"]).select(
        col("dst").alias("id"), inflow.alias("inflow")
    )


def _add_inflow_to_residuals(
    pages: DataFrame, inflows: DataFrame, key: str = "id"
) -> Stored:
    joined = lookup_join(
        pages, inflows.groupBy(key).agg(F.sum("inflow").alias("inflow")), [key], "left"
    )
    return _materialize_with_residual_stats(
        joined.withColumn("residual", col("residual") + coalesce_zero("inflow"))
    )


def ranks_to_masses(graph: Graph, ranks: DataFrame, beta: float) -> Stored:
    """Compute ``mass`` and ``residual`` from the graph's pages with ``page_rank`` and ``page_rank_ahead``.

    The residual is the mass that the next iteration would add, so no propagation over the links is needed.
    """
    dead_end_rank = ranks.filter(is_dead_end()).agg(F.sum("page_rank")).first()[0] or 0
    scale = graph.pages.rows / (beta + (1 - beta) * dead_end_rank)
    mass = col("page_rank") * scale
    return _materialize_with_residual_stats(
        ranks.withColumns(
            {"mass": mass, "residual": col("page_rank_ahead") * scale - mass}
        )
    )


def apply_link_changes(
    graph: Graph, before: DataFrame, changes: DataFrame, beta: float
) -> Stored:
    """Return the masses from ``before`` with their residuals updated for the new ``graph``.

    ``changes`` holds signed transition probability deltas as ``(src, dst, prob)``, keyed by page name.
    """
    changes = materialize(changes.withColumnRenamed("src", "page"))
    inflow = ((1 - beta) * col("mass") * col("prob")).alias("inflow")
    inflows = lookup_join(before, changes, ["page"]).select(
        col("dst").alias("page"), inflow
    )
    return _add_inflow_to_residuals(
        graph.pages.frame.join(before, "page", "left").fillna(
            {"mass": 0.0, "residual": 1.0}
        ),
        inflows,
        "page",
    )


def push_residuals(
    graph: Graph, masses: Stored, tolerance: float, beta: float
) -> DataFrame | None:
    """Push residuals until the L1 rank error is within ``tolerance`` and return ``(page, page_rank, mass, residual)``.

    Return None if this does not converge within ``MAX_PASSES``; the change then requires iterating over the full graph.
    """
    for _ in range(MAX_PASSES):
        residual_norm, max_residual, total_mass = (
            masses.totals[name] or 0.0 for name in ("left", "largest", "total")
        )
        # Bound the mass that has yet to propagate. Normalizing the ranks to sum to 1 can double the error.
        if 2 * residual_norm * (1 - beta) / beta <= tolerance * total_mass:
            return masses.frame.withColumn(
                "page_rank", (col("mass") + col("residual")) / total_mass
            )
        should_push = F.abs("residual") >= PUSHED_SHARE * max_residual
        pushed = when(should_push, col("residual")).otherwise(0.0)
        updated = masses.frame.withColumns(
            {"mass": col("mass") + pushed, "residual": col("residual") - pushed}
        )
        masses = _add_inflow_to_residuals(
            updated, messages(graph, masses.frame.filter(should_push), "residual", beta)
        )
    return None
