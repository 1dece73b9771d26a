"""PageRank with teleportation over text files, for crawls with dangling nodes and spider traps.

Audits the inputs, then iterates until convergence.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, explode, lit, size, when

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.jobs.ranking import last_finished_step, save_vector, write_audit
from tastegraph.operators.graph import transition_matrix
from tastegraph.operators.propagation import propagation
from tastegraph.operators.rank_steps import Damping, dedupe_ranks
from tastegraph.sources import folders
from tastegraph.sources.formats import ADJACENCY, RANKS
from tastegraph.sources.scratch import materialize
from tastegraph.sources.text_files import read_lines, read_stage

TOLERANCE = 0.00001
MAX_STEPS = 40


class ConvergenceResult(NamedTuple):
    """The final iteration number, its L1 change in rank, and whether that change was below the tolerance."""

    iterations: int
    last_change: float
    converged: bool


def _build_restart_vector(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(page, is_dead_end, restart)``.

    ``restart`` is the positive ranks normalized to sum to 1, or a uniform distribution if there are none.
    """
    endpoints = adjacency.select("src", size("dsts") == 0).union(
        adjacency.select(explode("dsts"), lit(True))
    )
    nodes = (
        endpoints.toDF("page", "is_bare")
        .groupBy("page")
        .agg(bool_and("is_bare").alias("is_dead_end"))
    )
    weighted_nodes = nodes.join(
        dedupe_ranks(ranks.filter(col("page_rank") > 0)), "page", "left"
    )
    pages = materialize(weighted_nodes, weight=F.sum("page_rank"))
    restart = (
        coalesce_zero("page_rank") / pages.totals["weight"]
        if pages.totals["weight"]
        else lit(1 / max(pages.rows, 1))
    )
    return pages.frame.select("page", "is_dead_end", restart.alias("restart"))


def run_teleporting(
    spark: SparkSession,
    links_dir: str,
    rank_prefix: str,
    damping: Damping | None = None,
    tolerance: float = TOLERANCE,
    steps: int = MAX_STEPS,
    strict: bool = False,
) -> ConvergenceResult:
    """Run PageRank with restart weights from ``<rank_prefix>0``, writing iteration i to ``<rank_prefix>i``.

    Stops once the L1 change in rank falls below ``tolerance``, or after ``steps`` iterations. Adjacency lines with the
    same source are merged. Audit findings are written to ``<rank_prefix>-audit``, with malformed rank lines quarantined
    alongside. An interrupted run resumes from its last complete vector, which is saved losslessly.
    """
    if steps < 1:
        raise ValueError("at least one step is needed to measure a change")
    damping = damping or Damping()
    folders.write_or_verify_marker(
        spark, f"{rank_prefix}-options", f"restart={damping.kept} sent={damping.sent}"
    )
    if folders.prepare_output_if_incomplete(spark, f"{rank_prefix}-audit"):
        write_audit(spark, links_dir, f"{rank_prefix}0", f"{rank_prefix}-audit", strict)
    adjacency = materialize(read_stage(spark, links_dir, ADJACENCY)).frame
    ranks = _build_restart_vector(
        adjacency, RANKS.good_records(read_lines(spark, f"{rank_prefix}0"))
    )

    step = last_finished_step(spark, rank_prefix, steps)
    for col_name, iteration in (("before", step - 1), ("page_rank", step)):
        saved = (
            read_stage(spark, f"{rank_prefix}{iteration}", RANKS).toDF("page", col_name)
            if iteration > 0
            else None
        )
        ranks = (
            ranks.withColumn(col_name, col("restart"))
            if saved is None
            else ranks.join(saved, "page")
        )
    metric_exprs = {
        "change": coalesce(F.sum(F.abs(col("page_rank") - col("before"))), lit(0.0)),
        "stranded": coalesce(
            F.sum(when(col("is_dead_end"), col("page_rank"))), lit(0.0)
        ),
    }
    metrics = dict(zip(metric_exprs, ranks.agg(*metric_exprs.values()).first()))

    transitions = transition_matrix(
        adjacency.select("src", explode("dsts").alias("dst"))
    )
    with propagation(
        materialize(transitions.select("src", "dst", "prob")).frame
    ) as links:
        while step < steps and (step == 0 or metrics["change"] >= tolerance):
            messages = links.send(ranks.select("page", "page_rank"), "page")
            inflow = messages.groupBy(col("dst").alias("page")).agg(
                F.sum(col("prob") * col("page_rank")).alias("flow")
            )
            restart_mass = (damping.sent * metrics["stranded"] + damping.kept) * col(
                "restart"
            )
            updates = {
                "before": col("page_rank"),
                "page_rank": damping.sent * coalesce_zero("flow") + restart_mass,
            }
            next_ranks = (
                inflow.join(ranks, "page", "right").withColumns(updates).drop("flow")
            )
            (ranks, metrics), step = (
                links.checkpoint(next_ranks, **metric_exprs),
                step + 1,
            )
            save_vector(ranks, f"{rank_prefix}{step}")
    return ConvergenceResult(step, metrics["change"], metrics["change"] < tolerance)
