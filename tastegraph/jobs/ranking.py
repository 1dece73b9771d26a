"""PageRank over text files: standalone jobs for the two phases of an iteration, and a resumable end-to-end job.

``damping=None`` selects undamped PageRank. Jobs fail if the output directory already exists. Malformed rank vector
lines are written to ``<output>.quarantine``; with ``strict`` they fail the job instead.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastegraph.operators import rank_steps
from tastegraph.operators.propagation import propagation
from tastegraph.operators.rank_steps import Damping
from tastegraph.sources import folders
from tastegraph.sources.formats import ADJACENCY, RANKS
from tastegraph.sources.scratch import materialize, save_table
from tastegraph.sources.text_files import (
    Quarantine,
    read_input,
    read_stage,
    write_stage,
)

logger = logging.getLogger(__name__)

# Default number of decimal places for saved rank vectors.
DEFAULT_DIGITS = 4

# Warn if the rounding error in a run's first iteration exceeds this fraction of the total rank mass.
ROUNDING_WARNING_THRESHOLD = 0.01


def _read_transitions(spark: SparkSession, links_dir: str) -> DataFrame:
    return rank_steps.adjacency_to_transitions(read_stage(spark, links_dir, ADJACENCY))


def _read_vector(
    spark: SparkSession, ranks_dir: str, out_dir: str, strict: bool
) -> DataFrame:
    return rank_steps.dedupe_ranks(
        read_input(spark, ranks_dir, RANKS, Quarantine.beside(out_dir, strict))
    )


def _write_contributions(contributions: DataFrame, out_dir: str) -> None:
    write_stage(
        contributions.select("dst", "contribution").toDF(*RANKS.columns), out_dir, RANKS
    )


def write_uniform_ranks(spark: SparkSession, links_dir: str, out_dir: str) -> None:
    """Write a uniform initial rank vector."""
    folders.require_absent(spark, out_dir)
    write_stage(
        rank_steps.uniform_ranks(read_stage(spark, links_dir, ADJACENCY)),
        out_dir,
        RANKS,
    )


def write_contributions(
    spark: SparkSession,
    links_dir: str,
    ranks_dir: str,
    out_dir: str,
    damping: Damping | None = None,
    strict: bool = False,
) -> DataFrame:
    """Distribute each page's rank across its outgoing links and write the contributions.

    Returns the written rows along with the source and probability columns, which the output files omit.
    """
    folders.require_absent(spark, out_dir)
    ranks = _read_vector(spark, ranks_dir, out_dir, strict)
    contributions = rank_steps.rank_contributions(
        _read_transitions(spark, links_dir), ranks, damping
    )
    _write_contributions(contributions, out_dir)
    return contributions


def write_rank_sums(
    spark: SparkSession,
    contributions_dir: str,
    ranks_dir: str | None,
    out_dir: str,
    damping: Damping | None = None,
    digits: int | None = DEFAULT_DIGITS,
    strict: bool = False,
) -> DataFrame:
    """Sum saved contributions and the rank retained from ``ranks_dir``, and write the next rank vector.

    Returns the written rows along with both components of each rank. Undamped PageRank does not need ``ranks_dir``.
    """
    if damping and not ranks_dir:
        raise ValueError("a damped step needs the previous vector")
    folders.require_absent(spark, out_dir)
    contributions = read_stage(spark, contributions_dir, RANKS).toDF(
        "dst", "contribution"
    )
    retained = (
        rank_steps.retained_rank(
            _read_vector(spark, ranks_dir, out_dir, strict), damping
        )
        if damping
        else None
    )
    ranks = materialize(rank_steps.sum_ranks(contributions, retained, digits)).frame
    write_stage(ranks, out_dir, RANKS)
    return ranks


def write_audit(
    spark: SparkSession,
    links_dir: str,
    ranks_dir: str,
    table_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Write and return an audit table of unranked, unknown and duplicate pages in the link and rank files."""
    folders.require_absent(spark, table_dir)
    ranks = read_input(spark, ranks_dir, RANKS, Quarantine.beside(table_dir, strict))
    findings = save_table(
        rank_steps.audit_inputs(read_stage(spark, links_dir, ADJACENCY), ranks),
        table_dir,
    )
    logger.info("%d findings in %s", findings.rows, table_dir)
    return findings.frame


def _warn_of_rounding(digits: int, mass: float | None, error: float | None) -> None:
    if mass and error > ROUNDING_WARNING_THRESHOLD * mass:
        logger.warning(
            "rounding to %d decimals changes %.0f%% of all rank in one step",
            digits,
            100 * error / mass,
        )


def save_vector(ranks: DataFrame, out_dir: str) -> None:
    """Write an iteration's rank vector, unless a previous run already completed the write."""
    if folders.prepare_output_if_incomplete(ranks.sparkSession, out_dir):
        write_stage(ranks, out_dir, RANKS)


def last_finished_step(spark: SparkSession, rank_prefix: str, steps: int) -> int:
    """Return the latest iteration up to ``steps`` with a fully written rank vector, or 0 if there is none."""
    return next(
        (
            step
            for step in range(steps, 0, -1)
            if folders.is_write_complete(spark, f"{rank_prefix}{step}")
        ),
        0,
    )


def run_pagerank(
    spark: SparkSession,
    links_dir: str,
    rank_prefix: str,
    steps: int,
    damping: Damping | None = None,
    contribution_prefix: str | None = None,
    digits: int | None = DEFAULT_DIGITS,
    strict: bool = False,
) -> int:
    """Run ``steps`` PageRank iterations starting from ``<rank_prefix>0``, writing iteration i to ``<rank_prefix>i``.

    With ``contribution_prefix``, the contributions from vector i are written to ``<contribution_prefix>i``. The job
    resumes from the last complete vector and returns that vector's iteration number. Ranks stay co-partitioned with
    the links between iterations. Vectors are saved losslessly, so a resumed run matches an uninterrupted one. This
    also requires the same damping and rounding options, which are recorded in ``<rank_prefix>-options``.
    """
    retention, outflow = (damping.kept, damping.sent) if damping else (None, 1.0)
    folders.write_or_verify_marker(
        spark,
        f"{rank_prefix}-options",
        f"kept={retention} sent={outflow} digits={digits}",
    )
    start_step = last_finished_step(spark, rank_prefix, steps)
    if start_step >= steps:
        return start_step
    logger.info("continuing from vector %d", start_step)
    if start_step:
        ranks = read_stage(spark, f"{rank_prefix}{start_step}", RANKS)
    else:
        ranks = _read_vector(spark, f"{rank_prefix}0", f"{rank_prefix}1", strict)

    with propagation(materialize(_read_transitions(spark, links_dir)).frame) as links:
        for step in range(start_step, steps):
            outflow = links.send(ranks, "page", "left").select(
                "dst", rank_steps.contribution(damping)
            )
            if contribution_prefix and folders.prepare_output_if_incomplete(
                spark, f"{contribution_prefix}{step}"
            ):
                _write_contributions(outflow, f"{contribution_prefix}{step}")
            retained = rank_steps.retained_rank(ranks, damping) if damping else None
            rank_sums = rank_steps.sum_ranks(outflow, retained, digits)
            if step == start_step and digits is not None:
                unrounded = col("received") + col("retained")
                metric_exprs = {
                    "mass": F.sum(F.abs(unrounded)),
                    "error": F.sum(F.abs(unrounded - col("page_rank"))),
                }
                rank_sums, metrics = links.checkpoint(rank_sums, **metric_exprs)
                _warn_of_rounding(digits, **metrics)
                ranks = rank_sums.select(*RANKS.columns)
            else:
                ranks = links.settle(rank_sums.select(*RANKS.columns), reused=True)
            save_vector(ranks, f"{rank_prefix}{step + 1}")
    return start_step
