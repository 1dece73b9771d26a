"""Text file import and export for PageRank, and the jobs that run on those files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tastegraph.jobs import ranking, teleporting, transfer
from tastegraph.operators.pagerank import DEFAULT_ITERATIONS
from tastegraph.operators.rank_steps import DEFAULT_BETA, Damping, audit_inputs
from tastegraph.plans.inputs import resolve_output_dir
from tastegraph.sources import folders
from tastegraph.sources.formats import ADJACENCY, RANKS
from tastegraph.sources.tables import read_table, unpack_lines
from tastegraph.sources.text_files import read_lines, read_stage


def export_adjacency_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the crawl as adjacency list files and return the written lines."""
    links_dir = f"{resolve_output_dir(spark, out_dir)}/links"
    transfer.export_adjacency(read_table(spark, data_dir, "links"), links_dir)
    exported_df = ADJACENCY.verdicts(read_lines(spark, links_dir))
    return exported_df.selectExpr(
        "src AS page", "bigint(size(dsts)) AS out_degree", "line"
    )


def read_adjacency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load adjacency list files into a table with one row per line."""
    input_dir = unpack_lines(spark, data_dir, "link_lines")
    return transfer.load_adjacency(
        spark, input_dir, f"{resolve_output_dir(spark, out_dir)}/adjacency"
    ).frame


def read_ranks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a rank vector into a table and return the validation status of each line."""
    input_dir = unpack_lines(spark, data_dir, "rank_lines")
    transfer.load_ranks(spark, input_dir, f"{resolve_output_dir(spark, out_dir)}/ranks")
    return RANKS.verdicts(read_lines(spark, input_dir))


def uniform_ranks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a uniform initial rank vector over all pages in the link files."""
    ranks_dir = f"{resolve_output_dir(spark, out_dir)}/ranks0"
    ranking.write_uniform_ranks(
        spark, unpack_lines(spark, data_dir, "link_lines"), ranks_dir
    )
    return read_stage(spark, ranks_dir, RANKS)


def rank_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the inputs for unranked, unknown or duplicate pages before a long PageRank run."""
    adjacency_df = ADJACENCY.good_records(read_table(spark, data_dir, "link_lines"))
    ranks_df = RANKS.good_records(read_table(spark, data_dir, "rank_lines"))
    return audit_inputs(adjacency_df, ranks_df)


def unpack_ranking_input(
    spark: SparkSession, data_dir: str, out: str
) -> tuple[str, str]:
    """Stage the link files and initial ranks for the PageRank job. Return the links directory and rank path prefix."""
    for table, target_dir in (
        ("link_lines", f"{out}/links"),
        ("rank_lines", f"{out}/ranks0"),
    ):
        if folders.prepare_output_if_incomplete(spark, target_dir):
            unpack_lines(spark, data_dir, table, target_dir)
    return f"{out}/links", f"{out}/ranks"


def rank_contributions_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each link's damped rank contribution from the initial ranks."""
    root_dir = resolve_output_dir(spark, out_dir)
    links_dir, rank_prefix = unpack_ranking_input(spark, data_dir, root_dir)
    return ranking.write_contributions(
        spark, links_dir, f"{rank_prefix}0", f"{root_dir}/contributions0", Damping()
    )


def sum_ranks_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum the saved contributions and each page's retained rank to produce the next rank vector."""
    root_dir = resolve_output_dir(spark, out_dir)
    rank_contributions_job(spark, data_dir, root_dir)
    return ranking.write_rank_sums(
        spark,
        f"{root_dir}/contributions0",
        f"{root_dir}/ranks0",
        f"{root_dir}/ranks1",
        Damping(),
    )


def _run_ranking_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, damping: Damping | None
) -> DataFrame:
    links_dir, rank_prefix = unpack_ranking_input(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    ranking.run_pagerank(spark, links_dir, rank_prefix, DEFAULT_ITERATIONS, damping)
    return read_stage(spark, f"{rank_prefix}{DEFAULT_ITERATIONS}", RANKS)


def pagerank_plain_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run 30 undamped iterations on the link files, saving each rounded rank vector, and return the final ranks."""
    return _run_ranking_job(spark, data_dir, out_dir, None)


def pagerank_damped_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run 30 damped iterations on the link files, saving each rounded rank vector, and return the final ranks."""
    return _run_ranking_job(spark, data_dir, out_dir, Damping())


def pagerank_teleport_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    beta: float = DEFAULT_BETA,
    tolerance: float = teleporting.TOLERANCE,
    steps: int = teleporting.MAX_STEPS,
) -> DataFrame:
    """Validate the link and rank files, run PageRank with teleportation, and return the final ranks.

    Stops when the saved ranks converge or after ``steps`` iterations.
    """
    links_dir, rank_prefix = unpack_ranking_input(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    )
    result = teleporting.run_teleporting(
        spark, links_dir, rank_prefix, Damping(beta), tolerance, steps
    )
    ranks_df = read_stage(spark, f"{rank_prefix}{result.iterations}", RANKS)
    return ranks_df.withColumns(
        {name: lit(value) for name, value in result._asdict().items()}
    )
