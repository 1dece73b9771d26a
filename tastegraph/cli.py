"""Command-line interface: one subcommand per job, plus ``query`` and ``follow`` to run named queries."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tastegraph.incremental.cooccurrence import CooccurrenceCounts
from tastegraph.incremental.crawl import AdjacencyTable
from tastegraph.incremental.ratings import CurrentRatings
from tastegraph.jobs import ranking, recommender, teleporting, transfer, variants
from tastegraph.operators.rank_steps import Damping
from tastegraph.plans import (
    learning,
    link_files,
    link_structure,
    ranks,
    rating_files,
    recommendations,
    similarities,
    streams,
    updates,
)
from tastegraph.session import build_session
from tastegraph.sources import folders
from tastegraph.sources.scratch import scratch_scope
from tastegraph.sources.tables import create_small_dataframe
from tastegraph.streaming.landing import Landing

QUERY_MODULES = (
    rating_files,
    link_files,
    recommendations,
    similarities,
    learning,
    ranks,
    link_structure,
    updates,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _digits(text: str) -> int | None:
    return None if text == "none" else int(text)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _recommend(
    spark: SparkSession, ratings_dir: str, strict: bool = False, **stage_folders: str
) -> None:
    """Run or resume the full recommender pipeline, from rating files to score files."""
    recommender.run_recommender(
        spark, ratings_dir, recommender.StageFolders(**stage_folders), strict
    )


def _export_ratings(spark: SparkSession, log_table: str, out_dir: str) -> None:
    """Export the current ratings from a Parquet rating log as rating files."""
    transfer.export_ratings(spark.read.parquet(log_table), out_dir)


def _export_links(spark: SparkSession, links_table: str, out_dir: str) -> None:
    """Export a Parquet table of links as link files."""
    transfer.export_adjacency(spark.read.parquet(links_table), out_dir)


def _update_ratings(spark: SparkSession, log_table: str, table_dir: str) -> None:
    """Incrementally update the current ratings table from a Parquet rating log."""
    CurrentRatings(spark, table_dir).catch_up(spark.read.parquet(log_table))


def _update_counts(
    spark: SparkSession, log_table: str, model_dir: str, batch: str
) -> None:
    """Merge a named batch from a Parquet rating log into stored co-occurrence counts."""
    CooccurrenceCounts(spark, model_dir).merge(batch, spark.read.parquet(log_table))


def _update_links(
    spark: SparkSession, recrawls_table: str, table_dir: str, batch: str
) -> None:
    """Merge a named batch of crawl results into a stored adjacency table."""
    AdjacencyTable(spark, table_dir).merge(batch, spark.read.parquet(recrawls_table))


def _find_query(name: str, options: Iterable[str]) -> Callable[..., DataFrame]:
    query = get_named_queries().get(name)
    if query is None:
        raise ValueError(
            f"there is no query called {name}; the command 'list' shows them all"
        )
    if unknown := sorted(set(options) - set(inspect.signature(query).parameters)):
        raise ValueError(f"{name} does not take: {', '.join(unknown)}")
    return query


def _follow(
    spark: SparkSession,
    name: str,
    data_dir: str,
    landing_dir: str,
    out_dir: str,
    interval: str | None = None,
    **options: object,
) -> None:
    """Start or resume a streaming query on the files that arrive in LANDING_DIR."""
    _find_query(name, ["landing", *options])(
        spark, data_dir, out_dir, Landing(landing_dir, interval), **options
    )


def _query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str, **options: object
) -> None:
    """Run a named query on a directory of tables and write the result to OUT_DIR/result."""
    query = _find_query(name, options)
    if "out_dir" in inspect.signature(query).parameters:
        options["out_dir"] = out_dir
    folders.require_absent(spark, f"{out_dir}/result")
    query(spark, data_dir, **options).write.mode("errorifexists").parquet(
        f"{out_dir}/result"
    )


# Maps each command to its handler and CLI arguments, which are passed as keyword arguments.
COMMANDS = {
    "recommend": (
        _recommend,
        "ratings_dir histories counts weights scores --partials --strict",
    ),
    "recommend-by": (
        variants.run_variant,
        "ratings_dir out_dir --similarity --fill --user --strict",
    ),
    "offer": (
        variants.write_offers,
        "ratings_dir table_dir --similarity --fill --k --user --strict",
    ),
    "histories": (recommender.write_histories, "ratings_dir out_dir --strict"),
    "counts": (recommender.write_counts, "histories_dir out_dir --by-user --strict"),
    "weights": (recommender.write_weights, "counts_dir out_dir"),
    "partial-scores": (
        recommender.write_partial_scores,
        "weights_dir ratings_dir out_dir --strict",
    ),
    "sum-scores": (recommender.write_score_sums, "partials_dir out_dir"),
    "top-k": (
        recommender.write_top_k,
        "scores_dir ratings_dir table_dir --k --user --strict",
    ),
    "pagerank": (
        ranking.run_pagerank,
        "links_dir rank_prefix steps --beta --single-precision --contribution-prefix --digits --strict",
    ),
    "teleport": (
        teleporting.run_teleporting,
        "links_dir rank_prefix --beta --tolerance --steps --strict",
    ),
    "audit": (ranking.write_audit, "links_dir ranks_dir table_dir --strict"),
    "uniform-ranks": (ranking.write_uniform_ranks, "links_dir out_dir"),
    "contributions": (
        ranking.write_contributions,
        "links_dir ranks_dir out_dir --beta --single-precision --strict",
    ),
    "sum-ranks": (
        ranking.write_rank_sums,
        "contributions_dir out_dir --ranks-dir --beta --single-precision --digits --strict",
    ),
    "load-ratings": (transfer.load_ratings, "ratings_dir table_dir --strict"),
    "load-histories": (transfer.load_histories, "histories_dir table_dir --strict"),
    "load-links": (transfer.load_adjacency, "links_dir table_dir"),
    "load-ranks": (transfer.load_ranks, "ranks_dir table_dir --strict"),
    "export-ratings": (_export_ratings, "log_table out_dir"),
    "export-links": (_export_links, "links_table out_dir"),
    "update-ratings": (_update_ratings, "log_table table_dir"),
    "update-counts": (_update_counts, "log_table model_dir batch"),
    "update-links": (_update_links, "recrawls_table table_dir batch"),
    "follow": (_follow, "name data_dir landing_dir out_dir --interval --expire"),
    "query": (
        _query,
        "name data_dir out_dir --k --user --neighbours --movie-id --steps --beta --tolerance --last-build",
    ),
}

ARGUMENTS = {
    "steps": {"type": int},
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of quarantining it",
    },
    "--partials": {"help": "also write the partial scores, to this folder"},
    "--similarity": {
        "choices": variants.SIMILARITIES,
        "help": "what the weights are made from, cosine by default",
    },
    "--fill": {
        "choices": variants.FILL_STRATEGIES,
        "help": "what an unrated movie counts as, the user's mean by default",
    },
    "--user": {
        "type": int,
        "action": "append",
        "dest": "users",
        "help": "only this user; may be given again",
    },
    "--steps": {
        "type": int,
        "help": "the number of steps, or the most if there is a tolerance",
    },
    "--expire": {
        "action": "store_true",
        "help": "remove this run's rank vectors as newer ones are published",
    },
    "--by-user": {
        "action": "store_true",
        "help": "take all lines of a user as one history",
    },
    "--beta": {
        "type": float,
        "help": "the share of its rank that a page does not send along its links",
    },
    "--single-precision": {
        "action": "store_true",
        "help": "narrow beta to a 32-bit float",
    },
    "--contribution-prefix": {
        "help": "also write each step's contributions, to folders with this prefix"
    },
    "--digits": {
        "type": _digits,
        "help": f"decimals to round to, {ranking.DEFAULT_DIGITS} by default, or 'none'",
    },
    "--ranks-dir": {"default": None, "help": "the previous vector, needed with --beta"},
    "--interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "--k": {"type": int, "help": "the length of each list"},
    "--neighbours": {
        "type": int,
        "help": "the number of like-minded users to find for each user",
    },
    "--movie-id": {"help": "the movie to correlate with all others"},
    "--tolerance": {
        "type": float,
        "help": "the largest total error, or change in a step",
    },
    "--last-build": {
        "type": _instant,
        "help": "the instant, in UTC by default, from which rows count as new",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="tastegraph", description="Recommendations and link analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arg_names) in COMMANDS.items():
        summary = _get_doc_summary(handler)
        # Suppress omitted options so the handler's own defaults apply.
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS.get(arg_name, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and clean up its scratch tables on exit."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    if command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:32} {_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastegraph").setLevel(logging.INFO)
    try:
        single_precision = args.pop("single_precision", False)
        if "beta" in args and command != "query":
            args["damping"] = Damping(args.pop("beta"), single_precision)
        spark = SparkSession.getActiveSession() or build_session(
            f"tastegraph {command}"
        )
        if "users" in args:
            args["users"] = create_small_dataframe(
                spark, [(user,) for user in args["users"]], "user_id bigint"
            )
        with scratch_scope(spark):
            COMMANDS[command][0](spark, **args)
    except (FileExistsError, ValueError) as error:
        sys.exit(f"tastegraph {command}: {error}")
