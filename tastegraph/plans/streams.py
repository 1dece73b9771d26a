"""Streaming jobs that return their output table once all input has been processed.

By default, a job backfills by replaying an entire input table in micro-batches. Pass ``landing`` to watch a directory
for new files instead. Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tastegraph.incremental.activity import MovieActivity
from tastegraph.incremental.cooccurrence import CooccurrenceCounts
from tastegraph.incremental.crawl import (
    AdjacencyTable,
    RankedCrawl,
    compute_transition_probabilities,
)
from tastegraph.incremental.ratings import UserHistories
from tastegraph.operators.ratings import get_latest_ratings
from tastegraph.plans.inputs import resolve_output_dir
from tastegraph.sources.tables import read_table
from tastegraph.streaming import crawl, ratings, requests
from tastegraph.streaming.batches import await_all
from tastegraph.streaming.histories import ROW_COST
from tastegraph.streaming.landing import BACKFILL, Landing


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
) -> DataFrame:
    """Ingest rating files as they arrive in the landing directory."""
    output_dir = resolve_output_dir(spark, out_dir)
    with landing.open(spark, data_dir, "rating_lines", output_dir) as line_stream:
        await_all(
            *ratings.ingest_rating_files(
                line_stream,
                f"{output_dir}/ratings",
                f"{output_dir}/checkpoint",
                landing.interval,
            )
        )
    return spark.read.schema("user_id bigint, movie_id string, rating double").parquet(
        f"{output_dir}/ratings"
    )


def stream_user_histories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
) -> DataFrame:
    """Incrementally update each user's rating history and mean rating."""
    output_dir = resolve_output_dir(spark, out_dir)
    histories = UserHistories(spark, f"{output_dir}/histories")
    with landing.open(spark, data_dir, "ratings", output_dir) as rating_stream:
        await_all(
            ratings.maintain_histories(
                rating_stream, histories, f"{output_dir}/checkpoint", landing.interval
            )
        )
    return histories.read()


def stream_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
) -> DataFrame:
    """Incrementally update the co-occurrence counts."""
    output_dir = resolve_output_dir(spark, out_dir)
    model = CooccurrenceCounts(spark, f"{output_dir}/model")
    with landing.open(
        spark, data_dir, "ratings", output_dir, ROW_COST
    ) as rating_stream:
        await_all(
            ratings.maintain_cooccurrence(
                rating_stream, model, f"{output_dir}/checkpoint", landing.interval
            )
        )
    return model.counts.read()


def stream_movie_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
) -> DataFrame:
    """Track each movie's daily rating count and mean rating."""
    output_dir = resolve_output_dir(spark, out_dir)
    activity = MovieActivity(spark, f"{output_dir}/activity")
    with landing.open(spark, data_dir, "ratings", output_dir) as rating_stream:
        await_all(
            *ratings.maintain_movie_activity(
                rating_stream,
                activity,
                f"{output_dir}/late",
                f"{output_dir}/checkpoint",
                landing.interval,
            )
        )
    return activity.days.read()


def stream_answer_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
) -> DataFrame:
    """Build and save a model if none exists, then use it to serve each streamed request exactly once."""
    output_dir = resolve_output_dir(spark, out_dir)
    latest_ratings = get_latest_ratings(read_table(spark, data_dir, "ratings"))
    model = requests.ServingModel.saved_once(
        spark,
        f"{output_dir}/model",
        lambda: requests.ServingModel.build(latest_ratings),
    )
    table = requests.open_responses_table(spark, f"{output_dir}/answers")
    with landing.open(spark, data_dir, "rec_requests", output_dir) as request_stream:
        await_all(
            requests.serve_requests(
                request_stream,
                model,
                table,
                f"{output_dir}/checkpoint",
                landing.interval,
            )
        )
    return table.read()


def stream_graph_hazards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
) -> DataFrame:
    """Monitor a running crawl for dead ends (dangling nodes) and pages that link only to themselves."""
    output_dir = resolve_output_dir(spark, out_dir)
    table = crawl.open_hazards_table(spark, f"{output_dir}/pages")
    with landing.open(spark, data_dir, "links", output_dir) as link_stream:
        await_all(
            crawl.maintain_hazards(
                link_stream, table, f"{output_dir}/checkpoint", landing.interval
            )
        )
    return table.read().drop("self_links")


def stream_recrawl_adjacency(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
) -> DataFrame:
    """Update transition probabilities as recrawls replace each page's outgoing links."""
    output_dir = resolve_output_dir(spark, out_dir)
    adjacency = AdjacencyTable(spark, f"{output_dir}/adjacency")
    with landing.open(spark, data_dir, "recrawls", output_dir) as recrawl_stream:
        await_all(
            crawl.merge_fetch_stream(
                recrawl_stream, adjacency, f"{output_dir}/checkpoint", landing.interval
            )
        )
    return compute_transition_probabilities(adjacency.read())


def stream_rank_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing: Landing = BACKFILL,
    expire: bool = False,
) -> DataFrame:
    """Refresh the published PageRank vector as recrawls update the graph."""
    output_dir = resolve_output_dir(spark, out_dir)
    graph = RankedCrawl(spark, f"{output_dir}/graph", expire=expire)
    graph.load_crawl(read_table(spark, data_dir, "links"))
    with landing.open(spark, data_dir, "recrawls", output_dir) as recrawl_stream:
        await_all(
            crawl.merge_fetch_stream(
                recrawl_stream, graph, f"{output_dir}/checkpoint", landing.interval
            )
        )
    return graph.ranks.read().select("page", "page_rank")
