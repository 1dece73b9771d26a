"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators.graph import Graph, filter_valid_links
from tastegraph.operators.ratings import (
    get_latest_ratings,
    hold_out_latest,
    rated_cells,
)
from tastegraph.sources.scratch import Stored, materialize, new_checkpoint_path
from tastegraph.sources.tables import read_table


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new checkpoint path."""
    return out_dir or new_checkpoint_path(spark, "output")


def ratings(spark: SparkSession, data_dir: str) -> Stored:
    """Load and materialize the latest rating, by arrival order, for each user and movie."""
    return materialize(
        get_latest_ratings(read_table(spark, data_dir, "ratings")).drop("rating_id")
    )


def load_cells(spark: SparkSession, data_dir: str) -> Stored:
    """Load and materialize the user-movie pairs that have a rating."""
    return materialize(rated_cells(read_table(spark, data_dir, "ratings")))


def load_train_holdout_split(
    spark: SparkSession, data_dir: str
) -> tuple[Stored, Stored]:
    """Split the current ratings into training and holdout sets, holding out each user's latest 20%."""
    return hold_out_latest(get_latest_ratings(read_table(spark, data_dir, "ratings")))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid links from the crawl."""
    return filter_valid_links(read_table(spark, data_dir, "links"))


def load_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the crawl as a graph with numeric vertex IDs."""
    return Graph.of(links(spark, data_dir))
