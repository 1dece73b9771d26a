"""Exact and approximate movie similarity measures."""

from pyspark.sql import DataFrame, SparkSession

from tastegraph.operators import (
    associations,
    close_movies,
    cooccurrence,
    similarity,
    sketches,
)
from tastegraph.operators.timeline import (
    CooccurrenceTimeline,
    get_latest_monthly_ratings,
)
from tastegraph.plans import inputs
from tastegraph.sources.tables import read_table


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity for every movie pair with a common rater."""
    return similarity.item_cosine(inputs.ratings(spark, data_dir))


def item_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation for every movie pair with a common rater."""
    return similarity.item_covariance(inputs.ratings(spark, data_dir))


def one_movie_correlations(
    spark: SparkSession, data_dir: str, movie_id: str | None = None
) -> DataFrame:
    """Correlate one movie, by default the most rated, with all others."""
    return similarity.correlations_with(inputs.ratings(spark, data_dir), movie_id)


def similar_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each movie's k nearest neighbours with their titles, for "more like this" recommendations."""
    return similarity.similar_movies(
        inputs.ratings(spark, data_dir), read_table(spark, data_dir, "movies"), k
    )


def directional_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of movies in the order in which they were rated."""
    return cooccurrence.directional_cooccurrence(read_table(spark, data_dir, "ratings"))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in each movie's weights, to help decide how often to rebuild the model."""
    return CooccurrenceTimeline.of(
        get_latest_monthly_ratings(read_table(spark, data_dir, "ratings"))
    ).drift()


def movie_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules: sets of movies whose common raters usually also rate another given movie."""
    return associations.association_rules(inputs.load_cells(spark, data_dir))


def approx_item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with high cosine similarity using an index that omits most of the long user histories."""
    return close_movies.approx_item_cosine(inputs.ratings(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs whose raters have high Jaccard similarity, estimated from compact per-movie signatures."""
    return sketches.estimate_jaccard_similarity(
        inputs.load_cells(spark, data_dir).frame
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently co-rated movie pairs without keeping a counter for every pair."""
    return sketches.find_frequent_pairs(inputs.load_cells(spark, data_dir))


def sampled_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate co-occurrence from a sample of at most 50 movies per user."""
    return sketches.estimate_cooccurrence(inputs.load_cells(spark, data_dir))
