"""Models trained on the rating log. Each query saves its model and returns results from the saved copy."""

from pyspark.sql import DataFrame, SparkSession

from tastegraph.models import clusters
from tastegraph.models.biases import BiasModel
from tastegraph.models.calibration import Calibration, add_blend_features
from tastegraph.models.embeddings import MovieEmbeddings
from tastegraph.models.factors import ImplicitFactors, RatingFactors
from tastegraph.models.neighbours import NeighbourModel
from tastegraph.plans import inputs
from tastegraph.sources.scratch import save_table
from tastegraph.sources.tables import read_table


def _resolve_model_dir(spark: SparkSession, out_dir: str | None) -> str:
    return f"{inputs.resolve_output_dir(spark, out_dir)}/model"


def rating_bias_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the global mean and the per-user and per-movie biases."""
    return (
        BiasModel.fit(inputs.ratings(spark, data_dir).frame)
        .save(_resolve_model_dir(spark, out_dir))
        .biases
    )


def factor_rating_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a latent factor model and predict the holdout ratings."""
    train, holdout = inputs.load_train_holdout_split(spark, data_dir)
    return (
        RatingFactors.fit(train.frame)
        .save(_resolve_model_dir(spark, out_dir))
        .predict(holdout.frame)
    )


def implicit_factor_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Fit an implicit-feedback factor model and recommend movies each user has not rated in the training set."""
    train, _ = inputs.load_train_holdout_split(spark, data_dir)
    return (
        ImplicitFactors.fit(train)
        .save(_resolve_model_dir(spark, out_dir))
        .recommend(train.frame, k)
    )


def learned_item_weights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit item-item weights by regression instead of deriving them from co-occurrence counts."""
    return (
        NeighbourModel.learned(inputs.ratings(spark, data_dir))
        .save(_resolve_model_dir(spark, out_dir))
        .weights
    )


def calibrate_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a calibration model on the holdout set to blend scores and means into predicted ratings."""
    train, holdout = inputs.load_train_holdout_split(spark, data_dir)
    return (
        Calibration.fit(add_blend_features(holdout.frame, train))
        .save(_resolve_model_dir(spark, out_dir))
        .terms
    )


def movie_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster movies by audience overlap."""
    return save_table(
        clusters.cluster_movies(inputs.load_cells(spark, data_dir)),
        _resolve_model_dir(spark, out_dir),
    ).frame


def movie_embeddings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train movie embeddings on users' ordered rating histories."""
    return (
        MovieEmbeddings.fit(read_table(spark, data_dir, "ratings"))
        .save(_resolve_model_dir(spark, out_dir))
        .vectors
    )
