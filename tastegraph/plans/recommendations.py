"""Scores and recommendations from the rating log."""

from pyspark.sql import DataFrame, SparkSession

from tastegraph.jobs.user_based import run_user_based
from tastegraph.models.neighbours import NeighbourModel
from tastegraph.operators import evaluation, filling, ratings, recommend
from tastegraph.operators.recommend import DEFAULT_K
from tastegraph.operators.user_neighbours import NEIGHBOURS
from tastegraph.plans import inputs
from tastegraph.plans.inputs import resolve_output_dir
from tastegraph.sources.scratch import save_table
from tastegraph.sources.tables import read_table


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ratings, keeping the most recently received one for each user and movie."""
    return ratings.dedupe_ratings(
        read_table(spark, data_dir, "ratings"), "rating_id", keep=("rated_at",)
    )


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile matrix sparsity and pair-count skew across users, to help size a run."""
    return ratings.matrix_profile(read_table(spark, data_dir, "ratings"))


def cooccurrence_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save co-occurrence counts and weights, including duplicate rows in the counts."""
    interactions_df = ratings.dedupe_ratings(
        read_table(spark, data_dir, "ratings")
    ).drop("rating")
    return (
        NeighbourModel.counted(interactions_df, times="row_count")
        .save(f"{resolve_output_dir(spark, out_dir)}/model")
        .weights
    )


def item_cf_scores(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """For each user, score all movies that co-occur with the movies they rated."""
    return recommend.item_cf_scores(
        read_table(spark, data_dir, "ratings"), order_by="rating_id", users=users
    )


def recommend_top_k(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = DEFAULT_K,
    users: DataFrame | None = None,
) -> DataFrame:
    """Write a table of each user's top-k unrated movies by score."""
    recommendations_df = recommend.recommend_top_k(
        inputs.ratings(spark, data_dir), k, users=users
    )
    return save_table(
        recommendations_df, f"{resolve_output_dir(spark, out_dir)}/recommendations"
    ).frame


def fill_ratings(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """Impute missing ratings in the user-movie matrix using both zero fill and user-mean fill."""
    return filling.fill_ratings(inputs.ratings(spark, data_dir), users)


def mean_filled_scores(
    spark: SparkSession, data_dir: str, users: DataFrame | None = None
) -> DataFrame:
    """Score every user-movie pair, imputing missing ratings with the user's mean."""
    return filling.mean_filled_scores(inputs.ratings(spark, data_dir), users)


def mean_filled_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend using user-mean imputation, so unrated movies are not treated as disliked."""
    return recommend.recommend_top_k(
        inputs.ratings(spark, data_dir), k, mean_fill=True, users=users
    )


def cosine_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend using cosine similarity instead of co-occurrence."""
    return recommend.cosine_recommendations(inputs.ratings(spark, data_dir), k, users)


def pruned_model_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Save a model pruned to each movie's top 50 neighbours, and generate recommendations from it."""
    latest_ratings = inputs.ratings(spark, data_dir)
    return (
        NeighbourModel.pruned(latest_ratings)
        .save(f"{resolve_output_dir(spark, out_dir)}/model")
        .scorer()
        .recommend(latest_ratings, k)
    )


def random_walk_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend using a three-step random walk from each user's rated movies, to reach indirect neighbours."""
    return recommend.random_walk_recommendations(
        inputs.load_cells(spark, data_dir), k, users=users
    )


def user_cf_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    neighbours: int = NEIGHBOURS,
    k: int = DEFAULT_K,
) -> DataFrame:
    """Run user-based collaborative filtering, saving the nearest neighbours and recommendations as tables."""
    return run_user_based(
        read_table(spark, data_dir, "ratings"),
        resolve_output_dir(spark, out_dir),
        neighbours,
        k,
    )


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    users: DataFrame | None = None,
) -> DataFrame:
    """Annotate each recommendation with the user's rated movie that contributed most to its score."""
    return recommend.explain_recommendations(inputs.ratings(spark, data_dir), k, users)


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve recommendation requests, falling back to popular movies for cold-start users."""
    return recommend.answer_requests(
        read_table(spark, data_dir, "rec_requests"), inputs.ratings(spark, data_dir)
    )


def recommendation_coverage(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Report how often each movie is recommended alongside its rater count."""
    latest_ratings = inputs.ratings(spark, data_dir)
    recommendations_df = recommend.recommend_top_k(latest_ratings, k)
    return recommend.recommendation_coverage(
        recommendations_df, latest_ratings.frame, read_table(spark, data_dir, "movies")
    )


def compare_similarities(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Compare co-occurrence and cosine recommendations on the holdout set."""
    train, holdout = inputs.load_train_holdout_split(spark, data_dir)
    return evaluation.compare_similarities(train, holdout.frame, k)


def compare_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prediction error of zero and user-mean imputation on the holdout set."""
    train, holdout = inputs.load_train_holdout_split(spark, data_dir)
    return evaluation.compare_fill_strategies(train, holdout.frame)


def recommender_backtest(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_K
) -> DataFrame:
    """Backtest the recommender month by month against a popularity baseline."""
    return evaluation.monthly_backtest(read_table(spark, data_dir, "ratings"), k)
