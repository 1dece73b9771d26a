"""Item-based collaborative filtering: compute scores and top-k recommendations from ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
)

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.operators.co_raters import (
    choose_cosine_scorer,
    choose_cooccurrence_scorer,
    try_co_rater_scorer,
)
from tastegraph.operators.cooccurrence import PAIR_KEY, cooccurrence_weights
from tastegraph.operators.groups import top_k
from tastegraph.operators.joins import lookup_join, tiled_join
from tastegraph.operators.ratings import (
    RATING_KEY,
    count_raters,
    dedupe_ratings,
    filter_by_users,
    with_user_mean,
)
from tastegraph.operators.scoring import RECOMMENDATION_COLUMNS, Scorer, top_k_per_user
from tastegraph.operators.walks import recommend_by_random_walk
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

DEFAULT_K = 3


def item_cf_scores(
    log: DataFrame, order_by: str | None = None, users: DataFrame | None = None
) -> DataFrame:
    """Return ``(user_id, movie_id, score)`` for every movie, rated or not, that co-occurs with one the user rated.

    Duplicate rows all count towards co-occurrence, but scoring uses only the rating that ``dedupe_ratings`` keeps.
    ``users`` limits who is scored; the model still uses all ratings. For a small set of users, no model is built.
    """
    ratings = materialize(
        dedupe_ratings(log, order_by).select(*RATING_KEY, "rating", "row_count")
    )
    target_ratings = filter_by_users(ratings, users)
    return choose_cooccurrence_scorer(
        ratings, target_ratings, times="row_count"
    ).scores(target_ratings)


def recommend_top_k(
    ratings: DataFrame | Stored,
    k: int = DEFAULT_K,
    mean_fill: bool = False,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend the top ``k`` unrated movies for each user, or only the given ``users``, based on all ratings.

    With ``mean_fill``, missing ratings are imputed with the user's mean instead of 0.
    """
    ratings = ensure_materialized(ratings)
    target_ratings = filter_by_users(ratings, users)
    scorer = choose_cooccurrence_scorer(ratings, target_ratings)
    if mean_fill:
        return scorer.recommend(
            with_user_mean(target_ratings), k, fill=col("user_mean")
        )
    return scorer.recommend(target_ratings, k)


def cosine_recommendations(
    ratings: DataFrame | Stored, k: int = DEFAULT_K, users: DataFrame | None = None
) -> DataFrame:
    """Recommend like ``recommend_top_k``, using positive cosine similarities instead of co-occurrence counts.

    For a small set of ``users``, no model is built, provided few movie pairs are rated with opposite signs.
    """
    ratings = ensure_materialized(ratings)
    target_ratings = filter_by_users(ratings, users)
    return choose_cosine_scorer(ratings, target_ratings).recommend(target_ratings, k)


def top_k_unrated(
    scores: DataFrame, ratings: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Return each user's top ``k`` unrated movies from precomputed scores."""
    unrated = scores.join(
        materialize(ratings.select(*RATING_KEY).distinct()).frame,
        list(RATING_KEY),
        "left_anti",
    )
    return top_k_per_user(unrated, k).select(*RECOMMENDATION_COLUMNS)


def explain_recommendations(
    ratings: DataFrame | Stored, k: int = DEFAULT_K, users: DataFrame | None = None
) -> DataFrame:
    """Return recommendations, each with the movie in the user's history that contributed most to its score.

    For a small set of ``users``, no model is built: only pairs of their recommended and rated movies are counted.
    """
    ratings = ensure_materialized(ratings)
    target_ratings = filter_by_users(ratings, users)
    if scorer := try_co_rater_scorer(ratings, target_ratings):
        recommendations = materialize(scorer.recommend(target_ratings, k)).frame
        model = scorer.weights_between(recommendations, target_ratings.frame)
    else:
        model = materialize(cooccurrence_weights(ratings))
        recommendations = materialize(Scorer(model).recommend(target_ratings, k)).frame
    history = target_ratings.frame.select(
        "user_id", col("movie_id").alias("movie_b"), "rating"
    )
    score_terms = lookup_join(
        tiled_join(
            history,
            recommendations.withColumnRenamed("movie_id", "movie_a"),
            ["user_id"],
        ),
        model,
        PAIR_KEY,
    )
    # Order by counts because, unlike weights, they are exact: equal contributions tie and resolve to the lower id.
    reason = struct(
        (-col("pair_count") * col("rating")).alias("largest_first"),
        col("movie_b").alias("because_movie_id"),
        col("rating").alias("because_rating"),
        (col("weight") * col("rating")).alias("contribution"),
    )
    explained = (
        score_terms.withColumnRenamed("movie_a", "movie_id")
        .groupBy(*RECOMMENDATION_COLUMNS)
        .agg(F.min(reason).alias("reason"))
    )
    return explained.select(*RECOMMENDATION_COLUMNS, "reason.*").drop("largest_first")


def requested_k() -> Column:
    """Return a request's ``k``, replacing null with ``DEFAULT_K`` and clamping negative values to 0."""
    return greatest(coalesce("k", lit(DEFAULT_K)), lit(0)).alias("k")


def get_requester_ratings(requests: DataFrame, ratings: DataFrame) -> Stored:
    """Return the ratings of users who request at least one movie, with each user's maximum requested ``k``."""
    requesters = (
        requests.filter(col("k") > 0).groupBy("user_id").agg(F.max("k").alias("k"))
    )
    return materialize(
        lookup_join(ratings.select(*RATING_KEY, "rating"), requesters, ["user_id"])
    )


def answer_requests(requests: DataFrame, ratings: DataFrame | Stored) -> DataFrame:
    """Return up to ``k`` movies per distinct request as ``(request_id, position, user_id, movie_id, score)``.

    The model uses all ratings, but only requesting users are scored, once each. Cold-start users (anonymous or without
    ratings) fall back to the most-rated movies, with a null score.
    """
    ratings = ensure_materialized(ratings)
    distinct_requests = (
        requests.select("request_id", "user_id", requested_k())
        .filter(col("k") > 0)
        .distinct()
    )
    stored_requests = materialize(distinct_requests, most=F.max("k"))
    histories = get_requester_ratings(stored_requests.frame, ratings.frame)

    recommendations = choose_cooccurrence_scorer(ratings, histories).recommend(
        histories, col("k")
    )
    personalized = lookup_join(
        stored_requests.frame, recommendations, ["user_id"]
    ).filter(col("position") <= col("k"))

    max_k = min(stored_requests.totals["most"] or 0, ratings.rows)
    popular = materialize(
        top_k(count_raters(ratings.frame), [], [desc("raters"), "movie_id"], max_k)
    )
    known_users = histories.derive(histories.frame.select("user_id").distinct())
    positions = explode(sequence(lit(1), least("k", lit(max(popular.rows, 1)))))
    cold_start_requests = lookup_join(
        stored_requests.frame, known_users, ["user_id"], "left_anti"
    ).withColumn("position", positions)
    fallback = lookup_join(cold_start_requests, popular, ["position"])
    responses = personalized.unionByName(fallback, allowMissingColumns=True)
    return responses.select("request_id", "position", "user_id", "movie_id", "score")


def random_walk_recommendations(
    cells: DataFrame | Stored,
    k: int = DEFAULT_K,
    steps: int = 3,
    restart: float = 0.2,
    users: DataFrame | None = None,
) -> DataFrame:
    """Recommend each user's top ``k`` unrated movies by the probability that a short random walk ends on them.

    Walks restart at the user's rated movies. ``users`` limits who is scored; the graph still uses all ratings.
    For a small set of users, no model is built.
    """
    return recommend_by_random_walk(cells, k, steps, restart, users)


def recommendation_coverage(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Report ``raters``, ``times_offered`` and the share of all recommendations for every rated or catalogued movie."""
    recommendation_counts = materialize(
        recommendations.groupBy("movie_id").agg(count("*").alias("times_offered")),
        offers=F.sum("times_offered"),
    )
    catalogue = movies.select("movie_id", lit(True).alias("in_catalogue"))
    all_movies = catalogue.join(count_raters(ratings), "movie_id", "full").join(
        recommendation_counts.frame, "movie_id", "left"
    )
    coverage = all_movies.select(
        "movie_id",
        isnotnull("in_catalogue").alias("in_catalogue"),
        coalesce_zero("raters"),
        coalesce_zero("times_offered"),
    )
    return coverage.withColumn(
        "offer_share",
        col("times_offered")
        / lit(recommendation_counts.totals["offers"]).cast("double"),
    )
