"""Offline evaluation of recommender variants on held-out ratings."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    inline,
    lit,
    max_by,
    sqrt,
    struct,
    substring_index,
    try_divide,
    year,
)

from tastegraph.functions.numbers import coalesce_zero
from tastegraph.operators.cooccurrence import PAIR_KEY
from tastegraph.operators.groups import number_rows
from tastegraph.operators.joins import lookup_join
from tastegraph.operators.parted import PartitionedScorer
from tastegraph.operators.ratings import RATING_KEY, with_user_mean
from tastegraph.operators.recommend import DEFAULT_K
from tastegraph.operators.scoring import Scorer, cooccurrence_scorer
from tastegraph.operators.similarity import cosine_scorer, item_cosine
from tastegraph.operators.timeline import MonthlyModels, get_latest_monthly_ratings
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized


def predict_neighbour_offsets(
    targets: DataFrame, ratings: Stored, scorer: Scorer
) -> DataFrame:
    """Score only the distinct user-movie pairs in ``targets``, excluding users without ratings.

    Adds ``user_mean`` and ``neighbour_offset``, the weighted sum of the user's mean-centred ratings.
    """
    means = ratings.derive(
        ratings.frame.groupBy("user_id").agg(avg("rating").alias("user_mean"))
    )
    centred = with_user_mean(ratings).withColumn(
        "rating", col("rating") - col("user_mean")
    )
    offsets = scorer.scores_at(centred, targets).withColumnRenamed(
        "score", "neighbour_offset"
    )
    joined = lookup_join(targets, means, ["user_id"]).join(
        offsets, list(RATING_KEY), "left"
    )
    return joined.withColumn("neighbour_offset", coalesce_zero("neighbour_offset"))


def compare_fill_strategies(
    train: DataFrame | Stored, held_out: DataFrame
) -> DataFrame:
    """Return ``(fill, held_out, rmse, mae, mean_error)`` for ``zero`` and user ``mean`` imputation of unrated movies."""
    train = ensure_materialized(train)
    targets = held_out.select(*RATING_KEY, "rating")
    scorer = cooccurrence_scorer(train)
    scored = predict_neighbour_offsets(targets, train, scorer).join(
        scorer.scores_at(train, targets), list(RATING_KEY), "left"
    )
    predictions = {
        "zero": coalesce_zero("score"),
        "mean": col("user_mean") + col("neighbour_offset"),
    }
    errors = {
        fill: prediction - col("rating") for fill, prediction in predictions.items()
    }
    summaries = [
        struct(
            lit(fill).alias("fill"),
            count("*").alias("held_out"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("mean_error"),
        )
        for fill, error in errors.items()
    ]
    return scored.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def count_hits(recommendations: DataFrame, held_out: DataFrame, k: int) -> DataFrame:
    """Return one row of metrics: ``users`` with held-out ratings, ``hits``, ``precision_at_k`` and ``recall_at_k``."""
    joined = held_out.select(*RATING_KEY).join(
        recommendations.select(*RATING_KEY, "position"), list(RATING_KEY), "left"
    )
    user_count = count_distinct("user_id")
    hit_count = count("position")
    return joined.agg(
        user_count.alias("users"),
        hit_count.alias("hits"),
        try_divide(hit_count, user_count * k).alias("precision_at_k"),
        try_divide(hit_count, count("*")).alias("recall_at_k"),
    )


def compare_similarities(
    train: DataFrame | Stored, held_out: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Run ``count_hits`` for the ``cooccurrence`` and ``cosine`` methods, computing the movie pairs only once."""
    train = ensure_materialized(train)
    pairs = materialize(item_cosine(train))
    scorers = {
        "cooccurrence": Scorer.normalizing(pairs, "co_raters"),
        "cosine": cosine_scorer(pairs.frame),
    }
    results = (
        count_hits(scorer.recommend(train, k), held_out, k).select(
            lit(method).alias("method"), "*"
        )
        for method, scorer in scorers.items()
    )
    return reduce(DataFrame.unionByName, results)


def _popularity_baseline_hits(
    rater_counts: DataFrame, histories: DataFrame, targets: DataFrame, k: int
) -> DataFrame:
    """Return the targets that are among the month's ``k`` most rated movies the user has not yet rated.

    No per-user list is built: a target's rank is its monthly rank minus the number of higher-ranked movies already rated.
    """
    popularity = number_rows(
        rater_counts, ["month_start"], [desc("raters"), "movie_id"]
    )
    popularity = materialize(
        popularity.select("movie_id", col("position").alias("place"))
    )
    target_ranks = materialize(
        lookup_join(targets, popularity, ["movie_id"]).select(
            "month_start", "user_id", "place"
        )
    ).frame
    history_ranks = lookup_join(histories, popularity, ["movie_id"]).select(
        *target_ranks.columns
    )
    among_targets, among_all = (
        number_rows(df, ["user_id"], ["place"]).select(
            *target_ranks.columns, col("position").alias(name)
        )
        for name, df in (
            ("among_targets", target_ranks),
            ("among_all", target_ranks.union(history_ranks)),
        )
    )
    rated_above_count = col("among_all") - col("among_targets")
    return among_targets.join(among_all, target_ranks.columns).filter(
        col("place") - rated_above_count <= k
    )


def _prefix_ids_with_month(df: DataFrame, *id_columns: str) -> DataFrame:
    """Prefix the id columns with each row's month, so that all months can be scored in one pass."""
    month = (12 * year("month_start") + F.month("month_start")).cast("string")
    return df.withColumns({name: concat_ws("/", month, name) for name in id_columns})


def _extract_month_prefix(name: str) -> Column:
    return substring_index(name, "/", 1)


def _targets_and_histories(monthly: Stored) -> tuple[DataFrame, DataFrame]:
    """Return, per ``month_start``, the movies that existing users first rated and those users' earlier ratings."""
    first_ratings = monthly.frame.groupBy(*RATING_KEY).agg(
        F.min("month").alias("month_start")
    )
    cohorts = monthly.derive(
        monthly.frame.groupBy("user_id").agg(F.min("month").alias("joined"))
    )
    targets = lookup_join(first_ratings, cohorts, ["user_id"]).filter(
        col("month_start") > col("joined")
    )
    targets = materialize(targets.drop("joined"))
    active_months = targets.derive(
        targets.frame.groupBy("user_id").agg(collect_set("month_start").alias("active"))
    )
    later_months = explode(F.filter("active", lambda month: month > col("month")))
    prior_ratings = lookup_join(monthly.frame, active_months, ["user_id"]).withColumn(
        "month_start", later_months
    )
    histories = prior_ratings.groupBy("month_start", *RATING_KEY).agg(
        max_by("rating", "rating_id").alias("rating")
    )
    return targets.frame, materialize(histories).frame


def monthly_backtest(log: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Backtest top-``k`` recommendations against each UTC month's new ratings, using only earlier data.

    A month's ``targets`` are the movies that existing users rated for the first time. Returns one row per month with
    targets and per ``method`` (``cooccurrence`` or ``popular``), with ``users``, ``hits``, precision and recall.

    The log is self-joined once regardless of its length, excluding oversized histories. Each month's weights come from
    ``MonthlyModels``, and only for the movies in the histories of that month's users.
    """
    monthly = get_latest_monthly_ratings(log)
    models, (targets, histories) = MonthlyModels(monthly), _targets_and_histories(
        monthly
    )
    scorer = PartitionedScorer(
        _prefix_ids_with_month(models.weights_for(histories), *PAIR_KEY),
        _extract_month_prefix,
    )
    recommendations = scorer.recommend(
        _prefix_ids_with_month(models.with_stand_ins(histories), *RATING_KEY), k
    )
    targets = _prefix_ids_with_month(targets, *RATING_KEY)
    histories = _prefix_ids_with_month(histories, *RATING_KEY)
    rater_counts = _prefix_ids_with_month(
        models.movies.withColumnRenamed("movie_a", "movie_id"), "movie_id"
    )

    model_hits = targets.join(recommendations, list(RATING_KEY), "left_semi")
    count_aggs = count_distinct("user_id").alias("users"), count("*").alias("targets")
    counts = targets.groupBy("month_start").agg(*count_aggs)
    hits_by_method = {
        "cooccurrence": model_hits,
        "popular": _popularity_baseline_hits(rater_counts, histories, targets, k),
    }
    for method, hits in hits_by_method.items():
        counts = counts.join(
            hits.groupBy("month_start").agg(count("*").alias(method)),
            "month_start",
            "left",
        )
    unpivoted = counts.fillna(0).unpivot(
        ["month_start", "users", "targets"], list(hits_by_method), "method", "hits"
    )
    return unpivoted.select(
        "month_start", "method", "users", "targets", "hits"
    ).withColumns(
        {
            "precision_at_k": col("hits") / (k * col("users")),
            "recall_at_k": col("hits") / col("targets"),
        }
    )
