"""Frequent itemset and association rule mining over users' rated movies (Agrawal and Srikant, 1994).

Itemsets grow by one movie per pass, in id order. Each user history containing an itemset carries a suffix of candidate
extensions, from which infrequent ones are pruned (Zaki, 2000). A subset of a long history is therefore generated only
if its parent itemsets are frequent, and no task holds more than one history at a time.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_remove,
    col,
    collect_list,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from tastegraph.operators.joins import lookup_join
from tastegraph.operators.ratings import RATING_KEY, count_raters
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized


def find_frequent_itemsets(ratings: DataFrame | Stored, min_raters: int) -> DataFrame:
    """Return ``(movie_ids, raters)`` for every sorted itemset, of any size, with at least ``min_raters`` co-raters."""
    ratings = ensure_materialized(ratings).frame.select(*RATING_KEY)
    frequent_movies = materialize(
        count_raters(ratings).filter(col("raters") >= min_raters)
    )
    itemsets = frequent_movies.frame.select(
        array("movie_id").alias("movie_ids"), "raters"
    )
    # Keeping only frequent movies bounds each history's length by the total rating count divided by ``min_raters``.
    histories = lookup_join(
        ratings, frequent_movies, ["movie_id"], "left_semi"
    ).groupBy("user_id")
    projected = histories.agg(
        sort_array(collect_list("movie_id")).alias("later"), lit(1).alias("users")
    )
    projected = projected.withColumn("movie_ids", F.slice("later", 1, 0))
    extended_itemset = array_append("movie_ids", col("movie_id")).alias("movie_ids")
    while True:
        exploded = projected.select("*", posexplode("later").alias("place", "movie_id"))
        suffix = F.slice("later", col("place") + 2, size("later")).alias("later")
        extended = exploded.select(extended_itemset, suffix, "users").filter(
            size("later") > 0
        )
        projected = materialize(
            extended.groupBy("movie_ids", "later").agg(F.sum("users").alias("users"))
        ).frame

        candidates = projected.select(
            "movie_ids", explode("later").alias("movie_id"), "users"
        )
        support_counts = candidates.groupBy("movie_ids", "movie_id").agg(
            F.sum("users").alias("raters")
        )
        frequent = materialize(support_counts.filter(col("raters") >= min_raters))
        if not frequent.rows:
            return itemsets
        itemsets = itemsets.union(frequent.frame.select(extended_itemset, "raters"))
        extensions = frequent.frame.groupBy("movie_ids").agg(
            collect_list("movie_id").alias("extensions")
        )
        projected = lookup_join(projected, frequent.derive(extensions), ["movie_ids"])
        projected = projected.withColumn(
            "later", array_intersect("later", "extensions")
        ).drop("extensions")


def association_rules(
    ratings: DataFrame | Stored,
    min_raters: int = 10,
    min_support: float = 0.01,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules as ``(rated_movie_ids, movie_id, co_raters, confidence, lift)``.

    A rule says that users who rated ``rated_movie_ids`` (the antecedent) also rated ``movie_id`` (the consequent). It
    must hold for at least ``min_raters`` users and a ``min_support`` fraction of all users. ``confidence`` is the
    fraction of the antecedent's raters who rated the consequent, and ``lift`` divides that by the consequent's support.
    """
    ratings = ensure_materialized(ratings)
    num_users = ratings.frame.select("user_id").distinct().count()
    min_count = max(
        1, min_raters, math.ceil(Fraction(min_support).limit_denominator() * num_users)
    )
    itemsets = materialize(find_frequent_itemsets(ratings, min_count))
    candidates = itemsets.frame.withColumn(
        "movie_id", explode("movie_ids")
    ).withColumnRenamed("raters", "co_raters")
    candidates = candidates.withColumn(
        "movie_ids", array_remove("movie_ids", col("movie_id"))
    )
    rules = lookup_join(candidates, itemsets, ["movie_ids"]).withColumn(
        "confidence", col("co_raters") / col("raters")
    )
    singletons = itemsets.frame.filter(size("movie_ids") == 1).select(
        col("movie_ids")[0].alias("movie_id"), "raters"
    )
    joined = lookup_join(
        rules.filter(col("confidence") >= min_confidence).drop("raters"),
        itemsets.derive(singletons),
        ["movie_id"],
    )
    lift = (col("confidence") * num_users / col("raters")).alias("lift")
    return joined.select(
        col("movie_ids").alias("rated_movie_ids"),
        "movie_id",
        "co_raters",
        "confidence",
        lift,
    )
