"""Build the sparse user-by-movie matrix from the rating log.

The log has ``rating_id`` (increasing in arrival order), ``user_id``, ``movie_id`` and ``rating``. Elsewhere in the
package, ``ratings`` means one row per user and movie.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from tastegraph.functions.numbers import is_finite
from tastegraph.operators.groups import number_rows, collect_sorted_lists
from tastegraph.operators.joins import lookup_join
from tastegraph.sources.scratch import Stored, materialize

RATING_KEY = ("user_id", "movie_id")


def invalid_reason() -> Column:
    """Return the reason a log row fails validation, or null if it is valid."""
    return (
        when(isnull("user_id"), "no_user")
        .when(isnull("movie_id"), "no_movie")
        .when(~is_finite(col("rating")), "bad_rating")
    )


def filter_valid_rows(log: DataFrame) -> DataFrame:
    """Return the rows that have a user, a movie and a finite rating."""
    return log.filter(
        isnotnull("user_id") & isnotnull("movie_id") & is_finite(col("rating"))
    )


def filter_invalid_rows(log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its ``reason``."""
    return log.withColumn("reason", invalid_reason()).filter(isnotnull("reason"))


def dedupe_ratings(
    log: DataFrame, order_by: str | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Deduplicate valid rows by user and movie, keeping the row with the highest ``order_by`` (``rating`` by default).

    The columns in ``keep`` come from the same row. ``row_count`` is the number of rows before deduplication.
    """
    order_col = order_by or "rating"
    max_by_exprs = (
        max_by(name, order_col).alias(name)
        for name in ("rating", *keep)
        if name != order_col
    )
    return (
        filter_valid_rows(log)
        .groupBy(*RATING_KEY)
        .agg(
            F.max(order_col).alias(order_col),
            *max_by_exprs,
            count("*").alias("row_count")
        )
    )


def get_latest_ratings(log: DataFrame) -> DataFrame:
    """Return the latest rating for each user and movie as ``(user_id, movie_id, rating_id, rating)``."""
    return dedupe_ratings(log, "rating_id").drop("row_count")


def rated_cells(log: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs of the valid rows."""
    return filter_valid_rows(log).select(*RATING_KEY).distinct()


def count_raters(ratings: DataFrame) -> DataFrame:
    """Count the users who rated each movie, returning ``(movie_id, raters)``."""
    return ratings.groupBy("movie_id").agg(count("*").alias("raters"))


def filter_by_users(
    table: DataFrame | Stored, users: DataFrame | None
) -> DataFrame | Stored:
    """Return the rows whose ``user_id`` is in ``users``, or all rows if ``users`` is None."""
    if users is None:
        return table
    if isinstance(table, Stored):
        return materialize(filter_by_users(table.frame, users))
    return lookup_join(
        table, users.select("user_id").distinct(), ["user_id"], "left_semi"
    )


def with_user_mean(ratings: Stored, name: str = "user_mean") -> DataFrame:
    """Add a column with each user's mean rating."""
    means = ratings.frame.groupBy("user_id").agg(avg("rating").alias(name))
    return lookup_join(ratings.frame, ratings.derive(means), ["user_id"])


def user_histories(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, entries)`` with each user's sorted ``(movie_id, rating)`` structs, including duplicates."""
    return collect_sorted_lists(
        ratings, ["user_id"], struct("movie_id", "rating"), "entries"
    )


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into one ``(user_id, position, movie_id, rating)`` row per entry."""
    entries = histories.select("user_id", posexplode("entries").alias("index", "entry"))
    return entries.select(
        "user_id",
        (col("index") + 1).alias("position"),
        "entry.movie_id",
        "entry.rating",
    )


def hold_out_latest(
    ratings: DataFrame, holdout_divisor: int = 5
) -> tuple[Stored, Stored]:
    """Split into training and held-out sets, holding out the latest ``n // holdout_divisor`` of a user's n ratings."""
    numbered = number_rows(ratings, ["user_id"], [desc("rating_id")])
    is_held_out = col("position") * holdout_divisor <= col("group_size")
    split = materialize(
        numbered.select(*RATING_KEY, "rating", is_held_out.alias("is_held"))
    )
    train, held_out = (
        split.frame.filter(col("is_held") == flag).drop("is_held")
        for flag in (False, True)
    )
    return split.derive(train), split.derive(held_out)


def matrix_profile(log: DataFrame) -> DataFrame:
    """Bucket users by history length in powers of two and report how many movie pairs each bucket generates."""
    cells = materialize(dedupe_ratings(log).select(*RATING_KEY, "row_count")).frame
    num_movies = cells.select("movie_id").distinct().count()
    user_stats = cells.groupBy("user_id").agg(
        F.sum("row_count").alias("length"), count("*").alias("cells")
    )
    bucket_start = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin("length")) - 1
    )
    buckets = user_stats.groupBy(bucket_start.alias("length_from")).agg(
        count("*").alias("users"),
        F.sum("length").alias("rating_rows"),
        F.sum("cells").alias("cells"),
        F.sum(col("length") * col("length")).alias("movie_pairs"),
    )
    # The unpartitioned window is safe because there is only one row per power of two.
    total_pairs = F.sum("movie_pairs").over(Window.partitionBy())
    return buckets.withColumns(
        {
            "pair_share": col("movie_pairs") / total_pairs,
            "density": col("cells") / (col("users") * float(num_movies)),
        }
    )
