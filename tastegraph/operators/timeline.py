"""Point-in-time co-occurrence counts by month.

A user contributes to a movie pair once, in the first month by which both ratings have arrived. A single pass over the
pairs therefore yields every change to the matrix, and running sums give its state as of any month.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    trunc,
    try_divide,
    when,
)

from tastegraph.functions.numbers import utc_date
from tastegraph.operators.cooccurrence import (
    PAIR_KEY,
    find_oversized_histories,
    item_pairs,
    mirror,
)
from tastegraph.operators.joins import JoinLoad, lookup_join
from tastegraph.operators.ratings import RATING_KEY, filter_valid_rows
from tastegraph.sources.scratch import Stored, materialize


def get_latest_monthly_ratings(log: DataFrame) -> Stored:
    """Return ``(user_id, movie_id, month, rating_id, rating)``: the latest rating per user, movie and UTC month.

    ``totals["months"]`` lists the start date of each month that has ratings.
    """
    rows = filter_valid_rows(log).withColumn(
        "month", trunc(utc_date("received_at"), "month")
    )
    agg_exprs = F.max("rating_id").alias("rating_id"), max_by(
        "rating", "rating_id"
    ).alias("rating")
    monthly_ratings = materialize(rows.groupBy(*RATING_KEY, "month").agg(*agg_exprs))
    monthly_ratings.totals["months"] = sorted(
        row.month
        for row in monthly_ratings.frame.select("month").distinct().dropna().collect()
    )
    return monthly_ratings


def _add_running_totals(changes: DataFrame, key: list[str], **sums: str) -> DataFrame:
    """Add running ``sums`` per key in month order, and ``until``, the month of the key's next change (null if none)."""
    window = Window.partitionBy(*key).orderBy("month")
    running_totals = {
        name: F.sum(delta_col).over(window) for name, delta_col in sums.items()
    }
    return changes.withColumns({**running_totals, "until": lead("month").over(window)})


def _expand_to_monthly_snapshots(changes: DataFrame, months: Column) -> DataFrame:
    """Explode each change into one row per ``month_start`` in ``months`` at which it is the latest for its key."""
    effective_months = F.filter(
        months,
        lambda start: (col("month") < start) & (start <= coalesce("until", start)),
    )
    return changes.withColumn("month_start", explode(effective_months))


@dataclass(frozen=True)
class CooccurrenceTimeline:
    """History of the co-occurrence matrix. Each row is valid from the end of ``month`` through the start of ``until``.

    ``pairs`` has a row for each month in which a pair's count increases, with the ``added`` users and the new
    ``pair_count``. ``movies`` has a row for each month in which the matrix row of ``movie_a`` increases, with the
    ``added_total`` and the new ``row_total``, ``raters`` and ``neighbours``.
    """

    pairs: Stored
    movies: Stored
    months: list[date]

    @classmethod
    def of(cls, monthly_ratings: Stored, load: JoinLoad | None = None) -> Self:
        """Build from ``get_latest_monthly_ratings`` output, generating only as many pairs as the final matrix needs."""
        first_months = monthly_ratings.frame.groupBy(*RATING_KEY).agg(
            F.min("month").alias("month")
        )
        pairs_by_month = item_pairs(first_months, load=load).groupBy(
            *PAIR_KEY, greatest("month_a", "month_b").alias("month")
        )
        upper_triangle = _add_running_totals(
            pairs_by_month.agg(count("*").alias("added")),
            list(PAIR_KEY),
            pair_count="added",
        )
        pairs = materialize(mirror(upper_triangle))
        is_diagonal = col("movie_a") == col("movie_b")
        movie_deltas = pairs.frame.groupBy("movie_a", "month").agg(
            F.sum("added").alias("added_total"),
            F.sum(when(is_diagonal, col("added"))).alias("raters"),
            count_if(~is_diagonal & (col("added") == col("pair_count"))).alias(
                "neighbours"
            ),
        )
        movies = _add_running_totals(
            movie_deltas,
            ["movie_a"],
            row_total="added_total",
            raters="raters",
            neighbours="neighbours",
        )
        return cls(pairs, materialize(movies), monthly_ratings.totals["months"])

    def _months(self) -> Column:
        return array(*map(lit, self.months)).cast("array<date>")

    def counts_before(self, month_start: date) -> DataFrame:
        """Return ``(movie_a, movie_b, pair_count)`` for the ratings of all months before ``month_start``."""
        return _expand_to_monthly_snapshots(
            self.pairs.frame, array(lit(month_start))
        ).select(*PAIR_KEY, "pair_count")

    def movies_at_starts(self) -> DataFrame:
        """Return ``(month_start, movie_a, raters, row_total)`` for every movie rated before the start of each month."""
        return _expand_to_monthly_snapshots(self.movies.frame, self._months()).select(
            "month_start", "movie_a", "raters", "row_total"
        )

    def counts_for(self, rated_movies: DataFrame) -> DataFrame:
        """Return ``(month_start, movie_a, movie_b, pair_count)``: the matrix column for each ``(month_start, movie_id)``."""
        requested_months = rated_movies.groupBy(col("movie_id").alias("movie_b")).agg(
            collect_set("month_start").alias("wanted")
        )
        snapshots = _expand_to_monthly_snapshots(
            lookup_join(self.pairs.frame, requested_months, ["movie_b"]), col("wanted")
        )
        return snapshots.select("month_start", *PAIR_KEY, "pair_count")

    def at_later_starts(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one row per ``month_start`` after its ``month``."""
        return rows.withColumn(
            "month_start",
            explode(F.filter(self._months(), lambda start: start > col("month"))),
        )

    def drift(self) -> DataFrame:
        """Return ``(month_start, movie_id, raters, neighbours, drift)`` at each month end, for every movie rated so far.

        ``drift`` is the fraction of the movie's weight that shifted between cells during the month, and is null in its
        first month. Losses equal gains, and only cells whose count increased can gain, so only those are evaluated.
        """
        join_keys = ["movie_a", "month"]
        previous_weight = try_divide(
            col("pair_count") - col("added"), col("row_total") - col("added_total")
        )
        weight_delta = col("pair_count") / col("row_total") - previous_weight
        changed_pairs = lookup_join(
            self.pairs.frame,
            self.movies.select(*join_keys, "row_total", "added_total"),
            join_keys,
        )
        monthly_drift = changed_pairs.groupBy(*join_keys).agg(
            F.sum((weight_delta + F.abs(weight_delta)) / 2).alias("drift")
        )
        effective_months = F.filter(
            self._months(),
            lambda start: (start >= col("month"))
            & ~(start >= col("until")).eqNullSafe(True),
        )
        snapshots = self.movies.frame.join(monthly_drift, join_keys).withColumn(
            "month_start", explode(effective_months)
        )
        drift = (
            when(col("month_start") == col("month"), col("drift"))
            .otherwise(0.0)
            .alias("drift")
        )
        return snapshots.select(
            "month_start",
            col("movie_a").alias("movie_id"),
            "raters",
            "neighbours",
            drift,
        )


class MonthlyModels:
    """Weights as of the start of each month, built without generating pairs for oversized histories.

    An oversized history (see ``find_oversized_histories``) adds the same amount to a user's sums for every movie it
    contains at that point. It is therefore represented in each month's weights by one placeholder movie, using n cells
    instead of n^2, and only the regular histories go through a ``CooccurrenceTimeline``.

    ``movies`` has ``(month_start, movie_a, raters, row_total)`` for every known movie, including oversized histories.
    """

    def __init__(self, monthly_ratings: Stored):
        oversized, load = find_oversized_histories(
            monthly_ratings.derive(monthly_ratings.frame.select(*RATING_KEY).distinct())
        )
        regular_ratings = (
            monthly_ratings.derive(
                lookup_join(monthly_ratings.frame, oversized, ["user_id"], "left_anti")
            )
            if oversized
            else monthly_ratings
        )
        self._timeline = CooccurrenceTimeline.of(regular_ratings, load)
        self._members = (
            self._movies_of(oversized, monthly_ratings) if oversized else None
        )
        self.movies = self._with_giants(self._timeline.movies_at_starts())

    def _movies_of(self, oversized: Stored, monthly_ratings: Stored) -> Stored:
        grouped = lookup_join(monthly_ratings.frame, oversized, ["user_id"]).groupBy(
            "stand_in", "movie_id"
        )
        return materialize(
            self._timeline.at_later_starts(
                grouped.agg(F.min("month").alias("month"))
            ).drop("month")
        )

    def _with_giants(self, movies: DataFrame) -> DataFrame:
        if self._members is None:
            return movies
        history_key = ["month_start", "stand_in"]
        members = self._members.frame
        history_lengths = self._members.derive(
            members.groupBy(*history_key).agg(count("*").alias("length"))
        )
        contributions = lookup_join(members, history_lengths, history_key).select(
            "month_start", "movie_id", lit(1), "length"
        )
        sums = (F.sum(name).alias(name) for name in ("raters", "row_total"))
        return materialize(
            movies.union(contributions).groupBy("month_start", "movie_a").agg(*sums)
        ).frame

    def weights_for(self, histories: DataFrame) -> DataFrame:
        """Return the ``(month_start, movie_a, movie_b, weight)`` rows needed to score ``(month_start, movie_id)`` rows."""
        counts = self._timeline.counts_for(histories)
        if self._members is not None:
            counts = counts.union(
                self._members.frame.select(
                    "month_start", "movie_id", "stand_in", lit(1)
                )
            )
        joined = lookup_join(counts, self.movies, ["month_start", "movie_a"])
        return joined.select(
            "month_start",
            *PAIR_KEY,
            (col("pair_count") / col("row_total")).alias("weight")
        )

    def with_stand_ins(self, histories: DataFrame) -> DataFrame:
        """Append placeholder ``(month_start, user_id, movie_id, rating)`` rows that sum over each oversized history."""
        if self._members is None:
            return histories
        matched_ratings = lookup_join(
            histories, self._members, ["month_start", "movie_id"]
        )
        by_placeholder = matched_ratings.groupBy(
            "month_start", "user_id", col("stand_in").alias("movie_id")
        )
        return histories.unionByName(
            by_placeholder.agg(F.sum("rating").alias("rating"))
        )
