"""Track the movies each user has rated as keyed streaming state."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tastegraph.operators.ratings import RATING_KEY, filter_valid_rows

# Cap the number of movies per user, because a user's state is always read and written in full.
MAX_STATE_MOVIES = 4096

# Cost of one rating relative to a row processed in the JVM, given that Python is invoked once per user.
ROW_COST = 64

STATE_SCHEMA = "movie_ids array<string>, is_long boolean"
CHANGES_SCHEMA = (
    "user_id bigint, arrived array<string>, earlier array<string>, is_long boolean"
)


def track_history_changes(
    ratings: DataFrame, max_state_movies: int = MAX_STATE_MOVIES
) -> DataFrame:
    """Emit each user's newly and previously rated movies per micro-batch, as ``CHANGES_SCHEMA`` rows.

    Once a history exceeds ``max_state_movies``, the state keeps only the ``is_long`` flag, and incoming movies are
    passed through in chunks whether or not they are new. This bounds both state size and row size.
    Rows are pre-aggregated by user before the shuffle so that duplicates cannot overload the user's task.
    """

    def preaggregate_by_user(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by("user_id", use_threads=False)
                .aggregate([("movie_id", "distinct")])
            )
            yield from aggregated.select(
                ["user_id", "movie_id_distinct"]
            ).rename_columns(["user_id", "movies"]).to_batches()

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def build_change_row(
            new_movies: set[str], previous_movies: list[str], is_long: bool
        ) -> pd.DataFrame:
            movie_columns = {
                "arrived": [sorted(new_movies)],
                "earlier": [previous_movies],
            }
            return pd.DataFrame({"user_id": key, **movie_columns, "is_long": is_long})

        (previous_movies, is_long), new_movies = state.getOption or ([], False), set()
        known_movies = set(previous_movies)
        for chunk in chunks:
            new_movies |= set().union(*chunk["movies"]) - known_movies
            if (
                is_long := is_long
                or len(known_movies) + len(new_movies) > max_state_movies
            ):
                yield build_change_row(new_movies, [], True)
                new_movies = set()
        if is_long:
            state.update(([], True))
        elif new_movies:
            state.update((sorted(known_movies | new_movies), False))
            yield build_change_row(new_movies, list(previous_movies), False)

    movie_lists = (
        filter_valid_rows(ratings)
        .select(*RATING_KEY)
        .mapInArrow(preaggregate_by_user, "user_id bigint, movies array<string>")
    )
    by_user = movie_lists.groupBy("user_id")
    return by_user.applyInPandasWithState(
        update_state,
        CHANGES_SCHEMA,
        STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )


def explode_to_cells(changes: DataFrame, movies_column: str) -> DataFrame:
    """Explode one of the array columns in ``CHANGES_SCHEMA`` into ``(user_id, movie_id)`` rows."""
    return changes.select("user_id", explode(movies_column).alias("movie_id"))
