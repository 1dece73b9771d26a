"""Streaming jobs that ingest rating files and update user histories, co-occurrence counts and daily activity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tastegraph.functions.numbers import MICROS_PER_DAY
from tastegraph.incremental.activity import MovieActivity
from tastegraph.incremental.cooccurrence import CooccurrenceCounts
from tastegraph.incremental.ratings import UserHistories
from tastegraph.operators.ratings import filter_valid_rows
from tastegraph.sources.formats import RATINGS
from tastegraph.sources.scratch import materialize
from tastegraph.sources.text_files import Quarantine
from tastegraph.streaming.batches import (
    append_to_parquet,
    for_each_batch,
    get_stream_id,
)
from tastegraph.streaming.histories import (
    MAX_STATE_MOVIES,
    explode_to_cells,
    track_history_changes,
)


def ingest_rating_files(
    lines: DataFrame, table_dir: str, checkpoint_dir: str, interval: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse a text stream, appending valid records to a ratings table and malformed lines to its quarantine."""
    lines = lines.toDF("line")
    return (
        append_to_parquet(
            RATINGS.good_records(lines),
            table_dir,
            f"{checkpoint_dir}/ratings",
            interval,
        ),
        append_to_parquet(
            RATINGS.bad_lines(lines),
            Quarantine.beside(table_dir).path,
            f"{checkpoint_dir}/quarantine",
            interval,
        ),
    )


def maintain_histories(
    ratings: DataFrame,
    histories: UserHistories,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming ratings into the stored user histories. Late-arriving rows are always accepted."""
    return for_each_batch(ratings, histories.merge, checkpoint_dir, interval)


def maintain_cooccurrence(
    ratings: DataFrame,
    model: CooccurrenceCounts,
    checkpoint_dir: str,
    interval: str | None = None,
    state_movies: int = MAX_STATE_MOVIES,
) -> StreamingQuery:
    """Pair each user's newly rated movies with their other movies, and add the pairs to the co-occurrence counts.

    Histories are held in keyed state, so a batch reads only its own users' histories and only appends to the model's
    history table. The job falls back to that table for histories longer than ``state_movies``, and for all users if
    another writer initialized the model, since its ratings are missing from the state. Pairs are generated in tiles,
    downstream of the stateful operator.
    """

    def merge_batch(batch_name: str, batch_df: DataFrame) -> None:
        changes = materialize(batch_df, long=count_if("is_long"))
        short_histories, long_histories = (
            changes.frame.filter(col("is_long") == is_long) for is_long in (False, True)
        )
        if not all(
            get_stream_id(committed_batch) == get_stream_id(batch_name)
            for committed_batch in model.histories.batches()
        ):
            model.merge_cells(
                batch_name, explode_to_cells(changes.frame, "arrived").distinct()
            )
            return
        untracked_cells = (
            explode_to_cells(long_histories, "arrived").distinct()
            if changes.totals["long"]
            else None
        )
        model.merge_known(
            batch_name,
            explode_to_cells(short_histories, "arrived"),
            explode_to_cells(short_histories, "earlier"),
            untracked_cells,
        )

    return for_each_batch(
        track_history_changes(ratings, state_movies),
        merge_batch,
        checkpoint_dir,
        interval,
    )


def maintain_movie_activity(
    ratings: DataFrame,
    activity: MovieActivity,
    late_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Update daily activity, counting each ``rating_id`` once. Rows over a day late are written to ``late_dir``.

    Lateness is computed from each row's own timestamps. A watermark would make it depend on batch boundaries, and one
    device with a clock that runs ahead would cause all other devices' rows to be dropped.
    """
    valid_ratings = filter_valid_rows(ratings).filter(isnotnull("rated_at"))
    is_late = unix_micros("received_at") - unix_micros("rated_at") > MICROS_PER_DAY
    return (
        for_each_batch(
            valid_ratings.filter(~is_late),
            activity.merge,
            f"{checkpoint_dir}/daily",
            interval,
        ),
        append_to_parquet(
            valid_ratings.filter(is_late), late_dir, f"{checkpoint_dir}/late", interval
        ),
    )
