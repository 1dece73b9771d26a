"""Persisted current ratings and user histories."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    max_by,
    sort_array,
    struct,
    trunc,
    unix_micros,
)

from tastegraph.functions.numbers import utc_date
from tastegraph.incremental.versioned import (
    VersionedTable,
    get_pending_batches,
    aggregate_by_key,
    filter_new_keys,
)
from tastegraph.operators.ratings import (
    RATING_KEY,
    get_latest_ratings,
    filter_invalid_rows,
    filter_valid_rows,
)
from tastegraph.sources.scratch import Stored, materialize
from tastegraph.sources.tables import SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A monthly batch id is this prefix followed by the arrival time of the batch's last row.
UNTIL_PREFIX = "until-"


def split_into_monthly_batches(log: DataFrame) -> dict[str, DataFrame]:
    """Split the log by UTC month of ``received_at``, oldest first. Uses range filters to allow predicate pushdown."""
    received_micros = unix_micros("received_at")
    monthly_bounds = log.groupBy(trunc(utc_date("received_at"), "month")).agg(
        F.min(received_micros), F.max(received_micros)
    )
    batches = {}
    for _, *bounds in sorted(monthly_bounds.collect()):
        start, end = (EPOCH + timedelta(microseconds=micros) for micros in bounds)
        batches[f"{UNTIL_PREFIX}{end:%Y%m%dT%H%M%S.%fZ}"] = log.filter(
            col("received_at").between(start, end)
        )
    return batches


def _latest_rating_aggs() -> dict[str, Column]:
    return {"rating": max_by("rating", "rating_id"), "rating_id": F.max("rating_id")}


class CurrentRatings:
    """Stores the latest ``rating``, first arrival time and number of ``versions`` for each user and movie.

    Rows are deduplicated by ``rating_id``, so batches may overlap, be replayed or arrive out of order. New rows are
    committed to ``arrivals`` first and the main table then catches up, recovering from any failure in between.
    """

    SCHEMA = "user_id bigint, movie_id string, rating double, rating_id bigint, first_received_at timestamp, versions bigint"
    ARRIVALS = "rating_id bigint, user_id bigint, movie_id string, rating double, received_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        merge_aggs = {
            **_latest_rating_aggs(),
            "first_received_at": F.min("first_received_at"),
            "versions": F.sum("versions"),
        }
        self.table = VersionedTable(spark, path, self.SCHEMA, RATING_KEY, merge_aggs)
        self.arrivals = VersionedTable(
            spark, f"{path}.arrivals", self.ARRIVALS, bucket_by="rating_id"
        )
        quarantine_schema = f"{SCHEMAS['ratings']}, reason string"
        self.quarantine = VersionedTable(
            spark, f"{path}.quarantine", quarantine_schema, bucket_by="rating_id"
        )

    def catch_up(self, log: DataFrame) -> None:
        """Merge unprocessed rows in monthly batches and quarantine new invalid rows."""
        self._take_in(split_into_monthly_batches(self._new_rows(log).frame))

    def merge(self, batch_id: str, log: DataFrame) -> bool:
        """Like ``catch_up``, but as a single batch. Return False if it contains no new ratings."""
        new_ratings = self._new_rows(log)
        self._take_in({batch_id: new_ratings} if new_ratings.rows else {})
        return new_ratings.rows > 0

    def _new_rows(self, log: DataFrame) -> Stored:
        rejected = materialize(
            filter_new_keys(
                filter_invalid_rows(log).distinct(), self.quarantine, ["rating_id"]
            )
        )
        if rejected.rows:
            self.quarantine.commit(str(len(self.quarantine.batches())), rejected)
        events = filter_valid_rows(log).select(*self.arrivals.schema.names).distinct()
        return materialize(filter_new_keys(events, self.arrivals, ["rating_id"]))

    def _take_in(self, batches: Mapping[str, DataFrame | Stored]) -> None:
        # These rows are known to be new, so prefix a sequence number to keep a reused batch id from being skipped.
        for sequence_number, (name, rows) in enumerate(
            batches.items(), len(self.arrivals.batches())
        ):
            self.arrivals.commit(f"{sequence_number}-{name}", rows)
        for batch_id in get_pending_batches(self.arrivals, self.table):
            rows = self.arrivals.read_batch(batch_id).withColumnRenamed(
                "received_at", "first_received_at"
            )
            self.table.commit(
                batch_id,
                aggregate_by_key(
                    rows.withColumn("versions", lit(1)), RATING_KEY, self.table.fold
                ),
            )


class UserHistories:
    """Stores each user's current ratings as individual rows, so a batch is appended without reading existing data."""

    SCHEMA = "user_id bigint, movie_id string, rating double, rating_id bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            self.SCHEMA,
            RATING_KEY,
            _latest_rating_aggs(),
            bucket_by="user_id",
        )

    def merge(self, batch_id: str, log: DataFrame) -> bool:
        """Upsert a batch. Ratings retain their ``rating_id``, so a late-arriving row cannot overwrite a newer one."""
        return self.table.commit(batch_id, get_latest_ratings(log))

    def read(self, users: DataFrame | None = None) -> DataFrame:
        """Return ``entries`` of ``(movie_id, rating)`` sorted by movie, with count and mean, for all or given ``users``."""
        user_ids = None if users is None else users.select("user_id").distinct()
        return (
            self.table.read(user_ids)
            .groupBy("user_id")
            .agg(
                sort_array(collect_list(struct("movie_id", "rating"))).alias("entries"),
                count("*").alias("entry_count"),
                avg("rating").alias("mean_rating"),
            )
        )
