"""Item-item matrices, aggregated over the users who rated both movies.

In every matrix, ``movie_a`` is the row (the movie being scored) and ``movie_b`` is the column (the rated movie).
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    sqrt,
    struct,
    unix_micros,
    when,
)

from tastegraph.operators.groups import top_k
from tastegraph.operators.joins import (
    JoinLoad,
    fits_broadcast,
    key_work,
    lookup_join,
    tiled_join,
    refine_size_bounds,
)
from tastegraph.operators.ratings import RATING_KEY, count_raters, filter_valid_rows
from tastegraph.session import MIN_TASK_FRACTION, task_rows
from tastegraph.sources.scratch import Stored, materialize, ensure_materialized

PAIR_KEY = ("movie_a", "movie_b")


def alias_pair_side(rows: DataFrame, side: str) -> DataFrame:
    """Rename all columns except ``user_id`` for side ``a`` or ``b`` of a pair, e.g. ``movie_a`` and ``rating_a``."""
    renames = {
        name: f"{name.removesuffix('_id')}_{side}"
        for name in rows.columns
        if name != "user_id"
    }
    return rows.withColumnsRenamed(renames)


def with_movie_columns(pairs: DataFrame, movies: DataFrame | Stored) -> DataFrame:
    """Add the columns of a table keyed by ``movie_id`` for both movies of each pair."""
    movies = refine_size_bounds(movies)
    for side in "ab":
        pairs = pairs if fits_broadcast(movies) else materialize(pairs).frame
        pairs = lookup_join(
            pairs,
            movies.renamed(*alias_pair_side(movies.frame, side).columns),
            [f"movie_{side}"],
        )
    return pairs


def item_pairs(
    cells: DataFrame | Stored, diagonal: bool = True, load: JoinLoad | None = None
) -> DataFrame:
    """Self-join the user-item matrix on ``user_id``, keeping pairs with ``movie_a <= movie_b``.

    Aggregate the result immediately, so that pairs are combined map-side and never stored or shuffled.
    ``cells`` must have one row per user and movie. Long histories are tiled across multiple tasks.
    """
    cells = ensure_materialized(cells).frame
    movie_a = col("movie_a")
    movie_b = col("movie_b")
    pairs = tiled_join(
        alias_pair_side(cells, "a"), alias_pair_side(cells, "b"), ["user_id"], load=load
    )
    return pairs.filter(movie_a <= movie_b if diagonal else movie_a < movie_b)


def find_oversized_histories(cells: Stored) -> tuple[Stored | None, JoinLoad | None]:
    """Return ``(user_id, stand_in)`` for histories too costly to self-join, or the full join load if there are none.

    A long history is oversized if its pair count exceeds its movies' rating count, the cost of handling it separately.
    Each is evaluated independently. The check is skipped if long histories account for under half of all pairs.
    """
    pair_counts = cells.frame.groupBy("user_id").agg(
        F.pow(F.count("*"), 2).alias("pairs")
    )
    is_long = col("pairs") > MIN_TASK_FRACTION * task_rows(pair_counts.sparkSession)
    work = key_work(sqrt("pairs"), sqrt("pairs"))
    long_pairs = when(is_long, col("pairs"))
    total, long_total, *load = pair_counts.agg(
        F.sum("pairs"), F.sum(long_pairs), F.sum(work), F.max(work)
    ).first()
    # A placeholder id must not collide with a real movie id, which can only be guaranteed for string ids.
    if (
        long_total
        and 2 * long_total >= total
        and dict(cells.frame.dtypes)["movie_id"] == "string"
    ):
        long_histories = lookup_join(
            cells.frame.select(*RATING_KEY),
            cells.derive(pair_counts.filter(is_long)),
            ["user_id"],
        )
        by_user = lookup_join(
            long_histories, cells.derive(count_raters(cells.frame)), ["movie_id"]
        ).groupBy("user_id", "pairs")
        oversized_df = by_user.agg(F.sum("raters").alias("cost")).filter(
            col("pairs") > col("cost")
        )
        placeholder_id = concat(
            lit(uuid.uuid4().hex), col("user_id").cast("string")
        ).alias("stand_in")
        if (
            oversized := materialize(oversized_df.select("user_id", placeholder_id))
        ).rows:
            return oversized, None
    return None, JoinLoad(*load)


def mirror(
    upper: DataFrame, swap_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Build a full matrix from its upper triangle. ``swap_columns`` maps extra column pairs to swap on transpose."""
    swaps = {"movie_a": "movie_b", **(swap_columns or {})}
    swaps |= {second: first for first, second in swaps.items()}
    cell = struct(*upper.columns)
    transposed = struct(
        *(col(swaps.get(name, name)).alias(name) for name in upper.columns)
    )
    on_diagonal = col("movie_a") == col("movie_b")
    return upper.select(
        inline(when(on_diagonal, array(cell)).otherwise(array(cell, transposed)))
    )


def _count_pairs(
    cells: DataFrame | Stored, count: Column, load: JoinLoad | None = None
) -> DataFrame:
    return mirror(
        item_pairs(cells, load=load).groupBy(*PAIR_KEY).agg(count.alias("pair_count"))
    )


def cooccurrence(
    cells: DataFrame | Stored, times: str | None = None, load: JoinLoad | None = None
) -> DataFrame:
    """Count the users who rated both movies as ``(movie_a, movie_b, pair_count)``, including the diagonal.

    If ``times`` names a column of per-user occurrence counts, each user contributes the product of the two counts.
    Callers that have already measured the histories can pass the self-join ``load``.
    """
    if times is None:
        return _count_pairs(cells.select(*RATING_KEY), F.count("*"), load)
    return _count_pairs(
        cells.select(*RATING_KEY, times),
        F.sum(col(f"{times}_a") * col(f"{times}_b")),
        load,
    )


def history_cooccurrence(histories: DataFrame) -> DataFrame:
    """Count pairs of entries, treating each row as a separate history even if a user has several rows.

    Histories with the same movies are deduplicated before the self-join and weighted by their frequency.
    """
    distinct = histories.groupBy(sort_array("entries.movie_id").alias("movies")).agg(
        F.count("*").alias("copies")
    )
    # The generated ids depend on row order, so materialize them before using them as a shuffle key.
    with_ids = materialize(
        distinct.withColumn("user_id", monotonically_increasing_id())
    ).frame
    entries = with_ids.select("user_id", "copies", explode("movies").alias("movie_id"))
    cells = entries.groupBy(*RATING_KEY, "copies").agg(F.count("*").alias("times"))
    return _count_pairs(cells, F.sum(col("times_a") * col("times_b") * col("copies_a")))


def normalize_rows(
    matrix: DataFrame | Stored, value: str = "pair_count", total_of: str | None = None
) -> DataFrame:
    """Add ``weight``: ``value`` divided by the per-``movie_a`` sum of ``total_of``, which defaults to ``value``."""
    matrix = ensure_materialized(matrix)
    totals = matrix.derive(
        matrix.frame.groupBy("movie_a").agg(F.sum(total_of or value).alias("row_total"))
    )
    weight = (col(value) / col("row_total")).alias("weight")
    return lookup_join(matrix.frame, totals, ["movie_a"]).select(
        *matrix.frame.columns, weight
    )


def cooccurrence_weights(
    cells: DataFrame | Stored, times: str | None = None
) -> DataFrame:
    """Return the row-normalized co-occurrence model as ``(movie_a, movie_b, pair_count, weight)``."""
    return normalize_rows(cooccurrence(cells, times))


def nearest_neighbours(matrix: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` off-diagonal cells per matrix row, with their ``position``. Ties go to the lower id."""
    return top_k(
        matrix.filter(col("movie_a") != col("movie_b")),
        ["movie_a"],
        [order_by, "movie_b"],
        k,
    )


def directional_cooccurrence(log: DataFrame) -> DataFrame:
    """Count the users who first rated ``movie_a`` strictly before ``movie_b``, adding the reverse count and weight."""
    timestamped = filter_valid_rows(log).filter(isnotnull("rated_at"))
    first_ratings = timestamped.groupBy(*RATING_KEY).agg(
        F.min(unix_micros("rated_at")).alias("time")
    )
    upper = (
        item_pairs(first_ratings, diagonal=False)
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(col("time_a") < col("time_b")).alias("pair_count"),
            count_if(col("time_a") > col("time_b")).alias("reverse_count"),
        )
    )
    return normalize_rows(
        mirror(upper, {"pair_count": "reverse_count"}).filter(col("pair_count") > 0)
    )
