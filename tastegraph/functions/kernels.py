"""NumPy and Arrow kernels that run inside Spark tasks, each on one block of bounded size."""

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of products computed per chunk, sized to keep temporary arrays in the CPU cache.
RUN_LENGTH = 2**16

# Aggregate into a dense array unless the ratio of cells to products exceeds this threshold.
DENSE_SPAN_RATIO = 16

# Up to this many movies, random walks are faster as dense matrix products. The matrix takes at most 32 MiB per task.
DENSE_MOVIES = 2048

# Up to this k, it is faster to preselect the top scores before sorting.
SMALL_TOP_K = 20


class PackedWeights(NamedTuple):
    """Movie-to-movie weights in compressed sparse row (CSR) format, one row per rated movie.

    ``movies`` is sorted bytewise, so index order matches id order. ``masses`` holds each movie's mass, 1 by default.
    """

    movies: pa.Array
    starts: np.ndarray
    candidates: np.ndarray
    weights: np.ndarray
    masses: np.ndarray


def pack_weights(weights: pa.Table) -> PackedWeights:
    """Pack ``(movie_a, movie_b, weight)`` as CSR. ``movie_b`` is the rated movie; ``movie_a`` may have a ``mass``."""
    ids = pa.chunked_array(
        weights["movie_a"].chunks + weights["movie_b"].chunks, weights["movie_a"].type
    )
    movies = ids.unique().sort()
    rated_idx = pc.index_in(weights["movie_b"], movies).to_numpy()
    order = np.argsort(rated_idx, kind="stable")
    candidates = pc.index_in(weights["movie_a"], movies).to_numpy()
    masses = np.ones(len(movies))
    if "mass" in weights.column_names:
        masses[candidates] = weights["mass"].to_numpy()
    starts = np.searchsorted(rated_idx[order], np.arange(len(movies) + 1))
    return PackedWeights(
        movies, starts, candidates[order], weights["weight"].to_numpy()[order], masses
    )


class _Ratings(NamedTuple):
    """A block's ratings for movies present in the model, sorted by user. ``users`` has one row per user."""

    users: pa.Table
    user: np.ndarray
    movie: np.ndarray
    rating: np.ndarray

    def only(self, rows: np.ndarray | slice) -> "_Ratings":
        return self._replace(
            user=self.user[rows], movie=self.movie[rows], rating=self.rating[rows]
        )


def _index_ratings(block: pa.Table, model: PackedWeights) -> _Ratings:
    block = block.append_column("movie", pc.index_in(block["movie_id"], model.movies))
    block = block.filter(pc.is_valid(block["movie"])).sort_by(
        [("user_id", "ascending"), ("movie", "ascending")]
    )
    user = (
        pc.index_in(block["user_id"], block["user_id"].unique())
        .to_numpy()
        .astype(np.int64)
    )
    first_rows = np.flatnonzero(np.diff(user, prepend=-1))
    return _Ratings(
        block.take(first_rows),
        user,
        block["movie"].to_numpy(),
        block["rating"].to_numpy(),
    )


def _sum_by_cell(
    cells: np.ndarray, values: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    if num_cells > DENSE_SPAN_RATIO * len(cells):
        unique_cells, inverse = np.unique(cells, return_inverse=True)
        return unique_cells, np.bincount(inverse, values, len(unique_cells))
    is_present = np.zeros(num_cells, dtype=bool)
    is_present[cells] = True
    unique_cells = np.flatnonzero(is_present)
    return unique_cells, np.bincount(cells, values, num_cells)[unique_cells]


def _score_user_chunks(
    ratings: _Ratings, model: PackedWeights
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(user, movie, score, is_rated)`` arrays sorted by user and movie, never splitting a user across chunks."""
    num_movies = len(model.movies)
    fan_out = model.starts[ratings.movie + 1] - model.starts[ratings.movie]
    product_offsets = np.cumsum(fan_out) - fan_out
    chunk_ids = (
        product_offsets[np.searchsorted(ratings.user, ratings.user)] // RUN_LENGTH
    )
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
    fill = ratings.users["fill"].to_numpy()
    for rows in map(slice, bounds, bounds[1:]):
        user = ratings.user[rows]
        movie = ratings.movie[rows]
        count = fan_out[rows]
        row_start = (user - user[0]) * num_movies
        entries = np.arange(count.sum()) + np.repeat(
            model.starts[movie] - (np.cumsum(count) - count), count
        )
        cells, sums = _sum_by_cell(
            np.repeat(row_start, count) + model.candidates[entries],
            np.repeat(ratings.rating[rows] - fill[user], count)
            * model.weights[entries],
            row_start[-1] + num_movies,
        )
        row = cells // num_movies
        rated_cells = row_start + movie
        cell_idx = np.searchsorted(cells, rated_cells)
        is_rated = np.zeros(len(cells), dtype=bool)
        is_rated[
            cell_idx[np.searchsorted(cells, rated_cells, side="right") > cell_idx]
        ] = True
        yield row + user[0], cells - row * num_movies, sums + fill[user[0] :][
            row
        ], is_rated


def all_scores(block: pa.Table, model: PackedWeights) -> Iterator[pa.RecordBatch]:
    """Score every movie reachable through the weights from ``(user_id, movie_id, rating, fill)`` rows."""
    ratings = _index_ratings(block, model)
    user_ids = ratings.users["user_id"].combine_chunks()
    for user, movie, score, _ in _score_user_chunks(ratings, model):
        yield pa.record_batch(
            {
                "user_id": user_ids.take(user),
                "movie_id": model.movies.take(movie),
                "score": score,
            }
        )


def large_scores(block: pa.Table, model: PackedWeights) -> Iterator[pa.RecordBatch]:
    """Like ``all_scores``, but yield only unrated movies that score above the user's ``cutoff``.

    Also yield one row per user with a null ``movie_id`` and the sum of ``score**2 / mass`` over all scored movies.
    """
    ratings = _index_ratings(block, model)
    user_ids = ratings.users["user_id"].combine_chunks()
    cutoff = ratings.users["cutoff"].to_numpy()
    for user, movie, score, is_rated in _score_user_chunks(ratings, model):
        is_selected = (score > cutoff[user]) & ~is_rated
        user_starts = np.flatnonzero(np.diff(user, prepend=-1))
        null_movie_ids = pa.nulls(len(user_starts), model.movies.type)
        yield pa.record_batch(
            {
                "user_id": user_ids.take(
                    np.concatenate([user[is_selected], user[user_starts]])
                ),
                "movie_id": pa.concat_arrays(
                    [model.movies.take(movie[is_selected]), null_movie_ids]
                ),
                "score": np.concatenate(
                    [
                        score[is_selected],
                        np.add.reduceat(
                            score * score / model.masses[movie], user_starts
                        ),
                    ]
                ),
            }
        )


def _find_rated_cells(
    cells: np.ndarray, ratings: _Ratings, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match ratings to a chunk's sorted ``cells`` and return the matching indices into ``cells`` and ``ratings``."""
    start, end = (
        np.searchsorted(ratings.user, [cells[0] // width, cells[-1] // width + 1])
        if len(cells)
        else (0, 0)
    )
    rated_cells = ratings.user[start:end] * width + ratings.movie[start:end]
    cell_idx = np.searchsorted(cells, rated_cells)
    matched_rows = np.flatnonzero(
        np.searchsorted(cells, rated_cells, side="right") > cell_idx
    )
    return cell_idx[matched_rows], start + matched_rows


def wanted_scores(block: pa.Table, model: PackedWeights) -> Iterator[pa.RecordBatch]:
    """Like ``all_scores``, but yield only the user-movie pairs that have a null ``rating`` in the block."""
    indexed = _index_ratings(block, model)
    ratings, requested = (
        indexed.only(np.isnan(indexed.rating) == is_requested)
        for is_requested in (False, True)
    )
    user_ids = indexed.users["user_id"].combine_chunks()
    num_movies = len(model.movies)
    for user, movie, score, _ in _score_user_chunks(ratings, model):
        matched_idx, _ = _find_rated_cells(
            user * num_movies + movie, requested, num_movies
        )
        ids = {
            "user_id": user_ids.take(user[matched_idx]),
            "movie_id": model.movies.take(movie[matched_idx]),
        }
        yield pa.record_batch({**ids, "score": score[matched_idx]})


def _top_k_mask(user: np.ndarray, value: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the rows with each user's ``count`` largest distinct values, using ``count`` linear passes."""
    starts = np.flatnonzero(np.diff(user, prepend=-1))
    sizes = np.diff(starts, append=len(user))
    remaining = value.copy()
    for _ in range(count):
        remaining[
            remaining == np.repeat(np.maximum.reduceat(remaining, starts), sizes)
        ] = -np.inf
    return remaining == -np.inf


def best_scores(
    block: pa.Table, model: PackedWeights, digits: int
) -> Iterator[pa.RecordBatch]:
    """Like ``all_scores``, but yield only each user's top ``wanted`` unrated movies, ranked in ``position``."""
    ratings = _index_ratings(block, model)
    return _select_top_scores(
        _score_user_chunks(ratings, model), ratings.users, model, digits
    )


def _dense_random_walk(
    seeds: _Ratings, model: PackedWeights, steps: int, restart: float
) -> Iterator[tuple]:
    num_movies = len(model.movies)
    num_users = len(seeds.users)
    transitions = np.zeros((num_movies, num_movies))
    np.add.at(
        transitions,
        (np.repeat(np.arange(num_movies), np.diff(model.starts)), model.candidates),
        model.weights,
    )
    for start in range(0, num_users, chunk_size := max(1, RUN_LENGTH // num_movies)):
        chunk = seeds.only(
            slice(*np.searchsorted(seeds.user, [start, start + chunk_size]))
        )
        scores = seed_scores = np.zeros(
            (min(chunk_size, num_users - start), num_movies)
        )
        seed_scores[chunk.user - start, chunk.movie] = chunk.rating
        for _ in range(steps):
            scores = (1 - restart) * (scores @ transitions) + restart * seed_scores
        user, movie = np.nonzero(scores)
        yield start + user, movie, scores[user, movie], seed_scores[user, movie] > 0


def best_walks(
    block: pa.Table, model: PackedWeights, steps: int, restart: float, digits: int
) -> Iterator[pa.RecordBatch]:
    """Like ``best_scores``, but score by random walk with restart.

    Each step propagates the scores through the weights, then applies ``(1 - restart) * scores + restart * ratings``.
    Each chunk of users completes all steps before the next starts, so the movies reached by all users are never in
    memory at once. Weights and ratings must be positive.
    """
    seeds = _index_ratings(block, model)
    num_movies = len(model.movies)

    def run_sparse_walk(
        state: _Ratings, remaining_steps: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for user, movie, propagated, _ in _score_user_chunks(state, model):
            cell_idx, seed_rows = _find_rated_cells(
                user * num_movies + movie, seeds, num_movies
            )
            score = (1 - restart) * propagated
            is_rated = np.zeros(len(user), dtype=bool)
            score[cell_idx] += restart * seeds.rating[seed_rows]
            is_rated[cell_idx] = True
            if remaining_steps == 1:
                yield user, movie, score, is_rated
            else:
                yield from run_sparse_walk(
                    seeds._replace(user=user, movie=movie, rating=score),
                    remaining_steps - 1,
                )

    chunks = (
        _dense_random_walk(seeds, model, steps, restart)
        if num_movies <= DENSE_MOVIES
        else run_sparse_walk(seeds, steps)
    )
    return _select_top_scores(chunks, seeds.users, model, digits)


def _select_top_scores(
    chunks: Iterable[tuple], users: pa.Table, model: PackedWeights, digits: int
) -> Iterator[pa.RecordBatch]:
    user_ids = users["user_id"].combine_chunks()
    limits = users["wanted"].to_numpy()
    for user, movie, score, is_rated in chunks:
        rounded = np.where(is_rated, -np.inf, np.rint(score * 10.0**digits))
        is_eligible = ~is_rated
        if (
            len(user)
            and (max_limit := limits[user[0] : user[-1] + 1].max()) <= SMALL_TOP_K
        ):
            is_eligible &= _top_k_mask(user, rounded, max_limit)
        user = user[is_eligible]
        movie = movie[is_eligible]
        score = score[is_eligible]
        order = np.lexsort((-rounded[is_eligible], user))
        position = np.arange(1, len(user) + 1) - np.searchsorted(user, user)
        within_limit = position <= limits[user]
        top_idx = order[within_limit]
        yield pa.record_batch(
            {
                "user_id": user_ids.take(user[top_idx]),
                "position": position[within_limit].astype(np.int32),
                "movie_id": model.movies.take(movie[top_idx]),
                "score": score[top_idx],
                "wanted": limits[user[top_idx]],
            }
        )


def _factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ids in order of first appearance and each row's index into them."""
    distinct = ids.unique()
    return distinct, pc.index_in(ids, distinct).to_numpy().astype(np.int64)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def find_nearest_users(
    tile: pa.Table, num_candidates: int, k: int, digits: int
) -> pa.Table:
    """Return ``(user_id, neighbour_id, similarity)`` for each query user's top ``k`` indexed users by positive cosine.

    The tile holds complete histories as ``(user_id, movie_id, rating, squares, is_introduced)``, with a null flag for
    query users. An inverted index of the flagged ratings selects up to ``num_candidates`` candidates per query user,
    which are then reranked by exact cosine similarity over all their ratings.
    """
    indexed = tile.filter(tile["is_introduced"].is_valid()).sort_by("user_id")
    (indexed_ids, indexed_user), (movie_ids, movie) = _factorize_ids(
        indexed["user_id"]
    ), _factorize_ids(indexed["movie_id"])
    rating = indexed["rating"].to_numpy()
    sq_norms = indexed["squares"].to_numpy()
    starts = np.searchsorted(indexed_user, np.arange(len(indexed_ids) + 1))
    posting_rows = np.flatnonzero(indexed["is_introduced"])
    posting_rows = posting_rows[np.argsort(movie[posting_rows], kind="stable")]
    posting_offsets = np.searchsorted(
        movie[posting_rows], np.arange(len(movie_ids) + 1)
    )
    posting_users = indexed_user[posting_rows]
    posting_weights = (rating / np.sqrt(sq_norms))[posting_rows]

    queries = tile.filter(
        pc.field("is_introduced").is_null() & pc.field("movie_id").isin(movie_ids)
    ).sort_by("user_id")
    (query_ids, query_user), query_movie = (
        _factorize_ids(queries["user_id"]),
        pc.index_in(queries["movie_id"], movie_ids).to_numpy(),
    )
    query_rating = queries["rating"].to_numpy()
    query_sq_norms = queries["squares"].to_numpy()
    self_idx = pc.index_in(query_ids, indexed_ids).fill_null(-1).to_numpy()
    bounds = np.searchsorted(query_user, np.arange(len(query_ids) + 1))
    scale = 10.0**digits
    query_weights = query_rating / np.sqrt(query_sq_norms)
    sums = np.zeros(len(indexed_ids))
    query_vector = np.zeros(len(movie_ids))

    def select_candidates(user: int, rows: slice) -> np.ndarray:
        postings = [
            slice(posting_offsets[idx], posting_offsets[idx + 1])
            for idx in query_movie[rows]
        ]
        candidates = hits = np.concatenate([posting_users[span] for span in postings])
        np.add.at(
            sums,
            hits,
            np.concatenate(
                [
                    posting_weights[span] * weight
                    for span, weight in zip(postings, query_weights[rows])
                ]
            ),
        )
        # A user appears at most once in each movie's posting list, so this many hits cover enough distinct users.
        if len(hits) > (required_hits := (num_candidates + 1) * len(postings)):
            hit_scores = sums[hits]
            candidates = hits[
                hit_scores
                >= np.partition(hit_scores, -required_hits)[-required_hits] - 1 / scale
            ]
        candidates = np.sort(candidates[candidates != self_idx[user]])
        candidates = candidates[np.diff(candidates, prepend=-1) > 0]
        order = np.argsort(-np.rint(sums[candidates] * scale), kind="stable")
        sums[hits] = 0
        return candidates[order[:num_candidates]]

    neighbours = np.full((len(query_ids), k), -1)
    cosines = np.zeros((len(query_ids), k))
    for user, rows in enumerate(map(slice, bounds, bounds[1:])):
        candidates = select_candidates(user, rows)
        lengths = starts[candidates + 1] - starts[candidates]
        candidate_rows = spans(starts[candidates], lengths)
        query_vector[query_movie[rows]] = query_rating[rows]
        dots = np.add.reduceat(
            query_vector[movie[candidate_rows]] * rating[candidate_rows],
            np.cumsum(lengths) - lengths,
        )
        query_vector[query_movie[rows]] = 0
        candidates, exact_cosines = (
            candidates[dots > 0],
            (dots / np.sqrt(query_sq_norms[rows.start] * sq_norms[starts[candidates]]))[
                dots > 0
            ],
        )
        top_idx = np.lexsort((candidates, -np.rint(exact_cosines * scale)))[:k]
        neighbours[user, : len(top_idx)], cosines[user, : len(top_idx)] = (
            candidates[top_idx],
            exact_cosines[top_idx],
        )
    valid_idx = np.nonzero(neighbours >= 0)
    ids = {
        "user_id": query_ids.take(valid_idx[0]),
        "neighbour_id": indexed_ids.take(neighbours[valid_idx]),
    }
    return pa.table({**ids, "similarity": cosines[valid_idx]})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def top_k_dot_products(users: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` movies by dot product, excluding those in their ``seen`` list.

    Ties are broken by ascending movie id.
    """
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    movies = movies.sort_by("movie_id")
    if len(users) and len(movies):
        movie_ids = movies["movie_id"].combine_chunks()
        movie_vectors = _to_matrix(movies["vector"])
        chunk_size = max(1, RUN_LENGTH // len(movies))
        k = min(k, len(movies))
        for start in range(0, len(users), chunk_size):
            chunk = users.slice(start, chunk_size)
            seen = chunk["seen"].combine_chunks()
            scores = _to_matrix(chunk["vector"]) @ movie_vectors.T
            seen_by = np.repeat(
                np.arange(len(chunk)), pc.list_value_length(seen).to_numpy()
            )
            scores[seen_by, pc.index_in(seen.flatten(), movie_ids).to_numpy()] = -np.inf
            cutoff = np.partition(scores, -k, axis=1)[:, [-k]]
            is_above = scores > cutoff
            is_tied = (scores == cutoff) & (scores > -np.inf)
            user, movie = np.nonzero(
                is_above
                | (
                    is_tied
                    & (
                        is_tied.cumsum(axis=1)
                        <= k - is_above.sum(axis=1, keepdims=True)
                    )
                )
            )
            results.append((user + start, movie, scores[user, movie]))
    user, movie, score = map(np.concatenate, zip(*results))
    user_id = users["user_id"].take(user)
    movie_id = movies["movie_id"].take(movie)
    return pa.table({"user_id": user_id, "movie_id": movie_id, "score": score})


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel()
    )


def gram_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Gram matrix of one partition's vectors, flattened into ``(place, value)`` rows."""
    matrices = (_to_matrix(batch["vector"]) for batch in batches if len(batch))
    gram = np.ravel(sum((vectors.T @ vectors for vectors in matrices), 0.0))
    yield pa.record_batch({"place": np.arange(len(gram)), "value": gram})


def attach_vectors(ratings: pa.Table, factors: pa.Table) -> Iterator[pa.Table]:
    """Yield each contiguous ``group`` of ratings, joined on ``other`` to the ``vector`` column of ``factors``."""
    factor_idx = pc.index_in(
        ratings["other"], factors["other"].combine_chunks()
    ).to_numpy()
    vectors = factors["vector"].combine_chunks()
    bounds = np.flatnonzero(np.diff(ratings["group"].to_numpy(), prepend=-1))
    for rows in map(slice, bounds, [*bounds[1:], len(ratings)]):
        yield ratings[rows].append_column("vector", vectors.take(factor_idx[rows]))


def build_normal_equations(ratings: pa.Table, confidence: float | None) -> pa.Table:
    """Aggregate ``(id, shards, rating, vector)`` rows into least-squares sufficient statistics ``(id, shards, sums)``.

    ``sums`` holds the sum of weighted outer products, the sum of vectors times their targets, and the rating count.
    Partial sums for an id are additive. With ``confidence`` (implicit feedback), every target is 1 and each rating
    adds ``confidence * rating`` to its weight.
    """
    ratings = ratings.sort_by("id")
    id_codes = pc.index_in(ratings["id"], ratings["id"].unique()).to_numpy()
    vectors = _to_matrix(ratings["vector"])
    rating = ratings["rating"].to_numpy()[:, None]
    weight, target = (
        (1, rating)
        if confidence is None
        else (confidence * rating, 1 + confidence * rating)
    )
    augmented = np.hstack([weight * vectors, target])
    sums = np.zeros((id_codes[-1] + 1, augmented.shape[1], vectors.shape[1]))
    chunk_size = max(1, RUN_LENGTH // sums[0].size)
    for start in range(0, len(id_codes), chunk_size):
        rows = slice(start, start + chunk_size)
        id_starts = np.flatnonzero(np.diff(id_codes[rows], prepend=-1))
        sums[id_codes[rows][id_starts]] += np.add.reduceat(
            augmented[rows, :, None] * vectors[rows, None, :], id_starts
        )
    ids = ratings.select(["id", "shards"]).take(
        np.flatnonzero(np.diff(id_codes, prepend=-1))
    )
    return ids.append_column(
        "sums",
        _to_list_array(
            np.column_stack([sums.reshape(len(sums), -1), np.bincount(id_codes)])
        ),
    )


def sum_partial_equations(parts: pa.Table) -> pa.Table:
    """Sum partial normal equations into one ``(id, sums)`` row per id."""
    if not len(parts):
        return parts
    ids, id_codes = _factorize_ids(parts["id"])
    order = np.argsort(id_codes, kind="stable")
    sums = np.add.reduceat(
        _to_matrix(parts["sums"])[order],
        np.flatnonzero(np.diff(id_codes[order], prepend=-1)),
    )
    return pa.table({"id": ids, "sums": _to_list_array(sums)})


def build_other_side_equations(
    fitted_groups: Iterable[tuple[pa.Table, pa.Table]], confidence: float | None
) -> pa.Table:
    """Build ``(id, sums)`` for the ``other`` ids from rating groups paired with their ``(id, vector)`` factors."""
    acc = []
    for ratings, factors in fitted_groups:
        vectors = factors["vector"].take(
            pc.index_in(ratings["id"], factors["id"].combine_chunks())
        )
        transposed = {
            "id": ratings["other"],
            "shards": ratings["shards"],
            "rating": ratings["rating"],
            "vector": vectors,
        }
        partial_sums = build_normal_equations(
            pa.table(transposed), confidence
        ).drop_columns("shards")
        acc = [sum_partial_equations(pa.concat_tables([*acc, partial_sums]))]
    return acc[0]


def solve_equations(
    equations: pa.Table | pa.RecordBatch, shared_matrix: np.ndarray, penalty: float
) -> pa.Table:
    """Solve each id's complete ``sums`` for ``(id, vector)``, adding ``shared_matrix`` and a per-rating L2 penalty."""
    rank = len(shared_matrix)
    sums = (
        pc.list_flatten(equations["sums"])
        .to_numpy()
        .reshape(-1, rank * rank + rank + 1)
    )
    products, targets, counts = np.split(sums, [rank * rank, -1], axis=1)
    matrices = (
        products.reshape(-1, rank, rank)
        + shared_matrix
        + penalty * counts[:, :, None] * np.eye(rank)
    )
    vectors = np.linalg.solve(matrices, targets[:, :, None])[:, :, 0]
    return pa.table({"id": equations["id"], "vector": _to_list_array(vectors)})


def solve_ridge(
    cells: np.ndarray, products: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve ``(G + penalty * I) w = targets``, given the flat indices and values of G's upper triangle."""
    size = len(targets)
    upper = np.zeros((size, size))
    upper.flat[cells] = products
    return np.linalg.solve(
        upper + np.triu(upper, 1).T + penalty * np.eye(size), targets
    )


def estimate_cosines(pairs: pa.Table, samples: pa.Table, sample_size: int) -> pa.Table:
    """Add an unbiased cosine ``similarity`` estimate and its standard ``error`` to ``(movie_a, movie_b)`` rows.

    ``samples`` has ``(movie_id, sample)`` rows listing the ``(user_id, rating)`` entries sampled from each unit vector.
    For each pair, the users in the shorter sample are looked up in the longer one.
    """
    movies = samples["movie_id"].combine_chunks()
    sample_lists = samples["sample"].combine_chunks()
    lengths = pc.list_value_length(sample_lists).to_numpy().astype(np.int64)
    user_ids, ratings = (
        values.to_numpy() for values in sample_lists.flatten().flatten()
    )
    keys = (
        np.repeat(np.arange(len(movies)), lengths) << 32
        | np.unique(user_ids, return_inverse=True)[1]
    )
    order = np.argsort(keys)
    starts = np.cumsum(lengths) - lengths
    keys, ratings = keys[order], ratings[order]

    a, b = (
        pc.index_in(ids, movies).to_numpy().astype(np.int64) for ids in pairs.columns
    )
    shorter, longer = np.where(lengths[a] <= lengths[b], [a, b], [b, a])
    chunk_ids = (np.cumsum(lengths[shorter]) - lengths[shorter]) // RUN_LENGTH
    sums = np.zeros((2, len(pairs)))
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
    for rows in map(slice, bounds, bounds[1:]):
        count = lengths[shorter[rows]]
        pair = np.repeat(np.arange(len(count)), count)
        probe_idx = (
            np.arange(len(pair))
            + (starts[shorter[rows]] - (np.cumsum(count) - count))[pair]
        )
        probe_keys = longer[rows][pair] << 32 | keys[probe_idx] % 2**32
        match_idx = keys[:-1].searchsorted(probe_keys)
        is_match = keys[match_idx] == probe_keys
        probe_ratings = ratings[probe_idx[is_match]]
        matched_ratings = ratings[match_idx[is_match]]
        inclusion_prob = np.minimum(
            sample_size * np.minimum(probe_ratings**2, matched_ratings**2), 1
        )
        term = probe_ratings * matched_ratings / inclusion_prob
        sums[:, rows] = [
            np.bincount(pair[is_match], value, len(count))
            for value in (term, term**2 * (1 - inclusion_prob))
        ]
    return pairs.append_column("similarity", [np.minimum(sums[0], 1)]).append_column(
        "error", [np.sqrt(sums[1])]
    )
