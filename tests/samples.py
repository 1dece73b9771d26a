"""Small inputs: two worked examples, and generators of rows that are made up for the tests."""

import random
from datetime import UTC, datetime, timedelta

RATINGS_SCHEMA = "user_id bigint, movie_id string, rating double"
LINKS_SCHEMA = "src string, dst string"
RANKS_SCHEMA = "page string, page_rank double"

# A worked example: five users' ratings of seven movies, with None where a user has not rated a movie.
MOVIES = [str(movie_id) for movie_id in range(10001, 10008)]
RATING_MATRIX = {
    1: [5.0, 3.0, 2.5, None, None, None, None],
    2: [2.0, 2.5, 5.0, 2.0, None, None, None],
    3: [2.0, None, None, 4.0, 4.5, None, 5.0],
    4: [5.0, None, 3.0, 4.5, None, 4.0, None],
    5: [4.0, 3.0, 2.0, 4.0, 3.5, 4.0, None],
}
SCORE_MATRIX = {
    1: [2.095238, 2.423077, 2.294118, 1.861111, 1.550000, 1.800000, 1.250000],
    2: [2.166667, 2.500000, 2.441176, 2.000000, 1.550000, 2.050000, 1.000000],
    3: [1.904762, 1.423077, 1.441176, 2.111111, 2.600000, 1.650000, 3.875000],
    4: [3.000000, 2.846154, 3.147059, 3.055556, 2.600000, 3.300000, 2.375000],
    5: [3.238095, 3.269231, 3.323529, 3.277778, 3.200000, 3.450000, 2.875000],
}
RATINGS = [
    (user, movie, rating)
    for user, row in RATING_MATRIX.items()
    for movie, rating in zip(MOVIES, row)
    if rating
]
SCORES = {
    (user, movie): score
    for user, row in SCORE_MATRIX.items()
    for movie, score in zip(MOVIES, row)
}

# A worked example: the adjacency list of a four-page graph.
WEB_GRAPH = {"a": "bcd", "b": "ad", "c": "a", "d": "bc"}


def to_edge_list(adjacency: dict[str, str]) -> list[tuple[str, str]]:
    return [(src, dst) for src, dsts in adjacency.items() for dst in dsts]


def timestamp_at_day(days: float) -> datetime:
    """Return the UTC timestamp ``days`` days after 2025-01-01."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days)


def make_rating_log_rows(ratings: list[tuple], first_id: int = 1) -> list[tuple]:
    """Build rating log rows in input order, with sequential IDs and timestamps one day apart."""
    return [
        (row_id, *rating, timestamp_at_day(row_id), timestamp_at_day(row_id))
        for row_id, rating in enumerate(ratings, first_id)
    ]


def make_skewed_ratings(seed: int, users: int = 120, movies: int = 150) -> list[tuple]:
    """Generate skewed ratings: user 0 rates every movie and every user rates m0. Some ratings are 0 or negative."""
    rng = random.Random(seed)
    cells = {(0, movie) for movie in range(movies)} | {
        (user, 0) for user in range(users)
    }
    cells |= {(rng.randrange(users), rng.randrange(movies)) for _ in range(2 * users)}
    return [
        (user, f"m{movie}", rng.randrange(-2, 11) / 2) for user, movie in sorted(cells)
    ]


def make_grouped_ratings(
    seed: int, num_groups: int = 3, users: int = 150
) -> list[tuple]:
    """Generate ratings where each user rates 8 of one group's 12 movies. Movie IDs start with the group's letter."""
    rng = random.Random(seed)
    return [
        (user, f"{'abcdefgh'[user % num_groups]}{movie:02d}", float(rng.randint(1, 5)))
        for user in range(users)
        for movie in rng.sample(range(12), 8)
    ]


def make_skewed_links(seed: int, pages: int = 400) -> list[tuple[str, str]]:
    """Generate a skewed edge list that includes dead ends and duplicate edges.

    A third of the edges start at one hub page and nearly a third point to one portal page.
    """
    rng = random.Random(seed)
    page_ids = [f"s{i % 9}/p{i}" for i in range(pages)]
    source_pages = page_ids[: pages * 9 // 10]
    links = (
        [("hub", page) for page in page_ids]
        + [(page, "portal") for page in source_pages]
        + [("portal", "hub")]
    )
    return (
        links
        + [(rng.choice(source_pages), rng.choice(page_ids)) for _ in range(pages)]
        + links[:5]
    )
