"""A full set of small synthetic input tables for tests, covering hot keys and edge-case rows."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tastegraph.sources.tables import SCHEMAS, create_small_dataframe
from tests import samples
from tests.samples import timestamp_at_day

# The last two values sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_MOVIES = [
    "",
    " ",
    "m1 ",
    "M1",
    "417",
    "0417",
    "a:b",
    "a=b",
    "a,b",
    "a\tb",
    "a\nb",
    "it's",
    "é",
    "ｖ",
    "𝓂",
]
EDGE_CASE_PAGES = [
    "s1/p1 ",
    "S1/P1",
    "no-slash",
    "/no-site",
    "a=b",
    "a,b",
    "a\tb",
    " ",
    "s2/" + "x" * 3000,
    "ｖ",
    "𝓂",
]
EDGE_CASE_USERS = [-1, 2**63 - 1, -(2**63)]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 10.0]


def _make_ratings(rng: random.Random) -> list[tuple]:
    rows = samples.make_skewed_ratings(seed=20, users=50, movies=60)
    rows += [
        (
            rng.choice([*EDGE_CASE_USERS, None, 1, 2]),
            rng.choice([*EDGE_CASE_MOVIES, None, "m0"]),
            3.5,
        )
        for _ in range(60)
    ]
    rows += [
        (rng.randrange(5), f"m{rng.randrange(5)}", rating)
        for rating in EDGE_CASE_NUMBERS * 3
    ]
    rows += [(7, "m0", rng.randint(1, 5) * 1.0) for _ in range(150)]
    rows += [
        (900, "only zeros", 0.0),
        (3, "only zeros", 0.0),
        (901, "alone", 4.0),
        (902, "unusable", None),
    ]
    rng.shuffle(rows)
    events = []
    for rating_id, row in enumerate(rows, -5):
        received_day = rng.choice([304, 333.999, 334, 365])
        rated_day = rng.choice(
            [
                None,
                -30_000.5,
                200,
                received_day - 1,
                received_day - 1.001,
                received_day,
                received_day + 40,
            ]
        )
        events.append(
            (
                rating_id,
                *row,
                None if rated_day is None else timestamp_at_day(rated_day),
                timestamp_at_day(received_day),
            )
        )
    return events + events[::7]


def _links(rng: random.Random) -> list[tuple]:
    rows = samples.make_skewed_links(seed=21, pages=90)
    rows += [
        (
            rng.choice([*EDGE_CASE_PAGES, "", "hub"]),
            rng.choice([*EDGE_CASE_PAGES, "", None, "portal"]),
        )
        for _ in range(40)
    ]
    rows += samples.to_edge_list(
        {"a": "b", "b": "c", "c": "a", "d": "ae", "e": "f", "f": "g", "t": "tt"}
    )
    return [
        (
            *row,
            rng.choice(
                [None, timestamp_at_day(1), timestamp_at_day(2), timestamp_at_day(3)]
            ),
        )
        for row in rows + [("s1/p1", "portal")] * 100
    ]


def _make_recrawls(rng: random.Random) -> list[tuple]:
    pages = [*EDGE_CASE_PAGES, "", "new", "a", "f", "t", *["portal"] * 8]
    dst_lists = [
        None,
        [],
        [None],
        [""],
        *(rng.choices([*pages, None], k=length) for length in range(1, 9)),
    ]
    rows = [
        (
            fetch_id,
            rng.choice(pages),
            timestamp_at_day(rng.randrange(3)),
            rng.choice(dst_lists),
        )
        for fetch_id in range(60)
    ]
    return rows + rows[::5]


def _make_lines(rng: random.Random) -> dict[str, list[str]]:
    ratings = samples.make_skewed_ratings(seed=22, users=20, movies=25)
    entries = [f"{movie}:{rating}" for _, movie, rating in ratings]
    adjacency = {
        f"p{i}": [f"p{rng.randrange(24)}" for _ in range(rng.randrange(5))]
        for i in range(20)
    }
    return {
        "rating_lines": [",".join(map(str, row)) for row in ratings]
        + ["7,m0,1"] * 50
        + [" +007 ,\tm0 , 45e-1 ,x", "-1,𝓂,.5", "-1,ｖ,5.", "1,a b,0"]
        + ["", "1,m1", "1,,1", "x,m1,1", "1,m1,NaN", "1,a:b,1"],
        "history_lines": [
            f"{user}\t{','.join(rng.choices(entries, k=user))}"
            for user in [*range(12), 4, 40]
        ]
        + ["3\tm0:1"] * 10
        + [
            " 03 \t 𝓂 : 1 ,,ｖ:2, ",
            "5",
            "",
            "5 m0:1",
            "5\tm0:1,m1",
            "5\tm0:1e999",
            "5\ta=b:1",
        ],
        "link_lines": [f"{src}\t{','.join(dsts)}" for src, dsts in adjacency.items()]
        + [
            "p1\tp2",
            "p1\tp2",
            " p2 \t p2 ,,a=b,𝓂,\textra",
            "",
            " \t ",
            "p3 p4,p5",
            "\tp6\tP6",
        ],
        "rank_lines": [f"p{i}\t{rng.randint(0, 9)}" for i in range(3, 30)]
        + [
            "p4\t2E1",
            "p4\t2E1",
            " p5 \t -1 \tx",
            "p0\t-.5",
            "p1",
            "",
            "p2\t1/8",
            "p3 p4,p5\t1",
        ],
    }


def write_tables(spark: SparkSession, data_dir: Path) -> str:
    rng = random.Random(23)
    requester_ids = [*EDGE_CASE_USERS, None, 901, 902, 999, *range(8), *[1] * 8]
    requests = [
        (
            request_id,
            rng.choice(requester_ids),
            rng.choice([None, -1, 0, 1, 5, 1000]),
            timestamp_at_day(400),
        )
        for request_id in range(60)
    ]
    pages = [*EDGE_CASE_PAGES, None, "", "unknown", "hub", "portal", "a", "g", "t"]
    movie_ids = [*EDGE_CASE_MOVIES, "m0", "m1", "unrated"]
    tables = {
        "ratings": _make_ratings(rng),
        "movies": [
            (movie_id, rng.choice([None, " Same ", "名"]), None, [])
            for movie_id in movie_ids
        ],
        "rec_requests": requests + requests[::4],
        "links": _links(rng),
        "recrawls": _make_recrawls(rng),
        "start_ranks": [
            (rng.choice(pages), rng.choice([*EDGE_CASE_NUMBERS, 0.5, 2.0]))
            for _ in range(50)
        ],
        "topic_pages": [
            (rng.choice(["", "x", "X"]), rng.choice(pages)) for _ in range(15)
        ]
        + [("lost", "unknown")],
        **{name: list(enumerate(lines)) for name, lines in _make_lines(rng).items()},
    }
    for name, rows in tables.items():
        pq.write_table(
            create_small_dataframe(spark, rows, SCHEMAS[name]).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
