"""Tests for reading and writing text formats. The malformed lines are synthetic test data."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tastegraph.functions.numbers import round_half_even
from tastegraph.jobs import transfer
from tastegraph.sources.formats import (
    ADJACENCY,
    COUNTS,
    HISTORIES,
    RANKS,
    RATINGS,
    SCORES,
    WEIGHTS,
)
from tastegraph.sources.tables import SCHEMAS, create_small_dataframe, unpack_lines
from tastegraph.sources.text_files import (
    MalformedInputError,
    read_lines,
    read_stage,
    write_stage,
)
from tests.samples import (
    LINKS_SCHEMA,
    RANKS_SCHEMA,
    RATINGS_SCHEMA,
    make_rating_log_rows,
)
from tests.support import read_sorted_lines, collect_sorted_rows, write_lines


def verdicts(spark, tmp_path, layout, lines) -> dict:
    """Map each line to its parsed fields if it is valid, or to its error status otherwise."""
    rows = collect_sorted_rows(
        layout.verdicts(read_lines(spark, write_lines(tmp_path, *lines)))
    )
    assert all(status == "ok" or set(fields) == {None} for _, status, *fields in rows)
    return {
        line: tuple(fields) if status == "ok" else status
        for line, status, *fields in rows
    }


def test_byte_order_mark_in_data_is_preserved_at_start_of_file(spark, tmp_path):
    lines = ["\ufeff1,x,4", "\ufeff1,x,4", "2,y,3"]
    archive = create_small_dataframe(
        spark, list(enumerate(lines)), SCHEMAS["rating_lines"]
    )
    archive.coalesce(1).write.parquet(f"{tmp_path}/rating_lines.parquet")
    unpacked = read_lines(spark, unpack_lines(spark, str(tmp_path), "rating_lines"))
    assert collect_sorted_rows(unpacked) == collect_sorted_rows(archive.select("line"))

    ranks = create_small_dataframe(
        spark,
        [("\ufeffa", 1.0), ("\ufeffb", 2.0), ("c", 3.0)],
        "page string, page_rank double",
    )
    write_stage(ranks.repartition(3), f"{tmp_path}/ranks", RANKS, sort=True)
    assert collect_sorted_rows(
        read_stage(spark, f"{tmp_path}/ranks", RANKS)
    ) == collect_sorted_rows(ranks)


def test_parses_rating_lines(spark, tmp_path):
    expected = {
        "1,x,4": (1, "x", 4.0),
        " \t+007 , 0417 ,\t.5 ,ignored,too": (7, "0417", 0.5),
        "-9223372036854775808,é 𝓂,2E-3": (-(2**63), "é 𝓂", 0.002),
        "1,x,-5.": (1, "x", -5.0),
        "": "short",
        "1,x": "short",
        "1;x;4": "short",
        ",,": "bad_user",
        "user,movie,rating": "bad_user",
        "9223372036854775808,x,4": "bad_user",
        "1.0,x,4": "bad_user",
        "٣,x,4": "bad_user",
        "1 ,x,4": "bad_user",
        "1, ,4": "bad_movie",
        "1,a:b,4": "bad_movie",
        "1,a=b,4": "bad_movie",
        "1,a\tb,4": "bad_movie",
        "1,x,": "bad_rating",
        "1,x,NaN": "bad_rating",
        "1,x,4d": "bad_rating",
        "1,x,1e999": "bad_rating",
        "1,x,4 ": "bad_rating",
        "1,x,\x0c4": "bad_rating",
    }
    assert verdicts(spark, tmp_path, RATINGS, expected) == expected


def test_parses_history_lines(spark, tmp_path):
    def make_entries(*pairs):
        return [{"movie_id": movie, "rating": rating} for movie, rating in pairs]

    expected = {
        "1\tb:2,a:1,b:2": (1, make_entries(("b", 2.0), ("a", 1.0), ("b", 2.0))),
        " 01 \t a : 1 ,, b:2, ": (1, make_entries(("a", 1.0), ("b", 2.0))),
        "2": (2, []),
        "2\t,": (2, []),
        "": "bad_user",
        "1 a:1": "bad_user",
        "1\ta:1,b": "bad_entry",
        "1\ta:1,b:": "bad_entry",
        "1\ta:1:2": "bad_entry",
        "1\ta=b:1": "bad_entry",
        "1\ta:1\tb:2": "bad_entry",
    }
    assert verdicts(spark, tmp_path, HISTORIES, expected) == expected


def test_parses_adjacency_lines(spark, tmp_path):
    many_pages = [f"page{i}" for i in range(20_000)]
    expected = {
        "a\tb,c,": ("a", ["b", "c"]),
        "\t a \t c ,, a,c\tignored": ("a", ["c", "a", "c"]),
        "c": ("c", []),
        "c\t": ("c", []),
        "c\t\td": ("c", []),
        "a b,c=d": ("a b,c=d", []),
        " \t": "blank",
        "map\t" + ",".join(many_pages): ("map", many_pages),
    }
    assert verdicts(spark, tmp_path, ADJACENCY, expected) == expected


def test_parses_rank_lines(spark, tmp_path):
    expected = {
        "a\t0.25": ("a", 0.25),
        "\t A \t -1e2 \tignored": ("A", -100.0),
        "a\t": "short",
        "a 1": "short",
        "a\t\t1": "bad_rank",
        "a\t1/8": "bad_rank",
        "a\tInfinity": "bad_rank",
    }
    assert verdicts(spark, tmp_path, RANKS, expected) == expected


@pytest.mark.parametrize(
    ("layout", "schema", "row", "line"),
    [
        (RATINGS, RATINGS_SCHEMA, (5_000_000_000, "é 1", 4.5), "5000000000,é 1,4.5"),
        (
            HISTORIES,
            "user_id bigint, entries array<struct<movie_id: string, rating: double>>",
            (1, [{"movie_id": "a", "rating": 1.0}, {"movie_id": "b", "rating": 2.5}]),
            "1\ta:1.0,b:2.5",
        ),
        (
            COUNTS,
            "movie_a string, movie_b string, pair_count bigint",
            ("a", "b", 3),
            "a:b\t3",
        ),
        (
            WEIGHTS,
            "movie_a string, movie_b string, weight double",
            ("a", "b", 1 / 3),
            "b\ta=0.3333333333333333",
        ),
        (
            SCORES,
            "user_id bigint, movie_id string, score double",
            (-1, "a", 1e-7),
            "-1:a\t1.0E-7",
        ),
        (
            ADJACENCY,
            "src string, dsts array<string>",
            ("a=1", ["c", "b", "c"]),
            "a=1\tc,b,c",
        ),
        (RANKS, RANKS_SCHEMA, ("a,b", 0.25), "a,b\t0.25"),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_records_round_trip_in_each_format(spark, tmp_path, layout, schema, row, line):
    stage_dir = str(tmp_path / "stage")
    write_stage(
        create_small_dataframe(spark, [row], schema), stage_dir, layout, sort=True
    )
    assert read_sorted_lines(stage_dir) == [line]
    assert collect_sorted_rows(read_stage(spark, stage_dir, layout)) == [row]
    with pytest.raises(FileExistsError):
        write_stage(create_small_dataframe(spark, [row], schema), stage_dir, layout)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=100, max_size=100
    )
)
def test_doubles_round_trip_without_precision_loss(spark, tmp_path_factory, values):
    stage_dir = str(tmp_path_factory.mktemp("doubles") / "ranks")
    rows = [("a", value) for value in values]
    write_stage(create_small_dataframe(spark, rows, RANKS_SCHEMA), stage_dir, RANKS)
    assert collect_sorted_rows(read_stage(spark, stage_dir, RANKS)) == sorted(rows)


def test_round_half_even_uses_exact_binary_value(spark):
    near_ties = create_small_dataframe(
        spark, [((i + 0.5) / 10_000,) for i in range(-5_000, 15_000)], "value double"
    )
    rounded = collect_sorted_rows(
        near_ties.select("value", round_half_even(col("value"), 4).alias("rounded"))
    )
    assert [row for row in rounded if row[1] != round(row[0], 4)] == []


@pytest.mark.parametrize(
    "row",
    [(1, "a,b", 1.0), (1, "a ", 1.0), (1, "", 1.0), (1, None, 1.0), (1, "a", None)],
)
def test_write_fails_on_record_that_cannot_round_trip(spark, tmp_path, row):
    with pytest.raises(Exception, match="cannot be written"):
        write_stage(
            create_small_dataframe(spark, [row], RATINGS_SCHEMA),
            str(tmp_path / "ratings"),
            RATINGS,
        )
    assert not (tmp_path / "ratings" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("layout", "line"),
    [
        *((COUNTS, line) for line in ("a:b\t1.5", "a\t1", "a:b:c\t1", "a:b\t0")),
        *((WEIGHTS, line) for line in ("b\t0.5", "b\ta=1e999")),
        *((SCORES, line) for line in ("x:a\t1", "", "9223372036854775808:a\t1")),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_read_fails_on_malformed_stage_file(spark, tmp_path, layout, line):
    with pytest.raises(Exception, match=f"malformed {layout.name} line"):
        read_stage(spark, write_lines(tmp_path, line), layout).count()


def test_loading_quarantines_malformed_lines(spark, tmp_path):
    input_dir = write_lines(tmp_path / "in", "1,x,4", "1,x,4", "", "2,y,oops")
    assert (
        collect_sorted_rows(
            transfer.load_ratings(spark, input_dir, f"{tmp_path}/table").frame
        )
        == [(1, "x", 4.0)] * 2
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/table.quarantine")) == [
        ("", "short"),
        ("2,y,oops", "bad_rating"),
    ]


@pytest.mark.parametrize(
    "load", [transfer.load_ratings, transfer.load_histories, transfer.load_ranks]
)
def test_strict_loading_fails_before_writing(spark, tmp_path, load):
    with pytest.raises(MalformedInputError, match="oops"):
        load(
            spark,
            write_lines(tmp_path / "in", "oops"),
            f"{tmp_path}/table",
            strict=True,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_loading_links_counts_dead_ends(spark, tmp_path):
    table = transfer.load_adjacency(
        spark,
        write_lines(tmp_path / "in", "a\tb", "", "b", "c\t,"),
        f"{tmp_path}/table",
    )
    assert (table.rows, table.totals["dead_ends"]) == (3, 2)


def test_export_ratings_quarantines_invalid_and_unwritable_rows(spark, tmp_path):
    rows = [
        (1, "x", 5.0),
        (1, "x", 2.0),
        (1, "x", float("nan")),
        (None, "x", 1.0),
        (1, None, 1.0),
        (1, "x\n", 1.0),
    ]
    transfer.export_ratings(
        create_small_dataframe(spark, make_rating_log_rows(rows), SCHEMAS["ratings"]),
        f"{tmp_path}/files",
    )
    assert read_sorted_lines(tmp_path / "files") == ["1,x,2.0"]
    rejected = spark.read.parquet(f"{tmp_path}/files.quarantine").select(
        "rating_id", "reason"
    )
    assert collect_sorted_rows(rejected) == [
        (3, "bad_rating"),
        (4, "no_user"),
        (5, "no_movie"),
        (6, "unwritable_movie"),
    ]


def test_export_adjacency_writes_one_line_per_page(spark, tmp_path):
    rows = [
        ("a", "c"),
        ("a", "B"),
        ("a", "c"),
        ("c", "c"),
        ("a", None),
        (" d", "a"),
        ("e", "f,g"),
    ]
    transfer.export_adjacency(
        create_small_dataframe(spark, rows, LINKS_SCHEMA), f"{tmp_path}/files"
    )
    assert read_sorted_lines(tmp_path / "files") == ["B", "a\tB,c,c", "c\tc"]
    rejected = [
        (" d", "a", "unwritable_src"),
        ("a", None, "unwritable_dst"),
        ("e", "f,g", "unwritable_dst"),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/files.quarantine"))
        == rejected
    )
