"""Text file line formats, defined as column expressions that parse and serialize each line.

================  ===================================
``RATINGS``       ``user,movie,rating``
``HISTORIES``     ``user<TAB>movie:rating,...``
``COUNTS``        ``movie_a:movie_b<TAB>count``
``WEIGHTS``       ``movie_b<TAB>movie_a=weight``
``SCORES``        ``user:movie<TAB>score``
``MEANS``         ``user<TAB>mean``
``ADJACENCY``     ``source<TAB>destination,...``
``RANKS``         ``page<TAB>rank``
================  ===================================

Partial scores use the ``SCORES`` format, and rank contributions use ``RANKS``. The expressions are cached because a
ranking job reads and writes its rank vector on every iteration.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    format_string,
    get,
    inline,
    isnull,
    lit,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from tastegraph.functions import text
from tastegraph.functions.numbers import is_finite
from tastegraph.functions.text import (
    DECIMAL,
    INTEGER,
    MOVIE,
    field,
    strip,
    to_decimal,
    to_integer,
    to_movie,
)

STATUS_OK = "ok"
STATUS_BLANK = "blank"


@dataclass(frozen=True)
class Grammar:
    """Column expressions that parse, validate and serialize a line format.

    ``pieces`` tokenizes ``line``, ``fields`` extracts typed columns from the result, and ``problems`` holds the
    validation checks, applied in order. ``render`` serializes the fields, and ``key`` is the sort key for output files.
    """

    pieces: Column
    fields: dict[str, Column]
    problems: dict[str, Column]
    render: Column
    key: Column


class LineFormat:
    """Parser and serializer for one record type stored as lines of text."""

    def __init__(self, name: str, grammar_factory: Callable[[], Grammar]):
        self.name, self._build = name, grammar_factory

    @cached_property
    def grammar(self) -> Grammar:
        """The format's grammar, built lazily because column expressions require an active session."""
        return self._build()

    @property
    def columns(self) -> list[str]:
        """The names of the typed fields."""
        return list(self.grammar.fields)

    @cached_property
    def _status(self) -> Column:
        return coalesce(
            *(
                when(condition, name)
                for name, condition in self.grammar.problems.items()
            ),
            lit(STATUS_OK),
        )

    @cached_property
    def _record(self) -> Column:
        # An array of at most one record. A plain filter would be pushed below the parsing and repeat it for each field.
        return when(col("status") == STATUS_OK, array(struct(*self.columns)))

    @cached_property
    def _record_or_failure(self) -> Column:
        error_message = format_string(
            f"malformed {self.name} line (%s): '%s'", "status", "line"
        )
        return inline(
            self._record.when(col("status") != STATUS_BLANK, raise_error(error_message))
        )

    @cached_property
    def line(self) -> Column:
        """The record serialized as a line. Fails the job if the line could not be parsed back."""
        return coalesce(
            self.grammar.render,
            raise_error(lit(f"a null cannot be written to {self.name} files")),
        )

    def _judged(self, lines: DataFrame) -> DataFrame:
        parsed = lines.withColumn("pieces", self.grammar.pieces).withColumns(
            self.grammar.fields
        )
        return parsed.withColumn("status", self._status)

    def verdicts(self, lines: DataFrame) -> DataFrame:
        """Return each ``line`` with its ``status`` (first failed check, or ``ok``) and its fields (null unless ok)."""
        fields = (
            when(col("status") == STATUS_OK, col(name)).alias(name)
            for name in self.columns
        )
        return self._judged(lines).select("line", "status", *fields)

    def good_records(self, lines: DataFrame) -> DataFrame:
        """Return the parsed fields of each valid ``line``."""
        return self._judged(lines).select(inline(self._record))

    def all_records(self, lines: DataFrame) -> DataFrame:
        """Return the parsed fields of each ``line``. A malformed line fails the job that reads it."""
        return self._judged(lines).select(self._record_or_failure)

    def bad_lines(self, lines: DataFrame) -> DataFrame:
        """Return ``(line, reason)`` for each malformed ``line``."""
        malformed = when(
            ~col("status").isin(STATUS_OK, STATUS_BLANK),
            array(struct("line", col("status").alias("reason"))),
        )
        return self._judged(lines).select(inline(malformed))


def _parse_comma_list(column: Column) -> Column:
    return array_remove(transform(split(coalesce(column, lit("")), ","), strip), "")


def _validate_movie_id(movie_id: Column) -> Column:
    return text.validate_id(movie_id, text.WRITABLE_MOVIE)


def _concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and literal delimiters. The result is null if any column is null."""
    return concat(*(lit(part).cast("string") for part in parts))


def _substring_before(delimiter: str, column: Column | str = "pieces") -> Column:
    return trim(substring_index(column, delimiter, 1))


def _substring_after(delimiter: str, column: Column | str = "pieces") -> Column:
    return trim(substring_index(column, delimiter, -1))


def _mismatches_pattern(*pattern_parts: str) -> Column:
    """Check whether the stripped line fails to match the pattern, allowing spaces between its parts.

    A single regex is faster than validating each field separately.
    """
    return ~text.matches(col("pieces"), " *+".join(pattern_parts))


def _build_ratings_grammar() -> Grammar:
    return Grammar(
        pieces=split("line", ",", 4),
        fields={
            "user_id": to_integer(field("pieces", 0)),
            "movie_id": to_movie(field("pieces", 1)),
            "rating": to_decimal(field("pieces", 2)),
        },
        problems={
            "short": size("pieces") < 3,
            "bad_user": isnull("user_id"),
            "bad_movie": isnull("movie_id"),
            "bad_rating": ~is_finite(col("rating")),
        },
        render=_concat_parts(
            col("user_id"), ",", _validate_movie_id(col("movie_id")), ",", col("rating")
        ),
        key=col("user_id"),
    )


def _build_histories_grammar() -> Grammar:
    def parse_entry(parts: Column) -> Column:
        return struct(
            to_movie(field(parts, 0)).alias("movie_id"),
            to_decimal(field(parts, 1)).alias("rating"),
        )

    split_entries = transform(
        _parse_comma_list(get("pieces", 1)), lambda raw_entry: split(raw_entry, ":", 2)
    )
    serialized_entries = transform(
        "entries",
        lambda entry: _concat_parts(
            _validate_movie_id(entry.movie_id), ":", entry.rating
        ),
    )
    has_invalid_entry = exists(
        "entries", lambda entry: entry.movie_id.isNull() | ~is_finite(entry.rating)
    )
    return Grammar(
        pieces=split(strip("line"), "\t", 2),
        fields={
            "user_id": to_integer(field("pieces", 0)),
            "entries": transform(split_entries, parse_entry),
        },
        problems={"bad_user": isnull("user_id"), "bad_entry": has_invalid_entry},
        render=when(
            ~has_invalid_entry,
            _concat_parts(col("user_id"), "\t", array_join(serialized_entries, ",")),
        ),
        key=col("user_id"),
    )


def _counts() -> Grammar:
    return Grammar(
        pieces=strip("line"),
        fields={
            "movie_a": _substring_before(":"),
            "movie_b": _substring_after(":", _substring_before("\t")),
            "pair_count": _substring_after("\t").try_cast("bigint"),
        },
        problems={
            "bad_layout": _mismatches_pattern(MOVIE, ":", MOVIE, "\t", INTEGER),
            "bad_count": isnull("pair_count") | (col("pair_count") < 1),
        },
        render=_concat_parts(
            _validate_movie_id(col("movie_a")),
            ":",
            _validate_movie_id(col("movie_b")),
            "\t",
            col("pair_count"),
        ),
        key=concat_ws(":", "movie_a", "movie_b"),
    )


def _weights() -> Grammar:
    return Grammar(
        pieces=strip("line"),
        fields={
            "movie_a": _substring_after("\t", _substring_before("=")),
            "movie_b": _substring_before("\t"),
            "weight": _substring_after("=").try_cast("double"),
        },
        problems={
            "bad_layout": _mismatches_pattern(MOVIE, "\t", MOVIE, "=", DECIMAL),
            "bad_weight": ~is_finite(col("weight")),
        },
        render=_concat_parts(
            _validate_movie_id(col("movie_b")),
            "\t",
            _validate_movie_id(col("movie_a")),
            "=",
            col("weight"),
        ),
        key=col("movie_b"),
    )


def _scores() -> Grammar:
    return Grammar(
        pieces=strip("line"),
        fields={
            "user_id": _substring_before(":").try_cast("bigint"),
            "movie_id": _substring_after(":", _substring_before("\t")),
            "score": _substring_after("\t").try_cast("double"),
        },
        problems={
            "bad_layout": _mismatches_pattern(INTEGER, ":", MOVIE, "\t", DECIMAL),
            "bad_user": isnull("user_id"),
            "bad_score": ~is_finite(col("score")),
        },
        render=_concat_parts(
            col("user_id"), ":", _validate_movie_id(col("movie_id")), "\t", col("score")
        ),
        key=concat_ws(":", "user_id", "movie_id"),
    )


def _build_means_grammar() -> Grammar:
    return Grammar(
        pieces=split(strip("line"), "\t", 2),
        fields={
            "user_id": to_integer(field("pieces", 0)),
            "user_mean": to_decimal(field("pieces", 1)),
        },
        problems={
            "bad_user": isnull("user_id"),
            "bad_mean": ~is_finite(col("user_mean")),
        },
        render=_concat_parts(col("user_id"), "\t", col("user_mean")),
        key=col("user_id"),
    )


def _build_adjacency_grammar() -> Grammar:
    source = text.validate_id(col("src"), text.WRITABLE_PAGE)
    destinations = array_join(
        transform("dsts", lambda dst: text.validate_id(dst, text.WRITABLE_DESTINATION)),
        ",",
    )
    return Grammar(
        pieces=split(strip("line"), "\t", 3),
        fields={"src": field("pieces", 0), "dsts": _parse_comma_list(get("pieces", 1))},
        problems={STATUS_BLANK: col("src") == ""},
        render=when(size("dsts") == 0, source).otherwise(
            _concat_parts(source, "\t", destinations)
        ),
        key=col("src"),
    )


def _build_ranks_grammar() -> Grammar:
    return Grammar(
        pieces=split(strip("line"), "\t", 3),
        fields={
            "page": field("pieces", 0),
            "page_rank": to_decimal(field("pieces", 1)),
        },
        problems={
            "short": size("pieces") < 2,
            "bad_rank": ~is_finite(col("page_rank")),
        },
        render=_concat_parts(
            text.validate_id(col("page"), text.WRITABLE_PAGE), "\t", col("page_rank")
        ),
        key=col("page"),
    )


RATINGS = LineFormat("ratings", _build_ratings_grammar)
HISTORIES = LineFormat("histories", _build_histories_grammar)
COUNTS = LineFormat("counts", _counts)
WEIGHTS = LineFormat("weights", _weights)
SCORES = LineFormat("scores", _scores)
MEANS = LineFormat("means", _build_means_grammar)
ADJACENCY = LineFormat("adjacency", _build_adjacency_grammar)
RANKS = LineFormat("ranks", _build_ranks_grammar)
