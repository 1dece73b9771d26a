"""Column expressions for parsing and formatting delimited text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    format_string,
    get,
    lit,
    raise_error,
    substring_index,
    when,
)

# Valid field formats in text files. Spark's casts alone also accept "NaN", "1d" and control characters.
BLANKS = " \t"
INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
MOVIE = r"[^:=\t]++"

# Ids that round-trip through text files: non-empty, unpadded and free of the file's delimiters.
WRITABLE_MOVIE = r"(?! )[^,:=\t\n\r]++(?<! )"
WRITABLE_DESTINATION = r"(?! )[^,\t\n\r]++(?<! )"
WRITABLE_PAGE = r"(?! )[^\t\n\r]++(?<! )"


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern; false for null."""
    return text.isNotNull() & text.rlike(rf"\A{pattern}\z")


def strip(text: Column | str) -> Column:
    """Trim only spaces and tabs from both ends."""
    return btrim(text, lit(BLANKS))


def field(fields: Column | str, index: int) -> Column:
    """Return the trimmed field at a zero-based index, or null if the index is out of bounds."""
    return strip(get(fields, index))


def to_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, or return null if invalid."""
    return when(matches(text, INTEGER), text.try_cast("bigint"))


def to_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a double. Return null if invalid and infinity on overflow."""
    return when(matches(text, DECIMAL), text.try_cast("double"))


def to_movie(text: Column) -> Column:
    """Return the text if it is a valid movie id, otherwise null."""
    return when(matches(text, MOVIE), text)


def validate_id(identifier: Column, pattern: str) -> Column:
    """Cast the id to a string. Fail the job if it does not match the pattern, to avoid writing a corrupt file."""
    text = identifier.cast("string")
    error_message = format_string("id cannot be written as text: '%s'", text)
    return when(matches(text, pattern), text).otherwise(raise_error(error_message))


def site_of(page: Column | str) -> Column:
    """Return the part of a page id before the first slash, or the whole id if it has none."""
    return substring_index(page, "/", 1)


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")
