"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    lit,
    log10,
    pmod,
    rint,
    sequence,
    shiftrightunsigned,
    signum,
    unix_micros,
    when,
    xxhash64,
)

# Sort keys are rounded to this many digits so that floating-point summation order cannot reorder ties.
ORDER_DIGITS = 9

# Largest exponent for which a power of ten times either half of a split double is exact.
MAX_DIGITS = 11

MICROS_PER_DAY = 86_400_000_000


def is_finite(value: Column) -> Column:
    """Return whether the value is finite; false for null, NaN and infinity."""
    return value.isNotNull() & (value > float("-inf")) & (value < float("inf"))


def desc_by_rounded_score(score_col: str) -> Column:
    """Sort descending by a score rounded to ``ORDER_DIGITS`` decimals."""
    return rint(col(score_col) * 10.0**ORDER_DIGITS).desc()


def desc_by_significant_digits(rank_col: str) -> Column:
    """Sort descending by a rank rounded to ``ORDER_DIGITS`` significant digits, with zeros last.

    Ranks shrink as a graph grows, so a fixed number of decimals would make most of them tie.
    """
    scale = F.pow(10.0, ORDER_DIGITS - 1 - floor(log10(rank_col)))
    return (rint(col(rank_col) * scale) / scale).desc_nulls_last()


def round_half_even(value: Column, digits: int | None) -> Column:
    """Round the exact binary value to ``digits`` decimals, ties to even. ``None`` disables rounding.

    ``round`` and ``bround`` use the shortest decimal representation, which produces false ties: the double printed as
    0.31245 is slightly above the midpoint and must round to 0.3125. Scaling can also produce a false tie, so ties are
    resolved using the multiplication's rounding error, recovered with a high/low split of the value (Dekker, 1971).
    """
    if digits is None:
        return value
    if not 0 <= digits <= MAX_DIGITS:
        raise ValueError(f"digits must lie between 0 and {MAX_DIGITS}, not {digits}")
    scale = 10.0**digits
    scaled = value * scale
    split_product = value * (2.0**27 + 1)
    high = split_product - (split_product - value)
    rounding_error = (high * scale - scaled) + (value - high) * scale
    correction = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(rounding_error) / 2
    ).otherwise(0.0)
    return when(F.abs(scaled) < 2.0**53, rint(scaled + correction) / scale).otherwise(
        value
    )


def unit_hash(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket id from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def explode_buckets(num_buckets: Column | int) -> Column:
    """Generate one row per bucket id from 0 to ``num_buckets - 1``."""
    return explode(sequence(lit(0), lit(num_buckets).cast("int") - 1))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return date_from_unix_date(
        ((micros - pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")
    )


def coalesce_zero(name: str) -> Column:
    """Replace nulls in a numeric column with 0, preserving the column name."""
    return coalesce(name, lit(0)).alias(name)
