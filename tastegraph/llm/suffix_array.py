"""Generalized suffix array and longest common prefix (LCP) construction using only DataFrame operations."""

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    bool_or,
    coalesce,
    col,
    count_if,
    lag,
    last,
    lead,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
    zip_with,
)

from tastegraph.llm.frames import log2_sqrt, add_exclusive_prefix_sum
from tastegraph.sources.scratch import materialize


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")


def _refine_ranks(suffixes: DataFrame, depth: int, bucket_bits: int) -> DataFrame:
    """Break ties between suffixes that share their first ``depth`` symbols by ``next``, the rank of the remainder.

    A rank is the start index of its group in the suffix array, so the ranks of resolved suffixes stay valid.
    Groups are aggregated to counts and then sorted in buckets, so no group has to fit in a single task.
    """
    group_counts = suffixes.filter("is_tied").groupBy("rank", "next").count()
    rank_offsets = add_exclusive_prefix_sum(
        group_counts, ["rank"], shiftright("next", bucket_bits), ["next"], "count"
    )
    return suffixes.join(rank_offsets, ["rank", "next"], "left").select(
        "sequence",
        "offset",
        (col("rank") + coalesce("before", lit(0))).alias("rank"),
        coalesce(col("count") > 1, lit(False)).alias("is_tied"),
        when(col("before") > 0, depth).otherwise(col("split_at")).alias("split_at"),
    )


def _sort_suffixes(sequences: DataFrame) -> DataFrame:
    """Compute ``(sequence, offset, rank, split_at)`` by prefix doubling (Manber and Myers, 1993).

    A suffix's LCP with its predecessor is at least ``split_at`` and less than twice that. Each sequence ends in a
    unique sentinel, and is excluded from further iterations once none of its suffixes are tied.
    """
    initial_columns = {
        "rank": lit(0).cast("bigint"),
        "is_tied": lit(True),
        "split_at": lit(0),
    }
    symbols = sequences.select(
        "sequence", posexplode("symbols").alias("offset", "next")
    )
    checkpoint = materialize(symbols.withColumns(initial_columns))
    bucket_bits = log2_sqrt(checkpoint.rows)
    depth = 0
    suffixes = checkpoint.frame
    resolved = []
    while True:
        refined = _refine_ranks(suffixes, depth, bucket_bits)
        depth = max(1, 2 * depth)
        next_columns = {
            "next": coalesce(
                lead("rank", depth).over(_sequence_window()), -1 - col("sequence")
            ),
            "is_open": bool_or("is_tied").over(Window.partitionBy("sequence")),
        }
        checkpoint = materialize(
            refined.withColumns(next_columns), ties=count_if("is_tied")
        )
        resolved.append(
            checkpoint.frame.filter(~col("is_open")).select(
                "sequence", "offset", "rank", "split_at"
            )
        )
        if not checkpoint.totals["ties"]:
            return reduce(DataFrame.union, resolved)
        suffixes = checkpoint.frame.filter("is_open")


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return ``(sequence, offset, rank, lcp)`` for every suffix of the ``(sequence, symbols)`` rows.

    ``sequence`` is a unique id and ``symbols`` an array of numbers; all must be non-negative. ``rank`` is a suffix's
    zero-based position in sorted order, and ``lcp`` the length of its longest common prefix with its predecessor.

    If a suffix and its predecessor are the previous offset's pair advanced by one symbol, their LCP is one shorter.
    Only the remaining (irreducible) pairs are compared, which takes O(n log n) symbol comparisons in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    suffixes = _sort_suffixes(sequences)
    window = _sequence_window()
    predecessors = suffixes.select(col("rank") + 1, "sequence", "offset").toDF(
        "rank", "other", "other_offset"
    )
    shift = (col("other_offset") - col("offset")).alias("shift")
    alignment = when(col("split_at") > 0, struct("other", shift))
    is_reducible = coalesce(lag(alignment).over(window) == alignment, lit(False))
    pairs = materialize(
        suffixes.join(predecessors, "rank", "left").withColumn(
            "continues", is_reducible
        )
    ).frame

    needs_comparison = ~col("continues") & (col("split_at") > 1)
    compared = pairs.filter(needs_comparison)
    for id_col, offset_col, slice_col in (
        ("sequence", "offset", "mine"),
        ("other", "other_offset", "theirs"),
    ):
        symbol_slice = F.slice(
            "symbols", col(offset_col) + col("split_at") + 1, col("split_at") - 1
        )
        compared = compared.join(
            sequences.select(col("sequence").alias(id_col), "symbols"), id_col
        )
        compared = compared.withColumn(slice_col, symbol_slice).drop("symbols")
    matches = array_append(
        zip_with("mine", "theirs", lambda a, b: a.eqNullSafe(b)), False
    )
    computed_lcp = col("split_at") + array_position(matches, False) - 1
    known_lcp = when(~col("continues"), col("split_at"))
    columns = ("sequence", "offset", "rank")
    skipped = pairs.filter(~needs_comparison)
    lengths = compared.select(*columns, computed_lcp.alias("lcp")).union(
        skipped.select(*columns, known_lcp)
    )
    match_end = last(col("offset") + col("lcp"), ignorenulls=True).over(window)
    return lengths.withColumn("lcp", (match_end - col("offset")).cast("int"))
