"""Deduplicate repeated runs of lines using only DataFrame operations.

A repeated run cannot contain a unique line, so only the spans between unique lines are searched, and identical spans
are searched once. A suffix array is built over their line ids. All occurrences of a run are adjacent in that array,
forming an interval whose longest common prefixes (LCP) are at least the run's length. The earliest occurrence in each
interval is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tastegraph.llm.frames import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    log2_sqrt,
    join_by_id,
    deduplicate_by_id,
    add_exclusive_prefix_sum,
)
from tastegraph.llm.suffix_array import build_suffix_array
from tastegraph.sources.scratch import (
    Stored,
    materialize,
    save_table,
    new_scratch_path,
    scratch_scope,
)

MIN_RUN_BYTES = 50


def _split_lines() -> Column:
    return split("text", "\n", -1)


def _find_candidate_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(doc_id, first_line, symbols, sizes)`` for maximal spans of non-unique lines, ``min_bytes`` or more."""
    lines = docs.select("doc_id", posexplode(_split_lines()).alias("line_no", "line"))
    size = (octet_length("line") + 1).alias("size")
    lines = materialize(
        lines.select("doc_id", "line_no", size, *fingerprint("line"))
    ).frame
    duplicates = lines.groupBy(*FINGERPRINT_COLUMNS).count().filter(col("count") > 1)
    line_ids = materialize(
        duplicates.select(
            *FINGERPRINT_COLUMNS, monotonically_increasing_id().alias("line_id")
        )
    ).frame

    span_key = col("line_no") - row_number().over(
        Window.partitionBy("doc_id").orderBy("line_no")
    )
    spans = (
        lines.join(line_ids, FINGERPRINT_COLUMNS)
        .withColumn("gaps", span_key)
        .groupBy("doc_id", "gaps")
    )
    spans = spans.agg(
        F.min("line_no").alias("first_line"),
        F.sum("size").alias("bytes"),
        sort_array(collect_list(struct("line_no", "line_id", "size"))).alias("lines"),
    )
    candidates = spans.filter(col("bytes") >= min_bytes)
    array_cols = col("lines.line_id").alias("symbols"), col("lines.size").alias("sizes")
    return materialize(candidates.select("doc_id", "first_line", *array_cols)).frame


def _find_shortest_runs(spans: DataFrame, min_bytes: int) -> Stored:
    """Find the shortest runs of at least ``min_bytes`` that start or end at each line.

    Returns ``(doc_id, first_line, n_lines, rank, lcp)``, with at most two runs per line. Every longer run is a union of
    these, so they are sufficient to determine which lines to remove.
    """
    lines = spans.select(
        "sequence", "doc_id", "first_line", posexplode("sizes").alias("offset", "size")
    )
    lines = lines.join(
        build_suffix_array(spans.select("sequence", "symbols")), ["sequence", "offset"]
    )
    span_window = Window.partitionBy("sequence")
    lines = lines.withColumn("first_line", col("first_line") + col("offset"))
    lines = lines.withColumn("end", F.sum("size").over(span_window.orderBy("offset")))
    lines = lines.withColumn("start", col("end") - col("size"))
    lines = lines.withColumn("head", struct("first_line", "rank", "lcp", "start"))

    lookahead = span_window.orderBy("start").rangeBetween(0, min_bytes - 1)
    lookback = span_window.orderBy("end").rangeBetween(1 - min_bytes, 0)
    window_cols = {
        "onward": struct("head", count("*").over(lookahead).alias("n_lines")),
        "onward_end": F.max("end").over(lookahead),
        "backward": struct(
            first("head").over(lookback).alias("head"),
            count("*").over(lookback).alias("n_lines"),
        ),
    }
    forward_run = when(col("onward_end") - col("start") >= min_bytes, col("onward"))
    # A backward run that needs its last line to reach min_bytes is already the forward run from its first line.
    backward_run = when(
        col("start") - col("backward.head.start") >= min_bytes, col("backward")
    )
    runs = lines.withColumns(window_cols).select(
        "doc_id", inline(array_compact(array(forward_run, backward_run)))
    )
    return materialize(
        runs.select("doc_id", "head.first_line", "n_lines", "head.rank", "head.lcp")
    )


def _find_duplicate_occurrences(runs: Stored) -> DataFrame:
    """Return all runs except the earliest occurrence in each suffix array interval."""
    flagged = runs.frame.withColumn("opens", (col("lcp") < col("n_lines")).cast("int"))
    prefix_sums = add_exclusive_prefix_sum(
        flagged,
        ["n_lines"],
        shiftright("rank", log2_sqrt(runs.rows)),
        ["rank"],
        "opens",
    )
    intervals = prefix_sums.groupBy("n_lines", col("before") + col("opens"))
    earliest = intervals.agg(
        F.min(struct("doc_id", "first_line")).alias("place")
    ).select("place.*", "n_lines")
    return runs.frame.select(*earliest.columns).join(
        earliest, earliest.columns, "left_anti"
    )


def find_repeated_runs(docs: DataFrame, min_bytes: int = MIN_RUN_BYTES) -> DataFrame:
    """Return ``(doc_id, first_line, n_lines)`` for the maximal runs of lines to remove. Document ids must be unique."""
    if min_bytes < 1:
        raise ValueError(f"min_bytes must be at least 1, not {min_bytes}")
    spans = _find_candidate_spans(docs, min_bytes)
    distinct_spans = spans.groupBy("symbols", "sizes").agg(
        F.min(struct("doc_id", "first_line")).alias("place")
    )
    distinct_spans = distinct_spans.select(
        "place.*", "symbols", "sizes", monotonically_increasing_id().alias("sequence")
    )
    distinct_spans = materialize(distinct_spans).frame
    duplicate_spans = spans.select(
        "doc_id", "first_line", F.size("symbols").alias("n_lines")
    )
    duplicate_spans = duplicate_spans.join(
        distinct_spans, ["doc_id", "first_line"], "left_anti"
    )
    runs = duplicate_spans.union(
        _find_duplicate_occurrences(_find_shortest_runs(distinct_spans, min_bytes))
    )

    runs = runs.withColumn("end_line", col("first_line") + col("n_lines"))
    doc_window = Window.partitionBy("doc_id").orderBy("first_line", "end_line")
    prev_max_end = F.max("end_line").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = runs.withColumn(
        "opening",
        when(col("first_line") > coalesce(prev_max_end, lit(-1)), col("first_line")),
    )
    runs = runs.select(
        "doc_id", F.max("opening").over(doc_window).alias("first_line"), "end_line"
    )
    n_lines = (F.max("end_line") - col("first_line")).cast("int").alias("n_lines")
    return runs.groupBy("doc_id", "first_line").agg(n_lines)


def drop_repeated_lines(docs: DataFrame, min_bytes: int = MIN_RUN_BYTES) -> DataFrame:
    """Remove duplicate runs from ``(doc_id, text)`` rows and return ``(doc_id, text, n_lines, n_deleted, runs)``.

    A line is removed if it belongs to a run of whole lines of at least ``min_bytes``, including line feeds, that also
    starts at a lower ``doc_id`` or earlier in the same text. A long line can therefore be removed on its own, a short
    line only as part of a longer run, and the first occurrence of every line is kept. Lines are split on line feeds and
    compared byte by byte. ``runs`` lists the removed runs as ``(first_line, n_lines)``, with zero-based line numbers.

    Null text stays null and has zero lines, while empty text counts as one empty line. A text with all its lines
    removed becomes empty. Rows with a null id are dropped, and duplicate ids resolve to the maximum text value.
    """
    spark = docs.sparkSession
    unique_docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")
    path = new_scratch_path(spark, "repeated-runs")
    with scratch_scope(spark):
        sorted_runs = sort_array(collect_list(struct("first_line", "n_lines"))).alias(
            "runs"
        )
        runs_by_doc = save_table(
            find_repeated_runs(unique_docs, min_bytes)
            .groupBy("doc_id")
            .agg(sorted_runs),
            path,
        )

    with_runs = join_by_id(unique_docs, runs_by_doc, "doc_id", "left")
    with_runs = with_runs.select(
        "doc_id", _split_lines().alias("lines"), coalesce("runs", array()).alias("runs")
    )
    n_lines = coalesce(array_size("lines"), lit(0))
    starts = array_prepend(
        transform("runs", lambda run: run.first_line + run.n_lines), 0
    )
    ends = array_append(col("runs.first_line"), n_lines)
    retained_lines = flatten(
        zip_with(
            starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
        )
    )
    return with_runs.select(
        "doc_id",
        array_join(retained_lines, "\n").alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        aggregate(
            "runs", lit(0).cast("bigint"), lambda acc, run: acc + run.n_lines
        ).alias("n_deleted"),
        "runs",
    )
