"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled once per epoch, concatenated into a stream of words and split into fixed-size
blocks. Slot i is assigned to the source whose cumulative weight interval contains the i-th van der Corput point, and
a source's k-th slot receives its k-th block. The target weights therefore hold for any contiguous range of the mix as
well as for the whole.

Sources may have high cardinality (such as one per crawled site) and be heavily skewed, so neither the source table nor
any single source has to fit in one task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from tastegraph.functions.numbers import is_finite, coalesce_zero
from tastegraph.llm.frames import log2_sqrt, deduplicate_by_id, add_exclusive_prefix_sum
from tastegraph.operators.joins import lookup_join
from tastegraph.session import task_count
from tastegraph.sources.scratch import Stored, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class SourceMix:
    """The contents and ordering of a data mix.

    ``pieces`` has ``(slot, place, source, doc_id, epoch, first_word, n_words)``. Ordered by ``slot`` and ``place``,
    these word ranges form the training stream. Slot numbers may have gaps. ``documents`` has ``(doc_id, source,
    size, source_size, target, taken)`` for every document, including those that were not sampled.
    """

    pieces: DataFrame
    documents: DataFrame


def _int_div(value: Column, divisor: Column | int) -> Column:
    return call_function("div", value, lit(divisor))


def _with_source_columns(docs: DataFrame, sources: Stored) -> DataFrame:
    """Join each document to its row in ``sources``. The join key is wrapped in an array to make the join null-safe."""
    join_key = array("source").alias("_source")
    lookup = sources.select(join_key, *sources.frame.drop("source").columns)
    return lookup_join(docs.select("*", join_key), lookup, ["_source"]).drop("_source")


def _solve_words_per_weight(
    sources: DataFrame, limit: Column, weight: Column, total_words: float
) -> float:
    """Solve for the words per unit weight that yield ``total_words``, or return infinity if source limits prevent it.

    Each iteration distributes the budget left by the capped sources among the uncapped ones. This is Newton's method,
    so it converges in a few iterations.
    """
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = limit > words_per_weight * weight
        # Sum as decimals because floating-point sums depend on row order.
        uncapped_weight = F.sum(when(is_uncapped, weight.cast("decimal(28, 27)")))
        n_uncapped, weight_sum, capped_words = sources.agg(
            count_if(is_uncapped), uncapped_weight, F.sum(when(~is_uncapped, limit))
        ).first()
        if not weight_sum:
            return math.inf
        if n_uncapped == prev_n_uncapped:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (total_words - (capped_words or 0)) / float(weight_sum)
        )
        prev_n_uncapped = n_uncapped


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> Stored:
    """Compute each source's target word count from ``(source, size)`` rows, as ``(source, source_size, target)``."""
    finite_weights = weights.select("source", col("weight").cast("double")).filter(
        is_finite(col("weight"))
    )
    combined = sizes.select("source", "size").unionByName(
        finite_weights.filter(col("weight") > 0), allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.max("weight").alias("weight")
    )
    sources = materialize(
        sources.filter(isnotnull("source_size")),
        words=F.sum("source_size"),
        most=F.max("weight"),
    )

    # Scaling by a power of two brings the weights below 1 without rounding error.
    weight = col("weight") * 0.5 ** math.frexp(sources.totals["most"] or 1)[1]
    limit = when(isnotnull("weight"), max_epochs * col("source_size")).otherwise(0)
    words_per_weight = _solve_words_per_weight(
        sources.frame, limit, weight, share * (sources.totals["words"] or 0)
    )
    return sources.select(
        "source",
        "source_size",
        least(limit.cast("double"), words_per_weight * weight).alias("target"),
    )


def _allocate_blocks(targets: Stored, block_words: int) -> Stored:
    """Add each source's word ``quota``, number of ``blocks`` and ``first_point`` (the exclusive prefix sum of blocks).

    ``first_point`` is also a unique key among sources with at least one block.
    """
    sources = targets.frame.withColumns(
        {"quota": F.round("target").cast("bigint"), "turn": xxhash64("source")}
    )
    sources = sources.withColumn(
        "blocks", _int_div(col("quota") + block_words - 1, block_words)
    )
    bucket = shiftright("turn", 64 - log2_sqrt(targets.rows))
    sources = add_exclusive_prefix_sum(
        sources, [], bucket, ["turn", "source"], "blocks"
    ).withColumnRenamed("before", "first_point")
    return materialize(sources.drop("turn"), blocks=F.sum("blocks"))


def _schedule_blocks(sources: Stored) -> DataFrame:
    """Assign each source's blocks to its slots in ascending order and return ``(first_point, block, slot)``.

    The first 2^b van der Corput points are the bit-reversed integers below 2^b. Each source is assigned a contiguous
    range of points, one per block, so it gets exactly as many slots as it has blocks.
    """
    spark = sources.frame.sparkSession
    n_blocks = sources.totals["blocks"] or 0
    bits = max(1, (n_blocks - 1).bit_length())
    cell_bits = log2_sqrt(n_blocks)
    slots = spark.range(2**bits, numPartitions=task_count(spark, 2**bits)).toDF("slot")
    point = sum(
        shiftleft(shiftright("slot", bit) % 2, bits - 1 - bit) for bit in range(bits)
    )
    points = slots.withColumn("point", point).withColumn(
        "cell", shiftright("point", cell_bits)
    )

    first_point = col("first_point")
    last_point = col("first_point") + col("blocks") - 1
    cell = explode(
        sequence(shiftright(first_point, cell_bits), shiftright(last_point, cell_bits))
    )
    source_cells = sources.frame.filter(col("blocks") > 0).withColumn("cell", cell)
    assigned_slots = points.join(source_cells, "cell").filter(
        col("point").between(first_point, last_point)
    )
    assigned_slots = assigned_slots.select("first_point", "slot", lit(1).alias("one"))
    ranked = add_exclusive_prefix_sum(
        assigned_slots, ["first_point"], shiftright("slot", cell_bits), ["slot"], "one"
    )
    return ranked.select("first_point", col("before").alias("block"), "slot")


def _blocks(docs: Stored, block_words: int, seed: int) -> DataFrame:
    """Return the document segments in each ``block`` of each source's stream, truncated at the source's ``quota``."""
    epochs = sequence(lit(0), _int_div(col("quota") - 1, col("source_size")))
    doc_epochs = docs.frame.filter((col("size") > 0) & (col("quota") > 0)).withColumn(
        "epoch", explode(epochs)
    )
    doc_epochs = doc_epochs.withColumn("draw", xxhash64(lit(seed), "epoch", "doc_id"))
    bucket_bits = log2_sqrt(docs.rows)
    bucket = shiftleft("epoch", bucket_bits) + shiftright("draw", 64 - bucket_bits)
    stream = add_exclusive_prefix_sum(
        doc_epochs, ["first_point"], bucket, ["draw", "doc_id"], "size"
    )

    start = col("before")
    end = least(col("before") + col("size"), "quota")
    block_ids = sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    block_start = col("block") * block_words
    segment_start = greatest(start, block_start)
    segment_cols = {
        "place": segment_start - block_start,
        "first_word": segment_start - start,
        "n_words": least(end, block_start + block_words) - segment_start,
    }
    return (
        stream.filter(start < end)
        .withColumn("block", explode(block_ids))
        .withColumns(segment_cols)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> SourceMix:
    """Mix ``(doc_id, source, text)`` rows by ``(source, weight)``, targeting ``share`` times their total word count.

    Each source is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the others by weight.
    Targets are rounded to whole words, so a source's last block may be partial. The result is deterministic.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and duplicate weight rows
    resolve to the maximum. Null or blank text has size 0 and is never sampled. Rows with a null id are dropped, and
    duplicate ids resolve to the maximum ``(source, size)``.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative, and max_epochs and block_words must be at least 1"
        )
    word_count = (
        regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = deduplicate_by_id(
        materialize(docs.select("doc_id", "source", word_count)).frame, "doc_id"
    )
    sources = _allocate_blocks(
        compute_source_targets(doc_sizes, weights, share, max_epochs), block_words
    )

    enriched_docs = materialize(_with_source_columns(doc_sizes, sources).drop("blocks"))
    segments = _blocks(enriched_docs, block_words, seed).join(
        _schedule_blocks(sources), ["first_point", "block"]
    )
    segments = segments.select(
        "slot", "place", "source", "doc_id", "epoch", "first_word", "n_words"
    )
    sampled_counts = segments.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    doc_stats = enriched_docs.frame.join(sampled_counts, "doc_id", "left")
    return SourceMix(
        segments,
        doc_stats.select(
            "doc_id", "source", "size", "source_size", "target", coalesce_zero("taken")
        ),
    )
