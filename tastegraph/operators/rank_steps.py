"""Building blocks of one PageRank iteration, on adjacency lists ``(src, dsts)`` and vectors ``(page, page_rank)``."""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from tastegraph.functions.numbers import round_half_even
from tastegraph.operators.joins import lookup_join
from tastegraph.sources.scratch import Stored, materialize

DEFAULT_BETA = 0.2


@dataclass(frozen=True)
class Damping:
    """Damping settings, where ``beta`` is the fraction of a page's rank that is not propagated along its links.

    ``single_precision`` rounds both fractions to 32-bit floats, to resume from vectors that were computed that way.
    """

    beta: float = DEFAULT_BETA
    single_precision: bool = False

    def __post_init__(self):
        if not 0 <= self.beta <= 1:
            raise ValueError(f"beta must lie between 0 and 1, not {self.beta}")

    @property
    def kept(self) -> float:
        """The fraction of rank that is not propagated."""
        return float(np.float32(self.beta) if self.single_precision else self.beta)

    @property
    def sent(self) -> float:
        """The fraction of rank propagated along outgoing links."""
        return float(
            np.float32(1 - self.kept) if self.single_precision else 1 - self.kept
        )


def adjacency_to_transitions(adjacency: DataFrame) -> DataFrame:
    """Explode adjacency lists to ``(src, dst, prob)``. Each list sums to 1, even if its source has multiple lists."""
    weighted = adjacency.filter(size("dsts") > 0).withColumn("prob", 1 / size("dsts"))
    return weighted.select("src", explode("dsts").alias("dst"), "prob")


def listed_pages(adjacency: DataFrame) -> DataFrame:
    """Return ``(page, is_source)`` for every occurrence of a page in the adjacency lists."""
    occurrences = adjacency.select(
        posexplode(concat(array("src"), "dsts")).alias("index", "page")
    )
    return occurrences.select("page", (col("index") == 0).alias("is_source"))


def uniform_ranks(adjacency: DataFrame) -> DataFrame:
    """Assign a rank of 1/N to each of the N distinct source and destination pages."""
    pages = materialize(listed_pages(adjacency).select("page").distinct())
    return pages.frame.withColumn("page_rank", lit(1 / max(pages.rows, 1)))


def dedupe_ranks(ranks: DataFrame) -> DataFrame:
    """Deduplicate by page, keeping the highest rank."""
    return ranks.groupBy("page").agg(F.max("page_rank").alias("page_rank"))


@cache
def contribution(damping: Damping | None) -> Column:
    """What a link with a ``prob`` carries of its source's ``page_rank``. An unranked source sends 0."""
    weighted_rank = col("prob") * coalesce("page_rank", lit(0.0))
    return (weighted_rank * damping.sent if damping else weighted_rank).alias(
        "contribution"
    )


def rank_contributions(
    transitions: DataFrame, ranks: DataFrame | Stored, damping: Damping | None = None
) -> DataFrame:
    """Return ``(src, dst, prob, contribution)`` for every transition. ``ranks`` must have one row per page."""
    joined = lookup_join(
        transitions,
        ranks.select(col("page").alias("src"), "page_rank"),
        ["src"],
        "left",
    )
    return joined.select("src", "dst", "prob", contribution(damping))


def retained_rank(ranks: DataFrame, damping: Damping) -> DataFrame:
    """Return ``(page, retained)``, the portion of each page's rank that is not propagated."""
    return ranks.select("page", (col("page_rank") * damping.kept).alias("retained"))


@cache
def _rank_sums(digits: int | None) -> tuple[Column, ...]:
    received = F.sum("contribution")
    retained = F.sum("retained")
    page_rank = round_half_even(received + retained, digits)
    return (
        received.alias("received"),
        retained.alias("retained"),
        page_rank.alias("page_rank"),
    )


def sum_ranks(
    contributions: DataFrame,
    retained: DataFrame | None = None,
    digits: int | None = None,
) -> DataFrame:
    """Aggregate ``(dst, contribution)`` into ``(page, received, retained, page_rank)``, rounding only ``page_rank``."""
    zero = lit(0.0)
    components = contributions.select(
        col("dst").alias("page"), "contribution", zero.alias("retained")
    )
    if retained is not None:
        components = components.union(retained.select("page", zero, "retained"))
    return components.groupBy("page").agg(*_rank_sums(digits))


def audit_inputs(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(page, problem, source_lines, ranked_lines)`` for each inconsistency in the links and initial ranks."""
    occurrences = listed_pages(adjacency).unionByName(
        ranks.select("page"), allowMissingColumns=True
    )
    page_counts = occurrences.groupBy("page").agg(
        (count("is_source") > 0).alias("in_graph"),
        count_if("is_source").alias("source_lines"),
        count_if(isnull("is_source")).alias("ranked_lines"),
    )
    checks = {
        "unranked": col("ranked_lines") == 0,
        "unknown_page": ~col("in_graph"),
        "repeated_rank": col("ranked_lines") > 1,
        "repeated_source": col("source_lines") > 1,
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return page_counts.select(
        "page", explode(problems).alias("problem"), "source_lines", "ranked_lines"
    )
