"""Tests for running totals over range-partitioned groups, using synthetic rows and links."""

import itertools
import math
import operator
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bit_xor, col, desc

from tastegraph.operators import related
from tastegraph.operators.groups import running_totals
from tastegraph.sources.tables import create_small_dataframe
from tests.samples import LINKS_SCHEMA
from tests.support import collect_sorted_rows


def test_running_totals_carry_across_range_partitions_of_skewed_group(spark):
    rng, expected = random.Random(1), []
    for key, size in enumerate([200, 1, 30, 2]):
        values = [rng.choice([-1, 1, 1]) << rng.randrange(40) for _ in range(size)]
        cumulative = (
            itertools.accumulate(values, op)
            for op in (operator.add, operator.or_, operator.xor)
        )
        expected += [
            (key, -index, *row) for index, row in enumerate(zip(values, *cumulative))
        ]
    df = create_small_dataframe(
        spark, [row[:3] for row in expected], "key int, place int, value bigint"
    )
    aggregations = {
        agg_func.__name__: (agg_func, col("value"))
        for agg_func in (F.sum, bit_or, bit_xor)
    }
    for num_ranges in (1, 7):
        assert collect_sorted_rows(
            running_totals(df, ["key"], [desc("place")], aggregations, num_ranges)
        ) == sorted(expected)


def test_related_pages_are_correct_when_page_linked_from_every_hub_is_range_partitioned(
    spark, monkeypatch
):
    rng = random.Random(2)
    in_neighbors = defaultdict(set)
    range_counts = []
    links = [
        (f"hub{hub}", page)
        for hub in range(8)
        for page in ["portal", *rng.sample("abcdef", 2)]
    ]
    for src, dst in links:
        in_neighbors[dst].add(src)

    def get_most_similar_pages(page: str) -> list[str]:
        cocitations = {
            other: len(in_neighbors[page] & neighbors)
            for other, neighbors in in_neighbors.items()
            if other != page
        }
        cosines = {
            other: n / math.sqrt(len(in_neighbors[page]) * len(in_neighbors[other]))
            for other, n in cocitations.items()
            if n
        }
        return sorted(cosines, key=lambda other: (-round(cosines[other], 9), other))[:2]

    def spy_running_totals(*args):
        range_counts.append(args[-1])
        return running_totals(*args)

    monkeypatch.setattr(related, "running_totals", spy_running_totals)
    monkeypatch.setattr(related, "task_count", lambda *_: 6)
    actual = related.related_pages(
        create_small_dataframe(spark, links, LINKS_SCHEMA), k=2, hub_degree=2
    )
    expected = [
        (page, *entry)
        for page in sorted(in_neighbors)
        for entry in enumerate(get_most_similar_pages(page), 1)
    ]
    assert collect_sorted_rows(
        actual.select("page", "position", "related_page")
    ) == expected and range_counts == [6]
