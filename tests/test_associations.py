import math
import random
from collections import defaultdict

import pytest

from tastegraph.operators.associations import association_rules
from tastegraph.plans import inputs, similarities
from tastegraph.session import settings
from tastegraph.sources.tables import create_small_dataframe
from tests.support import LARGE_SCALE_CONF, get_data_dir, collect_sorted_rows

CELLS_SCHEMA = "user_id bigint, movie_id string"


def reference_association_rules(cells: list[tuple]) -> list[tuple]:
    users_by_movie = defaultdict(set)
    users = {user for user, _ in cells}
    support_counts = {}
    for user, movie in cells:
        users_by_movie[movie].add(user)

    def mine_frequent_itemsets(itemset: tuple, common_users: set) -> None:
        support_counts[itemset] = len(common_users)
        for movie, movie_users in users_by_movie.items():
            if (movie,) > itemset[-1:] and len(common_users & movie_users) >= max(
                10, math.ceil(len(users) / 100)
            ):
                mine_frequent_itemsets((*itemset, movie), common_users & movie_users)

    mine_frequent_itemsets((), users)
    rules = [
        (sorted(set(itemset) - {movie}), movie, support_counts[itemset])
        for itemset in support_counts
        for movie in itemset
    ]
    return [
        (
            antecedent,
            consequent,
            count,
            confidence,
            pytest.approx(confidence * len(users) / support_counts[consequent,]),
        )
        for antecedent, consequent, count in sorted(rules)
        if antecedent
        and (confidence := count / support_counts[tuple(antecedent)]) >= 0.5
    ]


def test_rules_match_reference_on_sample_ratings(spark):
    expected = reference_association_rules(
        collect_sorted_rows(inputs.load_cells(spark, get_data_dir("sf0.01")).frame)
    )
    assert (
        expected
        and collect_sorted_rows(
            similarities.movie_association_rules(spark, get_data_dir("sf0.01"))
        )
        == expected
    )


def test_rules_match_reference_with_large_itemsets_and_skewed_keys(spark):
    rng = random.Random(1)
    cells = {
        (user, f"s{part}")
        for user in range(60)
        for part in range(6)
        if rng.random() < 0.85
    }
    cells |= {
        (user, f"m{movie}")
        for user in range(200)
        for movie in [0, *rng.sample(range(30), 3)]
    }
    cells = sorted(cells | {(0, f"m{movie}") for movie in range(5000)})
    expected = reference_association_rules(cells)
    assert max(len(rule[0]) for rule in expected) == 6
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            collect_sorted_rows(
                association_rules(create_small_dataframe(spark, cells, CELLS_SCHEMA))
            )
            == expected
        )


@pytest.mark.parametrize("cells", [[], [(1, "a"), (1, "b")]])
def test_returns_no_rules_below_min_support(spark, cells):
    assert (
        collect_sorted_rows(
            association_rules(create_small_dataframe(spark, cells, CELLS_SCHEMA))
        )
        == []
    )
